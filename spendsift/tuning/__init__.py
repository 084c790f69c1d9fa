"""Tools for tuning keyword rules: match statistics, coverage gaps and misclassifications."""

"""Data quality checks for invalid values, incorrectly inferred sign modes, gaps and duplicates."""

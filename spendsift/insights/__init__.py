"""Account history analytics: trends, spending patterns, anomalies, refunds and transfers."""

"""Models built on statement data: category classification, spending trends and account segments."""

"""Spending summaries, monthly totals and keyword rule audit tables."""

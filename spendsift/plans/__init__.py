"""End-to-end jobs that write reports from files or tables and update stored tables."""

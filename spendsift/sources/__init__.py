"""Readers for statement exports in any CSV dialect, from folders or a table of file contents."""

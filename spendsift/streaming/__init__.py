"""Structured Streaming jobs that incrementally update stored tables as statements arrive.

Statements can arrive months late and must still be processed, so none of the jobs uses a watermark.
"""

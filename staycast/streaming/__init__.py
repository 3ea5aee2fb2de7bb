"""Structured Streaming jobs that incrementally update stored tables from the feeds.

Rows can arrive months late and must still be processed, so no job sets a watermark.
"""

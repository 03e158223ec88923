"""Structured Streaming jobs that incrementally update stored tables from ratings and plays."""

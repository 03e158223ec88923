"""Readers and writers for typed tables, delimited text, job outputs and stored tables."""

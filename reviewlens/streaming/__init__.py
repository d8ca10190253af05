"""Structured Streaming jobs that incrementally update a stored result as new rows arrive."""

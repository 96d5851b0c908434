"""Structured Streaming jobs that incrementally update saved tables as rows arrive."""

"""Structured Streaming jobs that incrementally update the sales tables as files and rows arrive."""

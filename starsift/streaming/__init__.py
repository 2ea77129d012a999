"""Structured Streaming jobs that incrementally update tables as files, reviews and ratings arrive."""

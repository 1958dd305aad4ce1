"""Structured Streaming jobs that incrementally update tables as charges and files arrive."""

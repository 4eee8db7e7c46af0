"""Structured Streaming jobs that incrementally update stored tables as export files arrive."""

"""Structured Streaming jobs that update tables as feed files and route requests arrive."""

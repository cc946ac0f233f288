"""Structured Streaming jobs over arriving extracts and requests."""

"""Structured Streaming jobs: validation, scoring and counting as rows arrive."""

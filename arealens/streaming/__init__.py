"""Structured Streaming jobs over sales deliveries."""

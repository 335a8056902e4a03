"""Structured Streaming jobs over landed post files."""

"""Structured Streaming jobs over arriving landed files."""

"""Structured Streaming jobs over landed source files."""

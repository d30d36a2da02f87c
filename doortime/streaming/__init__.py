"""Structured Streaming jobs for incoming order messages and logged predictions."""

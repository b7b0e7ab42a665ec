"""Structured Streaming jobs over a capture that keeps arriving."""

"""Structured Streaming jobs over landed sales rows."""

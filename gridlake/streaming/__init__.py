"""Structured Streaming jobs over batch folders as they land."""

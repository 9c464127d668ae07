"""Structured Streaming jobs over arriving feed lines and status events."""

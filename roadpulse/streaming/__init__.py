"""Structured Streaming jobs over the readings topic."""

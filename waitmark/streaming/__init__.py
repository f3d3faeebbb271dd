"""Structured Streaming jobs over the queue of submitted wait records."""

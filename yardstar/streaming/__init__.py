"""Structured Streaming jobs over the rental feed."""

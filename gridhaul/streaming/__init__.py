"""Structured Streaming jobs over the incoming request feed."""

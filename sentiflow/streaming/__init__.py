"""Structured Streaming jobs over the raw post feed."""

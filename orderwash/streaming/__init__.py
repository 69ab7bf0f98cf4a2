"""Structured Streaming jobs over the arriving order feed."""

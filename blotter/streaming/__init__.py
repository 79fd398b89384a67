"""Structured Streaming jobs over the incident revision feed."""

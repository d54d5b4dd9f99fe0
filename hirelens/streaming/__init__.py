"""Structured Streaming jobs over the capture stream."""

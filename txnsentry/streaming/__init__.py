"""Structured Streaming jobs over landing folders of delivered lines."""

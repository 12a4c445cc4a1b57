"""Structured Streaming queries over the request and verdict topics."""

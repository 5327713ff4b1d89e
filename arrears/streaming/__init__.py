"""Structured Streaming jobs over contact events."""

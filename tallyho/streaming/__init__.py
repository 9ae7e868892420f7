"""Structured Streaming jobs that keep results current as a feed arrives."""

"""Structured Streaming jobs over the delivered rating feed."""

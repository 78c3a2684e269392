"""Structured Streaming jobs over the clickstream and stock counts."""

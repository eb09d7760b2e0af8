"""Structured Streaming jobs over the landing log and the fetch log."""

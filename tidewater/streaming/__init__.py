"""Structured Streaming jobs over archive files arriving in a watched folder."""

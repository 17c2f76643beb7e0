"""Structured Streaming jobs that keep the index, item counts and enriched orders current."""

"""Structured Streaming jobs; each stream transformation also has a batch twin."""

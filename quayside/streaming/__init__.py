"""Restartable Structured Streaming versions of the ingest and returns load."""

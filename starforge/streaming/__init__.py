"""Structured Streaming versions of the arrival ingest jobs."""

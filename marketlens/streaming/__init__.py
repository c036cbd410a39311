"""Structured Streaming versions of the listing jobs."""

"""Structured Streaming versions of the loading, share and scoring jobs."""

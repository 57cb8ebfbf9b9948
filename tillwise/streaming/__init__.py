"""Structured Streaming queries that incrementally update warehouse tables."""

"""Incremental jobs over sales files as they land: Structured Streaming and daily merges."""

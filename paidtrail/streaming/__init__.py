"""Structured Streaming and incremental versions of the attribution jobs."""

"""Incremental jobs over arriving deliveries (Structured Streaming)."""

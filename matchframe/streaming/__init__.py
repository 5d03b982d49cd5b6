"""Continuous jobs over arriving change posts (Structured Streaming)."""

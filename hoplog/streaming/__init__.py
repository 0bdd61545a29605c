"""Structured Streaming versions of the running aggregates, for logs that keep arriving."""

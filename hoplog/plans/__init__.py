"""Whole jobs (read, transform, write, summarise) and the named query catalogue."""

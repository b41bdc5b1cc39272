"""Incremental versions of the counting, ingest and merge programs."""

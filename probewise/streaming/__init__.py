"""Structured Streaming forms of the jobs: ingest, live counts, live lookups."""

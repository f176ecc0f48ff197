"""Structured Streaming versions of the ingest, dedup and monitoring jobs."""

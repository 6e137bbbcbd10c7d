"""Structured Streaming forms of the ingest, rollup and monitoring jobs."""

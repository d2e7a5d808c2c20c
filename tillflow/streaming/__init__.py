"""Structured Streaming: ingest, running aggregates and the dashboard refresh."""

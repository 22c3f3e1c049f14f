"""Structured Streaming jobs: ingest, compaction with live stats, minute counts."""

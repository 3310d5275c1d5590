"""Structured Streaming jobs: ingest, live reports and answers."""

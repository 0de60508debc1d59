"""Streaming jobs that ingest new files exactly once and stop when all available files are processed."""

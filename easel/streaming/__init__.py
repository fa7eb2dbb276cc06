"""Structured Streaming jobs: file ingest with a checkpoint and per-key latest state."""

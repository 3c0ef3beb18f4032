"""Structured Streaming jobs: feed ingest, publishing, and stateful tracking."""

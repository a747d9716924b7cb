"""Structured Streaming jobs: continuous export ingest and stream-fed order marts."""

"""Structured Streaming jobs: scoring, alerts, hourly counts, landing ingest and de-duplication."""

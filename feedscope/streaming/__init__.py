"""Structured Streaming jobs: enrichment into the keyed store, ingest, publishing and live counts."""

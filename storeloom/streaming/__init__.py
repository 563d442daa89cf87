"""Structured Streaming jobs: continuous ingest, dedup, ledger widening and the daily mart."""

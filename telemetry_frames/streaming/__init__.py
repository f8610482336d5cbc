"""Structured Streaming jobs: ingestion, periodic snapshots, the report, the published table, quantile sketches."""

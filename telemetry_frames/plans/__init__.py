"""Composed jobs: the report, the gateway-side jobs, and one job per query over a folder of tables."""

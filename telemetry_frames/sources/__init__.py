"""Inputs: table readers with declared schemas, ingestion of observations and JMX dumps, sink settings."""

"""Delivery of rendered payloads to a push gateway."""

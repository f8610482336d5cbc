"""Corpus preparation operators: deduplication, filtering, privacy, packing and archive repair for text tables."""

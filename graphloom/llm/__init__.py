"""Operators for preparing text corpora: extraction, scoring, deduplication,
fingerprints, mixing, sharding, vector search, tokenisation and language ID."""

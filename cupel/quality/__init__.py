"""Data quality utilities: profiling, scoring, key integrity, table health and fingerprints."""

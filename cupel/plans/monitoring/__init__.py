"""Profiling, data quality checks and fingerprints for the raw tables."""

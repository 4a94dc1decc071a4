"""Crypto market snapshots, from raw API responses to a star schema, a wide table and dashboards."""

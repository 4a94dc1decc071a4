"""Data ingestion: raw tables, landed files, lookups and incremental scans."""

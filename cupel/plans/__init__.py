"""Data pipelines, one package per domain.

Within a package, `bronze`, `silver`, `gold` and `reports` are pure DataFrame transformations;
`jobs` declares the tables and writes them to a warehouse; `queries` runs one job or report directly
on a directory of raw tables; and `sql` holds the equivalent DuckDB reference queries for the tests.
"""

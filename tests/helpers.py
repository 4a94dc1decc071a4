"""Helpers for comparing results regardless of row order."""

import math
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from cupel import Table, Warehouse
from cupel.warehouse import without_lineage


def _sort_key(row: Sequence) -> tuple:
    """Sort by non-float values first, so floating-point error cannot change the order."""
    row = [repr(value) if isinstance(value, dict) else value for value in row]
    exact_values = [
        (value is None, 0 if isinstance(value, float | None) else value)
        for value in row
    ]
    return exact_values, [
        f"{value + 0:.6e}" for value in row if isinstance(value, float)
    ]


def _values_match(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12)
    return left == right


def collect_sorted_rows(df: DataFrame) -> list[tuple]:
    return sorted(map(tuple, df.collect()), key=_sort_key)


def assert_rows(actual: DataFrame, expected: DataFrame | Iterable[Sequence]) -> None:
    if isinstance(expected, DataFrame):
        expected = expected.select(*actual.columns).collect()
    actual_rows = collect_sorted_rows(actual)
    expected_rows = sorted(map(tuple, expected), key=_sort_key)
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        rows_match = len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        )
        assert (
            rows_match
        ), f"\n{actual.columns}\nfound  {actual_row}\nwanted {expected_row}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"found {len(actual_rows)} rows, wanted {len(expected_rows)}"


def assert_matches_sql(actual: DataFrame, query: str, source_dir: str) -> None:
    with duckdb.connect() as connection:
        for table_path in Path(source_dir).glob("*.parquet"):
            file_pattern = (
                table_path / "*.parquet" if table_path.is_dir() else table_path
            )
            connection.execute(
                f"CREATE VIEW {table_path.stem} AS FROM '{file_pattern}'"
            )
        expected = connection.sql(query)
        assert actual.columns == expected.columns
        assert_rows(actual, expected.fetchall())


def snapshot_tables(warehouse: Warehouse, layer: str = "*") -> dict[str, list[tuple]]:
    """Return each table's sorted rows, excluding lineage columns, keyed by table name."""
    dfs_by_name = {
        table.name: without_lineage(warehouse.read(table))
        for table in warehouse.tables(layer)
    }
    return {
        name: collect_sorted_rows(df.select(*sorted(df.columns)))
        for name, df in dfs_by_name.items()
    }


def assert_tables_match(warehouse: Warehouse, expected: dict[str, list[tuple]]) -> None:
    tables_by_name = {table.name: table for table in warehouse.tables()}
    for name, rows in expected.items():
        df = without_lineage(warehouse.read(tables_by_name[name]))
        assert_rows(df.select(*sorted(df.columns)), rows)


def list_data_files(warehouse: Warehouse, table: Table) -> set[Path]:
    return set(Path(warehouse.location(table)).rglob("*.parquet"))


def changed_partitions(
    warehouse: Warehouse, table: Table, files_before: set[Path]
) -> set[str]:
    """Return the values of partitions in which data files were added or removed."""
    changed_files = files_before ^ list_data_files(warehouse, table)
    return {file.parent.name.partition("=")[2] for file in changed_files}

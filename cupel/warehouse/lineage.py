"""Audit columns that record each row's processing time and source."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cupel.functions.dates import time_literal


def with_lineage(
    df: DataFrame,
    source_table: str | None = None,
    contract_version: str | None = None,
    processed_at: datetime | None = None,
) -> DataFrame:
    """Add `_processed_at` (default: now) and, if given, the source table and contract version."""
    columns = {"_processed_at": time_literal(processed_at or datetime.now(UTC))}
    if source_table is not None:
        columns["_source_table"] = F.lit(source_table)
    if contract_version is not None:
        columns["_contract_version"] = F.lit(contract_version)
    return df.withColumns(columns)


def without_lineage(df: DataFrame) -> DataFrame:
    return df.drop("_processed_at", "_source_table", "_contract_version")

"""Health checks for stored tables: existence, row count and freshness."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cupel.sources.literals import create_literal_df
from cupel.warehouse import Table, Warehouse


def table_health(
    warehouse: Warehouse, tables: Sequence[Table], timestamp_col: str = "ingested_at"
) -> DataFrame:
    """Return each table's row count, latest `timestamp_col` (if any) and status, `OK` or `ALERT`.

    Empty and missing tables are reported as `ALERT`. A missing table has a null row count.
    """
    missing_tables, stats_dfs = [], []
    for table in tables:
        df = warehouse.read_if_exists(table)
        if df is None:
            missing_tables.append((table.name, None, None))
            continue
        latest = F.max(timestamp_col) if timestamp_col in df.columns else F.lit(None)
        stats_dfs.append(df.agg(F.lit(table.name), F.count("*"), latest.cast("string")))
    schema = "tabla string, filas bigint, ultima_ingesta string"
    report_df = reduce(
        DataFrame.union,
        stats_dfs,
        create_literal_df(warehouse.spark, missing_tables, schema),
    )
    return report_df.withColumn(
        "estado", F.when(F.col("filas") > 0, "OK").otherwise("ALERT")
    )

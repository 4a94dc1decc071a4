"""Idempotent key-based writes: repeating one with the same rows leaves the table unchanged.

The inserts, `upsert` and `merge` read and rewrite only the partitions affected by the incoming
rows, so a table's partition columns must be derived from its key (e.g. a key timestamp's date).
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cupel.functions.columns import ColumnOrName, all_of, or_else
from cupel.operators.ranking import first_per_key, first_per_key_range_partitioned
from cupel.scratch import checkpoint
from cupel.warehouse.tables import Partitions, Table, Warehouse

INCOMING_COLUMN = "_incoming"
# A batch spanning at most this many partitions produces few files, so it needs no rebalance.
PARTITION_COUNT_THRESHOLD = 2


def build_partition_filter(df: DataFrame, columns: Sequence[str]) -> Column:
    """Build a literal predicate on the partition `columns` that matches the partitions of `df`.

    Unlike `Partitions`, it can be combined with other predicates and may use a subset of the
    partition columns. Collects one value per partition to the driver.
    """
    if not columns:
        return F.lit(True)
    string_columns = [or_else(F.col(name).cast("string"), "") for name in columns]
    partition_key = F.concat_ws("\N{UNIT SEPARATOR}", *string_columns)
    affected_partitions = df.select(*columns).distinct().select(partition_key).collect()
    return partition_key.isin([row[0] for row in affected_partitions])


def null_safe_filter_join(
    left_df: DataFrame, right_df: DataFrame, on: Sequence[str], how: str
) -> DataFrame:
    """Run a semi- or anti-join using null-safe equality on the join keys."""
    keys_df = right_df.select(
        *[F.col(name).alias(f"_other_{name}") for name in on]
    ).distinct()
    join_condition = all_of(
        F.col(name).eqNullSafe(F.col(f"_other_{name}")) for name in on
    )
    return left_df.join(keys_df, join_condition, how)


def insert_new(
    warehouse: Warehouse, table: Table, df: DataFrame, on: Sequence[str] | None = None
) -> int:
    """Append rows whose key (or `on` columns) is not yet in the table, so the first write wins.

    Returns the number of rows inserted.
    """
    if not warehouse.has_rows(table):
        return warehouse.append(table, df)
    df = checkpoint(df)
    affected_partitions = Partitions.of(table, df)
    df = null_safe_filter_join(
        df, warehouse.read(table, affected_partitions), on or table.key, "left_anti"
    )
    return warehouse.append(
        table,
        df,
        rebalance=len(affected_partitions.folders) > PARTITION_COUNT_THRESHOLD,
    )


def insert_first(
    warehouse: Warehouse, table: Table, df: DataFrame, order_by: Sequence[str] = ()
) -> int:
    """Like `insert_new`, but deduplicate the input by appending only the first row per new key.

    The `order_by` columns define arrival order and are not stored. A single shuffle removes
    duplicates, excludes existing keys and clusters rows by partition. The input is read several
    times, so it should be staged. Returns the number of rows inserted.
    """
    key_columns = list(dict.fromkeys([*table.partition_by, *table.key]))
    combined_df = df.withColumn(INCOMING_COLUMN, F.lit(True))
    if warehouse.has_rows(table):
        existing_df = warehouse.read(table, Partitions.of(table, df)).select(
            *key_columns
        )
        combined_df = combined_df.unionByName(
            existing_df.withColumn(INCOMING_COLUMN, F.lit(False)),
            allowMissingColumns=True,
        )
    new_df = first_per_key_range_partitioned(
        combined_df, key_columns, [INCOMING_COLUMN, *order_by]
    ).filter(F.col(INCOMING_COLUMN))
    return warehouse.append(
        table, new_df.drop(INCOMING_COLUMN, *order_by), rebalance=False
    )


def merge(
    warehouse: Warehouse,
    table: Table,
    df: DataFrame,
    combine: Callable[[DataFrame], DataFrame],
) -> int:
    """Merge `df`, which must be unique by key, into the table.

    `combine` receives the union of existing and incoming rows, with the latter flagged by
    `INCOMING_COLUMN`, and returns one row per key. Returns the number of rows in the rewritten
    partitions.
    """
    if warehouse.has_rows(table):
        if table.partition_by:
            df = checkpoint(df)
        existing_df = warehouse.read(table, Partitions.of(table, df))
        combined_df = existing_df.withColumn(INCOMING_COLUMN, F.lit(False)).unionByName(
            df.withColumn(INCOMING_COLUMN, F.lit(True)), allowMissingColumns=True
        )
        df = combine(combined_df).drop(INCOMING_COLUMN)
    return warehouse.replace_partitions(table, df)


def upsert(
    warehouse: Warehouse,
    table: Table,
    df: DataFrame,
    prefer: Sequence[ColumnOrName] = (),
) -> int:
    """Insert rows, fully replacing any existing row with the same key, so the last write wins.

    With `prefer`, the first row in that sort order is kept and ties go to the incoming row. For
    example, `[F.desc("loaded_at")]` stops a late-arriving older row from overwriting a newer one.
    """
    order_by = [*prefer, F.desc(INCOMING_COLUMN)]
    return merge(
        warehouse,
        table,
        df,
        lambda combined_df: first_per_key(combined_df, table.key, order_by),
    )


def replace_matching(
    warehouse: Warehouse,
    table: Table,
    df: DataFrame,
    on: Sequence[str],
    within: Column | Partitions | None = None,
) -> None:
    """Replace all existing rows that match an incoming row on the `on` columns, in any partition.

    `within` limits which partitions are scanned for matches. If no rows match, this is a plain
    append.
    """
    if not warehouse.has_rows(table):
        warehouse.append(table, df)
        return
    df = checkpoint(df)
    existing_df = warehouse.read(table, within)
    stale_df = null_safe_filter_join(existing_df, df, on, "left_semi").select(
        *table.partition_by
    )
    stale_partitions_df = checkpoint(stale_df.distinct())
    if stale_partitions_df.isEmpty():
        warehouse.append(table, df)
        return
    partition_values_df = stale_partitions_df.unionByName(
        df.select(*table.partition_by)
    )
    affected_partitions = Partitions.of(table, partition_values_df)
    unmatched_df = null_safe_filter_join(
        warehouse.read(table, affected_partitions), df, on, "left_anti"
    )
    warehouse.replace_partitions(
        table,
        df.unionByName(unmatched_df, allowMissingColumns=True),
        affected_partitions,
    )

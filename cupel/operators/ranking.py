"""Deduplication, top-N selection and consecutive row numbering."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cupel.functions.columns import ColumnOrName, holds
from cupel.operators.ordered import RANGE_COLUMN
from cupel.scratch import checkpoint

# Keys with at least this many rows are deduplicated before the shuffle, up to MAX_HOT_KEYS keys.
HOT_KEY_ROW_THRESHOLD = 1000
MAX_HOT_KEYS = 1000
# Maximum number of timestamps broadcast to prune stale rows, regardless of key cardinality.
TIMESTAMP_BUCKETS = 1 << 20


def top_per_group(
    df: DataFrame,
    keys: Sequence[ColumnOrName],
    order: Sequence[ColumnOrName],
    limit: int,
    rank_col: str = "position",
) -> DataFrame:
    """Keep the first `limit` rows of each group, numbered from 1.

    Spark applies the limit on the map side too (a partial `WindowGroupLimit`), so a skewed group
    shuffles at most `limit` rows per input partition.
    """
    window = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(window)).filter(
        F.col(rank_col) <= limit
    )


def first_per_key(
    df: DataFrame, keys: Sequence[ColumnOrName], order: Sequence[ColumnOrName]
) -> DataFrame:
    """Deduplicate by key, keeping the first row in `order`. The ordering should have no ties."""
    return top_per_group(df, keys, order, 1, "_position").drop("_position")


def first_per_key_range_partitioned(
    df: DataFrame, keys: Sequence[str], order: Sequence[ColumnOrName]
) -> DataFrame:
    """Deduplicate like `first_per_key`, with the output range-partitioned and sorted by key.

    The result can be written to a table partitioned by the leading keys without another shuffle.
    Hot keys are deduplicated first. The input is read several times, so it should be materialized.
    """
    key_hash = F.xxhash64(*keys)
    top_hashes = F.call_function("approx_top_k", key_hash, F.lit(MAX_HOT_KEYS))
    hot_hashes_expr = F.filter(
        top_hashes, lambda entry: entry["count"] >= HOT_KEY_ROW_THRESHOLD
    )["item"]
    if hot_hashes := df.agg(hot_hashes_expr).first()[0]:
        is_hot = key_hash.isin(hot_hashes)
        df = df.filter(~is_hot).unionByName(
            first_per_key(df.filter(is_hot), keys, order)
        )
    return first_per_key(df.repartitionByRange(*keys), keys, order)


def latest_per_key(
    df: DataFrame, keys: Sequence[ColumnOrName], *order_cols: str
) -> DataFrame:
    """Keep the latest row per key by `order_cols`. Later columns break ties; nulls sort last."""
    return first_per_key(df, keys, [F.desc(name) for name in order_cols])


def prune_stale_rows(
    df: DataFrame,
    eligible: DataFrame,
    keys: Sequence[str],
    time_col: str,
    num_buckets: int = TIMESTAMP_BUCKETS,
) -> DataFrame:
    """Drop rows that cannot be their key's latest eligible row, without shuffling or sorting `df`.

    `eligible` holds the keys and timestamps of the candidate rows. Keys are hashed into buckets,
    and each bucket's cutoff is the minimum of its keys' latest timestamps, so the result still
    needs to be deduplicated.
    """
    bucket = F.pmod(F.xxhash64(*keys), F.lit(num_buckets))
    latest = eligible.groupBy(*keys).agg(F.max(time_col).alias("_latest"))
    cutoffs = latest.groupBy(bucket.alias("_bucket")).agg(
        F.min("_latest").alias("_floor")
    )
    is_candidate = (bucket == F.col("_bucket")) & ~holds(
        F.col(time_col) < F.col("_floor")
    )
    return df.join(F.broadcast(cutoffs), is_candidate, "left_semi")


def top_rows(
    df: DataFrame, order: Sequence[ColumnOrName], limit: int, rank_col: str = "position"
) -> DataFrame:
    """Keep the first `limit` rows overall, numbered from 1. Only these are ranked in one task."""
    top_df = df.orderBy(*order).limit(limit)
    return top_df.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)))


def rows_at_max(df: DataFrame, column: str) -> DataFrame:
    """Keep the rows where `column` equals its maximum."""
    return df.filter(F.col(column) == df.agg(F.max(column)).scalar())


def with_row_number(
    df: DataFrame, order: Sequence[ColumnOrName], output_col: str
) -> DataFrame:
    """Add consecutive row numbers 1..n in `order`, avoiding a single-partition sort.

    Rows are range-partitioned, sorted and numbered within each partition, then offset by the row
    count of the preceding partitions. Tied rows share a partition, so end `order` with a
    tie-breaker column if there may be many duplicates.
    """
    partitioned = checkpoint(
        df.repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .withColumns(
            {
                RANGE_COLUMN: F.spark_partition_id(),
                output_col: F.monotonically_increasing_id(),
            }
        )
    )
    partition_stats = partitioned.groupBy(RANGE_COLUMN).agg(
        F.count("*").alias("size"), F.max(output_col).alias("last")
    )
    offset = F.sum("size").over(Window.orderBy(RANGE_COLUMN)) - F.col("last")
    # Safe to broadcast: one row per shuffle partition, regardless of input size.
    offsets = F.broadcast(partition_stats.select(RANGE_COLUMN, offset.alias("_offset")))
    numbered = partitioned.join(offsets, RANGE_COLUMN).withColumn(
        output_col, F.col(output_col) + F.col("_offset")
    )
    return numbered.drop(RANGE_COLUMN, "_offset")

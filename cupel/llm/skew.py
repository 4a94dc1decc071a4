"""Skew-resistant joins and running sums for data with hot keys."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cupel.functions.columns import ColumnOrName, as_column, or_else
from cupel.llm.columns import unique_column_name
from cupel.operators.ordered import scan_in_order, sum_before


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the initial number of shuffle partitions, before any AQE coalescing."""
    initial = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return int(initial or spark.conf.get("spark.sql.shuffle.partitions"))


def skew_aware_lookup(
    df: DataFrame,
    key: ColumnOrName,
    lookup: DataFrame,
    output_column: str,
    spread_by: ColumnOrName,
) -> DataFrame:
    """Add `output_column` with the `value` from `lookup` for each row's key, or null if unmatched.

    `lookup` must be staged and have one row per `key` (including null), with `load` giving that
    key's row count in `df`. Keys with more than one partition's share of the rows are salted by
    `spread_by`. There are always fewer hot keys than partitions, which bounds the broadcast size.
    """
    hot_key, salt_count, lookup_key, salt = (
        unique_column_name(df, base_name)
        for base_name in ("hot_key", "salts", "table_key", "salt")
    )
    row_fraction = F.col("load") / lookup.agg(F.sum("load")).scalar()
    lookup = lookup.withColumn(
        "salts", F.ceil(row_fraction * get_shuffle_partitions(df.sparkSession))
    )
    hot_keys = (
        lookup.filter(F.col("salts") > 1)
        .select("key", "salts")
        .toDF(hot_key, salt_count)
    )
    salted_lookup = lookup.select(
        "key", F.explode(F.sequence(F.lit(0), F.col("salts") - 1)), "value"
    )

    key = as_column(key)
    row_salt = F.pmod(F.xxhash64(spread_by), or_else(salt_count, 1))
    join_condition = key.eqNullSafe(F.col(lookup_key)) & (row_salt == F.col(salt))
    return (
        df.join(F.broadcast(hot_keys), key.eqNullSafe(F.col(hot_key)), "left")
        .join(
            salted_lookup.toDF(lookup_key, salt, output_column), join_condition, "left"
        )
        .drop(hot_key, salt_count, lookup_key, salt)
    )


def running_sum_in_hash_order(
    df: DataFrame, key: str, order_by: list[str], value: Column, output_column: str
) -> DataFrame:
    """Add the sum of `value` over preceding rows per key; `order_by` must start with a 64-bit hash.

    The hash's leading bits split each key into a few evenly sized buckets per shuffle partition.
    The result does not depend on the number of buckets.
    """
    prefix_bits = get_shuffle_partitions(df.sparkSession).bit_length() + 1
    bucket = F.shiftright(order_by[0], 64 - prefix_bits)
    return scan_in_order(
        df, [key], order_by, bucket, **{output_column: sum_before(value)}
    )

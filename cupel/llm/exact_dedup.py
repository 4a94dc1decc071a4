"""Skew-aware exact deduplication that keeps heavy hitters out of the shuffle.

A few texts in a crawl, such as error pages and the empty string, have millions of duplicates, and
shuffling by digest would send each such group to a single task. To avoid this skew, a Misra-Gries
sketch finds candidate heavy hitters, and an exact pass over those candidates computes their group
sizes and the ids to keep. This small table is broadcast so that their duplicates are resolved
map-side. Only the remaining digests are shuffled. Everything runs in the JVM.

Texts are compared after collapsing each run of ASCII whitespace to one space; null is treated as
empty. The smallest id in each group is kept, with null ids ordered last.
"""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cupel.functions.columns import ColumnOrName, or_else
from cupel.llm.columns import unique_column_name
from cupel.operators.ranking import top_per_group
from cupel.scratch import stage

# Match only whitespace that needs normalising; skipping single spaces is much faster.
IRREGULAR_WHITESPACE_PATTERN = r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]"

HEAVY_HITTER_SHARE = 1e-4
# A sketch with k counters is guaranteed to report any item found in more than 8 / k of its rows.
COUNTERS_PER_HEAVY_HITTER = 8
SUMMARIES_PER_MERGE = 64


def text_digest(text: ColumnOrName) -> Column:
    """Return the 32-byte SHA-256 digest of the normalised UTF-8 text."""
    return F.unhex(
        F.sha2(
            F.regexp_replace(or_else(text, ""), IRREGULAR_WHITESPACE_PATTERN, " "), 256
        )
    )


def misra_gries(df: DataFrame, item: Column, num_counters: int) -> DataFrame:
    """Return up to `num_counters` values of `item`, including the frequent ones, in one pass.

    Spark's `approx_top_k` aggregate is a mergeable Misra-Gries sketch (Anderson et al., 2017):
    each task keeps a fixed-size counter table and, when it fills up, decrements all counters
    equally and evicts those that reach zero. Only sketches are shuffled. They are merged in two
    stages so that no single task has to read all of them.
    """
    merge_group = (F.spark_partition_id() / SUMMARIES_PER_MERGE).cast("int")
    sketches_df = (
        df.select(item.alias("item"), merge_group.alias("merge"))
        .groupBy("merge")
        .agg(
            F.expr(f"approx_top_k(item, {num_counters}, {num_counters})").alias(
                "counters"
            )
        )
    )
    totals_df = (
        sketches_df.select(F.inline("counters"))
        .groupBy("item")
        .agg(F.sum("count").alias("sum"))
    )
    return totals_df.orderBy(F.desc("sum"), "item").limit(num_counters).select("item")


def find_heavy_hitters(
    digests_df: DataFrame, heavy_share: float = HEAVY_HITTER_SHARE
) -> DataFrame:
    """Find digests that occur in more than `heavy_share` of the staged (`id`, `digest`) rows.

    Returns each `digest` with its exact `keep_id` and `group_size`: fewer than 1 / `heavy_share`
    rows, regardless of input size. A digest missed by the sketch falls back to the regular shuffle.
    """
    if not 1e-5 <= heavy_share <= 1:
        raise ValueError("the heavy share must lie between 0.00001 and 1")
    digest_hash = F.xxhash64("digest")
    candidates_df = misra_gries(
        digests_df, digest_hash, math.ceil(COUNTERS_PER_HEAVY_HITTER / heavy_share)
    )
    exact_counts_df = (
        digests_df.join(
            F.broadcast(candidates_df), digest_hash == F.col("item"), "left_semi"
        )
        .groupBy("digest")
        .agg(F.min("id").alias("keep_id"), F.count("*").alias("group_size"))
    )
    return stage(
        exact_counts_df.filter(
            F.col("group_size") > max(1, heavy_share * digests_df.count())
        )
    )


def _stage_digests(
    documents_df: DataFrame, id_column: str, text_column: str
) -> DataFrame:
    return stage(
        documents_df.select(id_column, text_digest(text_column)).toDF("id", "digest")
    )


def mark_exact_duplicates(
    documents_df: DataFrame,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
    heavy_share: float = HEAVY_HITTER_SHARE,
) -> DataFrame:
    """Return the id, `keep_id`, `group_size`, `kept` flag and binary `digest` for every row.

    Identical rows each count towards `group_size` and get the same flag. Text is hashed in full
    regardless of length and is never shuffled. Other columns are ignored, and empty input
    produces an empty result.
    """
    digests_df = _stage_digests(documents_df, id_column, text_column)
    heavy_hitters_df = F.broadcast(find_heavy_hitters(digests_df, heavy_share))
    digest_window = Window.partitionBy("digest")
    infrequent_df = digests_df.join(
        heavy_hitters_df, "digest", "left_anti"
    ).withColumns(
        {
            "keep_id": F.min("id").over(digest_window),
            "group_size": F.count("*").over(digest_window),
        }
    )
    is_kept = F.col("id").eqNullSafe(F.col("keep_id")).alias("kept")
    marked_df = digests_df.join(heavy_hitters_df, "digest").unionByName(infrequent_df)
    return marked_df.select(
        F.col("id").alias(id_column), "keep_id", "group_size", is_kept, "digest"
    )


def drop_exact_duplicates(
    documents_df: DataFrame,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
    heavy_share: float = HEAVY_HITTER_SHARE,
) -> DataFrame:
    """Deduplicate by text, keeping the row with the smallest id and breaking ties arbitrarily.

    Duplicates of heavy hitters are filtered out before the shuffle. The text is scanned twice. All
    input columns are preserved regardless of name, and empty input produces an empty result.
    """
    digest_column, keep_id_column, rank_column = (
        unique_column_name(documents_df, name)
        for name in ("digest", "winner", "position")
    )
    heavy_hitters_df = find_heavy_hitters(
        _stage_digests(documents_df, id_column, text_column), heavy_share
    )
    prefiltered_df = (
        documents_df.withColumn(digest_column, text_digest(text_column))
        .join(
            F.broadcast(
                heavy_hitters_df.select("digest", "keep_id").toDF(
                    digest_column, keep_id_column
                )
            ),
            digest_column,
            "left",
        )
        .filter(
            F.col(keep_id_column).isNull() | (F.col(keep_id_column) == F.col(id_column))
        )
    )
    deduplicated_df = top_per_group(
        prefiltered_df, [digest_column], [F.asc_nulls_last(id_column)], 1, rank_column
    )
    return deduplicated_df.drop(digest_column, keep_id_column, rank_column)

"""Deduplication, cleaning and validation of market snapshots."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cupel.contracts import Contract
from cupel.contracts.rows import validate_rows
from cupel.functions.columns import or_else
from cupel.functions.dates import date_of, read_minute
from cupel.functions.numbers import percent
from cupel.operators.ranking import latest_per_key
from cupel.operators.reshape import clean_by_type
from cupel.plans.market.bronze import CONTRACT
from cupel.quality.scores import QUALITY_DECISIONS, completeness

CLOCKS = ("ingested_at", "snapshot_ts")


def with_day(bronze: DataFrame) -> DataFrame:
    """Add the `ds` partition column (the snapshot date) if it is missing."""
    if "ds" in bronze.columns:
        return bronze
    return bronze.withColumn("ds", date_of(read_minute("snapshot_ts", " ")))


def arrival_order_columns(bronze: DataFrame) -> list[str]:
    """Return the tiebreakers for equal timestamps, present only for ingested API responses."""
    return [name for name in ("response_id", "position") if name in bronze.columns]


def judged_snapshots(bronze: DataFrame, contract: Contract = CONTRACT) -> DataFrame:
    """Clean and validate the latest record per coin and snapshot, listing failures in `reasons`.

    An invalid latest record does not fall back to an older valid one. Columns outside the contract
    are cleaned by data type and retained.
    """
    tiebreakers = arrival_order_columns(bronze)
    latest = latest_per_key(
        bronze, contract.primary_key, "ingested_at", *tiebreakers
    ).drop(*tiebreakers)
    return validate_rows(
        clean_by_type(with_day(latest), untouched=("id", *CLOCKS)), contract
    )


def filter_valid(validated: DataFrame) -> DataFrame:
    return validated.filter(F.col("reasons").isNull()).drop("reasons")


def get_valid_snapshots(bronze: DataFrame) -> DataFrame:
    return filter_valid(judged_snapshots(bronze))


def score_daily_quality(bronze: DataFrame, contract: Contract = CONTRACT) -> DataFrame:
    """Compute duplicates, success rate, completeness and the quality gate decision per day."""
    bronze_counts = (
        with_day(bronze).groupBy("ds").agg(F.count("*").alias("bronze_rows"))
    )
    validation_stats = (
        judged_snapshots(bronze, contract)
        .groupBy("ds")
        .agg(
            F.count("*").alias("distinct_rows"),
            F.count_distinct("snapshot_ts").alias("snapshots"),
            F.count_if(F.col("reasons").isNull()).alias("silver_rows"),
            F.count("reasons").alias("quarantined_rows"),
            completeness([*contract.names, *CLOCKS]).alias("quality_score"),
        )
    )
    return bronze_counts.join(validation_stats, "ds").select(
        "ds",
        "bronze_rows",
        (F.col("bronze_rows") - F.col("distinct_rows")).alias("duplicates"),
        "snapshots",
        "silver_rows",
        "quarantined_rows",
        percent("silver_rows", "distinct_rows").alias("success_pct"),
        "quality_score",
        QUALITY_DECISIONS.of("quality_score").alias("decision"),
    )


def diff_by_day(before: DataFrame, after: DataFrame) -> DataFrame:
    """Count the rows added, removed and re-ingested per day between two versions of silver."""
    join_keys = ["ds", *CONTRACT.primary_key]
    old_ts, new_ts = F.col("old"), F.col("new")
    return (
        before.select(*join_keys, F.col("ingested_at").alias("old"))
        .join(
            after.select(*join_keys, F.col("ingested_at").alias("new")),
            join_keys,
            "full",
        )
        .groupBy("ds")
        .agg(
            F.count_if(old_ts.isNull()).alias("added"),
            F.count_if(new_ts.isNull()).alias("removed"),
            F.count_if(old_ts != new_ts).alias("changed"),
        )
    )


def build_backfill_report(
    days: DataFrame, changes: DataFrame, silver: DataFrame
) -> DataFrame:
    """Return the silver row counts before and after `changes` for each day in `days`."""
    row_counts = silver.groupBy("ds").agg(F.count("*").alias("rows_after"))
    rows_after, added, removed, changed = (
        or_else(name, 0).alias(name)
        for name in ("rows_after", "added", "removed", "changed")
    )
    return (
        days.join(row_counts, "ds", "left")
        .join(changes, "ds", "left")
        .select("ds", "rebuilt", rows_after, added, removed, changed)
        .withColumn(
            "rows_before", F.col("rows_after") - F.col("added") + F.col("removed")
        )
        .select(
            "ds", "rebuilt", "rows_before", "rows_after", "added", "removed", "changed"
        )
    )

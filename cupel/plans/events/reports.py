"""Daily activity metrics for an event feed."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cupel.functions.aggregates import value_with_max_score
from cupel.functions.columns import holds, or_else
from cupel.functions.dates import date_of
from cupel.functions.labels import Bands
from cupel.functions.numbers import finite
from cupel.functions.text import trim_to_null
from cupel.operators.percentiles import (
    QUARTILES,
    exact_percentiles,
    outlier_fences,
    value_counts,
)
from cupel.scratch import stage

MAGNITUDES = Bands({"bajo": 20, "medio": 50}, "alto")


def daily_activity(events: DataFrame) -> DataFrame:
    """Aggregate events, distinct users, peak hour and valid values by magnitude per day and type.

    A value is valid if it is finite, non-negative and not a high outlier for its event type.
    """
    cleaned = events.dropna(subset=["ts"]).select(
        date_of("ts").alias("fecha"),
        F.hour("ts").alias("hour"),
        or_else(F.lower(trim_to_null("event_type")), "sin dato").alias("event_type"),
        "user_id",
        F.when(F.col("value") >= 0, finite("value")).alias("value"),
    )
    counts = value_counts(cleaned, ["event_type"], "value")
    _, upper_fence = outlier_fences()
    thresholds = exact_percentiles(counts, ["event_type"], QUARTILES).withColumn(
        "ceiling", upper_fence
    )

    group_keys = ["fecha", "event_type"]
    valid_value = F.when(~holds(F.col("value") > F.col("ceiling")), F.col("value"))
    magnitude = F.when(F.col("valid").isNotNull(), MAGNITUDES.of("valid"))
    activity = (
        cleaned.join(stage(thresholds), "event_type", "left")
        .withColumn("valid", valid_value)
        .groupBy(*group_keys)
        .agg(
            F.count("*").alias("event_count"),
            F.count_distinct("user_id").alias("users"),
            F.count_if(F.col("valid").isNull()).alias("rejected"),
            *[
                F.count_if(magnitude == label).alias(label)
                for label in MAGNITUDES.labels
            ],
            F.avg("valid").alias("avg_value"),
            F.max("valid").alias("max_value"),
        )
    )
    hourly_counts = cleaned.groupBy(*group_keys, "hour").count()
    peak_hours = hourly_counts.groupBy(*group_keys).agg(
        value_with_max_score("hour", "count").alias("peak_hour")
    )
    leading_columns = [*group_keys, "event_count", "users"]
    return activity.join(peak_hours, group_keys).select(
        *leading_columns, "peak_hour", *activity.drop(*leading_columns).columns
    )

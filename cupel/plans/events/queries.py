"""Entry points that run event reports on a directory of raw tables."""

from pyspark.sql import DataFrame, SparkSession

from cupel.plans.events.reports import daily_activity
from cupel.sources.raw import read_raw


def events_daily_activity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return daily activity, peak hour and magnitude bands (excluding outliers) per event type."""
    return daily_activity(read_raw(spark, source_dir, "events"))

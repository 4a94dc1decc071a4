"""Monitoring reports that read from a directory of raw tables."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from cupel.functions.dates import date_of
from cupel.plans.monitoring import checks
from cupel.quality import fingerprint, profile
from cupel.sources.raw import ROW_POSITION_COLUMNS, read_payloads, read_raw

# Default as-of time for the sales quality checks: noon on the day after Q1 2025 ended.
QUARTER_CLOSE = datetime(2025, 4, 1, 12)


def _read_raw_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_raw(spark, source_dir, "ventas_raw").drop("ingested_at")


def _read_sales_with_load_date(
    spark: SparkSession, source_dir: str
) -> tuple[DataFrame, str, list[str]]:
    raw_sales = read_raw(spark, source_dir, "ventas_raw")
    sales = raw_sales.withColumn("load_date", date_of("ingested_at"))
    return sales, "load_date", raw_sales.drop("ingested_at").columns


def profile_column_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Profile each raw sales column: role, date range and null, distinct and unparseable counts."""
    return profile.profile_columns(_read_raw_sales(spark, source_dir))


def profile_sampled_roles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Infer raw sales column roles from a random sample of 2,000 rows to reduce cost."""
    return profile.infer_roles_from_sample(
        _read_raw_sales(spark, source_dir), place=ROW_POSITION_COLUMNS
    )


def profile_trust_score(spark: SparkSession, source_dir: str) -> DataFrame:
    """Infer the raw sales business key and compute a trust score from nulls and duplicates."""
    return profile.trust_score(_read_raw_sales(spark, source_dir))


def profile_numeric_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute exact percentiles and an outlier count for each numeric market column."""
    return profile.numeric_summary(read_raw(spark, source_dir, "crypto_markets"))


def profile_approximate_networks(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute approximate distinct counts and percentiles of station readings per network."""
    return checks.compute_approx_network_stats(
        read_payloads(spark, source_dir, "station_snapshots")
    )


def quality_six_dimensions(
    spark: SparkSession, source_dir: str, as_of: datetime = QUARTER_CLOSE
) -> DataFrame:
    """Score raw sales completeness, uniqueness, validity, consistency, accuracy and freshness."""
    raw_sales = read_raw(spark, source_dir, "ventas_raw")
    return checks.score_sales_quality(
        raw_sales, read_raw(spark, source_dir, "clientes_raw"), as_of
    )


def load_fingerprint(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute a SHA-256 fingerprint of each daily sales load, independent of row order."""
    return fingerprint.fingerprints(*_read_sales_with_load_date(spark, source_dir))


def load_checksum(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute a checksum of each daily sales load without sorting."""
    return fingerprint.compute_checksums(*_read_sales_with_load_date(spark, source_dir))

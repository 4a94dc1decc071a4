"""Entry points that run exchange-rate jobs and reports on a directory of raw tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cupel.plans.fx import bronze, gold, jobs, reports, silver
from cupel.scratch import checkpoint, stage
from cupel.sources.raw import read_payloads
from cupel.warehouse import Warehouse, without_lineage

# Default currency selection and display names for the dashboard.
WATCHED_CODES = ("USD", "EUR", "BRL", "CLP", "UYU", "GBP")
CURRENCY_NAMES = {"EUR": "Euro", "CLP": "Peso chileno", "UYU": "Peso uruguayo"}


def _read_responses(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_payloads(spark, source_dir, "fx_responses")


def _read_payloads(spark: SparkSession, source_dir: str) -> DataFrame:
    return bronze.deduplicate_payloads(
        bronze.validate_responses(_read_responses(spark, source_dir))
    )


def _read_rates(spark: SparkSession, source_dir: str) -> DataFrame:
    return silver.rates(bronze.parse_valid_payloads(_read_responses(spark, source_dir)))


def fx_bronze_ingest(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return valid payloads, deduplicated by the hash of their canonical JSON."""
    warehouse = Warehouse.scratch(spark)
    jobs.ingest(warehouse, _read_responses(spark, source_dir))
    return warehouse.read(jobs.BRONZE).select(
        "payload_hash",
        "response_id",
        "ingested_at",
        "base_currency",
        "api_timestamp",
        "rate_count",
    )


def fx_rates_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the first ingested valid rate for each timestamp and currency."""
    warehouse = Warehouse.scratch(spark)
    jobs.load_rates(warehouse, _read_payloads(spark, source_dir))
    return warehouse.read(jobs.RATES).drop("fecha")


def fx_currency_dimension(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each currency with its first and last quote timestamps."""
    warehouse = Warehouse.scratch(spark)
    jobs.merge_currencies(warehouse, _read_rates(spark, source_dir))
    return without_lineage(warehouse.read(jobs.DIM_CURRENCY))


def fx_ars_fact(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each rate in pesos, with its percentage change since the currency's previous quote."""
    warehouse = Warehouse.scratch(spark)
    jobs.run(warehouse, _read_responses(spark, source_dir))
    dim_time = warehouse.read(jobs.DIM_TIME).select(
        "api_timestamp", "hour_of_day", "day_of_week"
    )
    return (
        warehouse.read(jobs.FACT)
        .join(dim_time, "api_timestamp")
        .select(
            "api_timestamp",
            "currency_code",
            "clear_ts",
            "hour_of_day",
            "day_of_week",
            "rate_per_usd",
            "ars_per_usd",
            "ars_per_currency",
            "currency_per_ars",
            "variation_pct_vs_previous",
        )
    )


def fx_latest_movers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the latest rates with top-price and top-mover ranks and rate change alerts."""
    quotes = gold.join_peso_rates(stage(_read_rates(spark, source_dir)))
    return reports.movers(reports.get_latest_facts(quotes))


def fx_selected_history(
    spark: SparkSession,
    source_dir: str,
    codes: tuple[str, ...] = WATCHED_CODES,
    search: str = " PESO ",
) -> DataFrame:
    """Return the peso rate history for `codes`, flagging currencies whose name matches `search`."""
    currency_filter = F.col("currency_code").isin([*codes, gold.HOME_CURRENCY])
    quotes = gold.join_peso_rates(
        checkpoint(_read_rates(spark, source_dir).filter(currency_filter))
    )
    return reports.history(gold.build_peso_fact(quotes), codes, CURRENCY_NAMES, search)


def fx_daily_open_close(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return daily open, high, low, close, percentage change and volatility per currency."""
    return reports.daily_open_close(_read_rates(spark, source_dir))


def fx_cross_rates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the daily closing cross rate for each currency pair."""
    rates = _read_rates(spark, source_dir).drop("base_currency", "response_id")
    return reports.closing_cross_rates(stage(rates))

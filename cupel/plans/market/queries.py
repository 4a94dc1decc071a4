"""Market jobs and reports, run from a folder of raw tables."""

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cupel.plans import flows
from cupel.plans.market import gold, jobs, reports, silver
from cupel.quality.scores import outcome_distribution
from cupel.scratch import stage
from cupel.sources.raw import (
    read_payloads,
    read_raw,
    read_raw_if_exists,
    read_raw_or_empty,
)
from cupel.sources.scans import get_max_value
from cupel.warehouse import Warehouse, without_lineage


def _read_valid_snapshots(spark: SparkSession, source_dir: str) -> DataFrame:
    return silver.get_valid_snapshots(read_raw(spark, source_dir, "crypto_markets"))


def _build_coin_abt(spark: SparkSession, source_dir: str) -> DataFrame:
    return gold.build_coin_abt(
        gold.build_snapshot_fact(_read_valid_snapshots(spark, source_dir))
    )


def _cast_timestamps(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {name: F.col(name).cast("timestamp_ntz") for name in silver.CLOCKS}
    )


def market_bronze_ingest(spark: SparkSession, source_dir: str) -> DataFrame:
    """Ingest market responses that have the required columns and return the typed coin rows."""
    warehouse = Warehouse.scratch(spark)
    jobs.ingest_markets(warehouse, read_payloads(spark, source_dir, "market_responses"))
    return _cast_timestamps(warehouse.read(jobs.BRONZE).drop("position", "ds"))


def market_global_ingest(spark: SparkSession, source_dir: str) -> DataFrame:
    """Ingest global market responses and return one flattened row per response."""
    warehouse = Warehouse.scratch(spark)
    jobs.ingest_global(warehouse, read_raw(spark, source_dir, "market_responses"))
    return _cast_timestamps(warehouse.read(jobs.BRONZE_GLOBAL))


def market_silver_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the latest cleaned record per coin and snapshot, labelled silver or quarantine."""
    warehouse = Warehouse.scratch(spark)
    jobs.load_silver(warehouse, read_raw(spark, source_dir, "crypto_markets"))
    all_snapshots = warehouse.read(jobs.SILVER).unionByName(
        warehouse.read(jobs.QUARANTINE), allowMissingColumns=True
    )
    return all_snapshots.select(
        "id",
        "snapshot_ts",
        "ingested_at",
        "ds",
        "symbol",
        "name",
        "current_price",
        "market_cap",
        "ath_date",
        "last_updated",
        F.when(F.col("reasons").isNull(), "silver")
        .otherwise("quarantine")
        .alias("status"),
        "reasons",
    )


def market_quality_gate(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report daily duplicates, success rate, completeness and whether to proceed, warn or halt."""
    return silver.score_daily_quality(read_raw(spark, source_dir, "crypto_markets"))


def market_quarantine_reasons(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count each day's accepted snapshots, and its rejected snapshots by failure reason."""
    validated = silver.judged_snapshots(read_raw(spark, source_dir, "crypto_markets"))
    return outcome_distribution(validated, "ds")


def market_day_backfill(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build silver without the latest ingestion date, then backfill it and report the changes."""
    warehouse = Warehouse.scratch(spark)
    snapshots = read_raw(spark, source_dir, "crypto_markets")
    ingestion_date = F.col("ingested_at").substr(1, 10)
    is_new = ingestion_date == F.lit(get_max_value(snapshots, ingestion_date))
    jobs.load_silver(warehouse, snapshots.filter(~is_new))
    return jobs.backfill(warehouse, snapshots, is_new)


def market_coin_dimension(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build the coin dimension from each coin's latest valid snapshot."""
    warehouse = Warehouse.scratch(spark)
    jobs.build_coin_dimension(warehouse, _read_valid_snapshots(spark, source_dir))
    return warehouse.read(jobs.DIM_COIN)


def market_snapshot_fact(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the snapshot fact table with spreads and ratios, joined to the date dimension."""
    warehouse = Warehouse.scratch(spark)
    jobs.build_star(warehouse, stage(_read_valid_snapshots(spark, source_dir)))
    facts = without_lineage(warehouse.read(jobs.FACT))
    keys = [*jobs.FACT.key, "fecha_id"]
    return facts.join(warehouse.read(jobs.DIM_DATE), "fecha_id").select(
        *keys, "trimestre", "dia_semana", "es_fin_de_semana", *facts.drop(*keys).columns
    )


def market_global_daily_fact(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the last ingested global market measures for each day."""
    warehouse = Warehouse.scratch(spark)
    jobs.build_global_fact(
        warehouse, read_raw_or_empty(spark, source_dir, "global_market")
    )
    return without_lineage(warehouse.read(jobs.GLOBAL_FACT))


def market_abt(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build one row per coin: latest state, historical stats, shares, tiers and global measures."""
    warehouse = Warehouse.scratch(spark)
    global_market = read_raw_if_exists(spark, source_dir, "global_market")
    jobs.build_coin_table(
        warehouse, _read_valid_snapshots(spark, source_dir), global_market
    )
    return without_lineage(warehouse.read(jobs.COIN_ABT))


def market_end_to_end_run(spark: SparkSession, source_dir: str) -> DataFrame:
    """Run the pipeline from raw responses to gold and report the health of all nine tables."""
    warehouse = Warehouse.scratch(spark)
    flows.market(warehouse, source_dir)
    return jobs.check_table_health(warehouse)


def market_overview_kpis(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the overview KPIs: tracked coin totals, global market totals and dominance."""
    return reports.overview(
        gold.get_latest_snapshots(_read_valid_snapshots(spark, source_dir)),
        gold.build_global_daily_fact(
            read_raw_or_empty(spark, source_dir, "global_market")
        ),
    )


def market_leaderboards(spark: SparkSession, source_dir: str) -> DataFrame:
    """List top coins by market cap, gain, loss, spread, distance from all-time high and rank."""
    latest = gold.get_latest_snapshots(_read_valid_snapshots(spark, source_dir))
    return reports.leaderboards(gold.with_measures(latest))


def market_price_screener(
    spark: SparkSession,
    source_dir: str,
    price_range: tuple[float, float] = (1, 10_000),
    rank_limit: int = 50,
    coin_names: Collection[str] | None = None,
) -> DataFrame:
    """Filter coins by price range and rank limit, flagging those selected for comparison."""
    latest = gold.get_latest_snapshots(_read_valid_snapshots(spark, source_dir))
    return reports.price_screener(latest, price_range, rank_limit, coin_names)


def market_dominance_top_others(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the top ten coins by market cap, plus one aggregate row for the rest."""
    return reports.concentration(_build_coin_abt(spark, source_dir))


def market_tier_shares(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return coin counts and market cap share by size, price and volatility tier."""
    return reports.tier_shares(_build_coin_abt(spark, source_dir))


def market_price_drift(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report daily volume, price range and day-over-day drift in the mean price."""
    return reports.price_drift(_read_valid_snapshots(spark, source_dir))


def market_panel_features(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build the daily coin panel with lagged returns and a next-day label."""
    return gold.build_daily_panel(_read_valid_snapshots(spark, source_dir))

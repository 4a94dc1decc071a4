"""Entry points that run station jobs and reports against a directory of raw tables."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cupel.operators.ranking import latest_per_key
from cupel.plans.stations import gold, jobs, reports, silver
from cupel.scratch import stage
from cupel.sources.raw import read_payloads, read_raw
from cupel.sources.scans import get_max_value
from cupel.warehouse import Warehouse, without_lineage


def _read_snapshots(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_payloads(spark, source_dir, "station_snapshots")


def _load_readings(spark: SparkSession, source_dir: str) -> DataFrame:
    return silver.deduplicate_readings(_read_snapshots(spark, source_dir))


def station_bronze_ingest(spark: SparkSession, source_dir: str) -> DataFrame:
    """Ingest network API responses and return one row per station per successful response."""
    warehouse = Warehouse.scratch(spark)
    jobs.ingest(warehouse, read_payloads(spark, source_dir, "bike_responses"))
    bronze_readings = without_lineage(warehouse.read(jobs.BRONZE))
    return bronze_readings.drop("ingestion_id", "ds", "run", "watermark")


def station_status_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load the first valid reading per active station and poll, with occupancy metrics."""
    warehouse = Warehouse.scratch(spark)
    jobs.load_status(warehouse, _read_snapshots(spark, source_dir))
    return warehouse.read(jobs.STATUS).drop("hour_bucket")


def station_dimension_merge(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each station's latest attributes, network name, and first and last seen timestamps."""
    warehouse = Warehouse.scratch(spark)
    jobs.merge_dimensions(warehouse, _load_readings(spark, source_dir))
    stations = warehouse.read(jobs.DIM_STATION)
    network_names = warehouse.read(jobs.DIM_NETWORK).select(
        "network_id", "network_name"
    )
    return stations.join(network_names, "network_id").select(
        "station_id",
        *network_names.columns,
        *stations.drop("station_id", "network_id").columns
    )


def station_current_state(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each station's latest valid reading, availability level and live map marker size."""
    warehouse = Warehouse.scratch(spark)
    jobs.upsert_current_state(
        warehouse, silver.get_latest_readings(_read_snapshots(spark, source_dir))
    )
    return warehouse.read(jobs.CURRENT)


def station_hourly_fact(spark: SparkSession, source_dir: str) -> DataFrame:
    """Run a full load and return the hourly facts, flagging hours in the refresh window."""
    warehouse = Warehouse.scratch(spark)
    snapshots = _read_snapshots(spark, source_dir)
    as_of = get_max_value(snapshots, "ingested_at")
    jobs.run(warehouse, snapshots, as_of)
    return warehouse.read(jobs.HOURLY).withColumn(
        "refreshed", jobs.is_in_refresh_window(as_of)
    )


def station_incremental_refresh(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report skipped, inserted and rebuilt row counts for three incremental runs.

    The batches are the earlier polls, the remaining polls and the API responses. The second batch
    starts at the first row of the latest poll.
    """
    warehouse = Warehouse.scratch(spark)
    snapshots = read_raw(spark, source_dir, "station_snapshots")
    ingestion_metadata = snapshots.select("ingested_at", "ingestion_id")
    cutoff_row = ingestion_metadata.orderBy(
        F.desc("ingested_at"), "ingestion_id"
    ).first()
    in_first_batch = F.col("ingestion_id") < (
        cutoff_row.ingestion_id if cutoff_row else 0
    )
    batches = [
        {"polls": snapshots.filter(in_first_batch)},
        {"polls": snapshots.filter(~in_first_batch)},
        {"responses": read_payloads(spark, source_dir, "bike_responses")},
    ]
    run_reports = []
    for run_number, batch in enumerate(batches, 1):
        run_result = jobs.deliver(warehouse, **batch, number=run_number, catch_up=False)
        run_reports.append(jobs.build_run_report(warehouse, run_result))
    return reduce(DataFrame.union, run_reports)


def station_network_kpis(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute current KPIs for each network."""
    latest_readings = silver.get_latest_readings(_read_snapshots(spark, source_dir))
    return reports.compute_network_kpis(gold.build_current_state(latest_readings))


def station_system_kpis(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute current KPIs across all networks."""
    return reports.compute_system_kpis(
        silver.get_latest_readings(_read_snapshots(spark, source_dir))
    )


def station_hour_of_day_pattern(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute occupancy by network and hour of day, flagging the hour with the most empty time."""
    return reports.compute_hour_of_day_pattern(
        gold.build_hourly_fact(_load_readings(spark, source_dir))
    )


def station_critical_ranking(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rank each network's top ten stations by share of time empty and by share of time full."""
    status = stage(_load_readings(spark, source_dir))
    stations = latest_per_key(status, ["station_id"], "snapshot_at")
    return reports.rank_critical_stations(gold.build_hourly_fact(status), stations)


def station_city_comparison(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compare cities by mean occupancy and station count."""
    status = stage(_load_readings(spark, source_dir))
    networks = gold.build_network_dimension(gold.get_latest_network_stations(status))
    return reports.compare_cities(gold.build_hourly_fact(status), networks)


def station_empty_heatmap(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build a heatmap of the share of time without bikes, by station and hour of day."""
    return reports.build_empty_station_heatmap(
        gold.build_hourly_fact(_load_readings(spark, source_dir))
    )


def station_usage_abt(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build one wide row per station with attributes, usage metrics and a redistribution flag."""
    readings = silver.deduplicate_readings(
        _read_snapshots(spark, source_dir), gold.USAGE_EXTRAS
    )
    return gold.build_usage_table(readings)

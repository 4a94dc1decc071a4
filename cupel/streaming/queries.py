"""Queries that replay a raw table through a streaming job and return its final stored output."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from cupel.functions.dates import date_of
from cupel.plans.stations import jobs
from cupel.quality.scores import outcome_distribution
from cupel.sources.raw import SCHEMAS, read_raw
from cupel.streaming import sales, stations
from cupel.streaming.runner import replay
from cupel.warehouse import Warehouse


def _replay_readings(
    spark: SparkSession,
    source_dir: str,
    job: Callable[[Warehouse, DataFrame], StreamingQuery],
) -> Warehouse:
    warehouse = Warehouse.scratch(spark)
    readings = read_raw(spark, source_dir, "station_snapshots")
    replay(
        readings, SCHEMAS["station_snapshots"], "ingestion_id", partial(job, warehouse)
    )
    return warehouse


def stream_station_status(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the first valid reading per station and poll, written exactly once."""
    status = _replay_readings(spark, source_dir, stations.start_status).read(
        jobs.STATUS
    )
    return status.select(
        "station_id",
        "snapshot_at",
        "network_id",
        "free_bikes",
        "empty_slots",
        "total_slots",
        "occupancy_rate",
        "is_empty",
        "is_full",
    )


def stream_station_hourly(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return hourly station aggregates by event time, updated with late-arriving readings."""
    return _replay_readings(spark, source_dir, stations.start_hourly).read(jobs.HOURLY)


def stream_station_current(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the latest valid reading per station; out-of-order readings never overwrite it."""
    return _replay_readings(spark, source_dir, stations.start_live).read(stations.LIVE)


def stream_late_readings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the side output of readings that arrived more than three complete hours late."""
    late = _replay_readings(spark, source_dir, stations.start_lateness).read(
        stations.LATE
    )
    return late.select(
        "ingestion_id",
        "network_id",
        "station_id",
        "ingested_at",
        "stream_clock",
        "cutoff",
    )


def stream_network_activity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count distinct valid readings per network and hour, including late arrivals."""
    return _replay_readings(spark, source_dir, stations.start_activity).read(
        stations.ACTIVITY
    )


def stream_ventas_quarantine(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count sales per load date and validation outcome: accepted, or the rejection reasons."""
    warehouse = Warehouse.scratch(spark)
    raw = read_raw(spark, source_dir, "ventas_raw")
    replay(
        raw,
        SCHEMAS["ventas_raw"],
        "ingested_at",
        partial(sales.start_validation, warehouse),
    )
    load_date = date_of("ingested_at").alias("load_date")
    accepted = warehouse.read(sales.ACCEPTED).select(load_date)
    quarantined = warehouse.read(sales.QUARANTINE).select(load_date, "reasons")
    return outcome_distribution(
        accepted.unionByName(quarantined, allowMissingColumns=True), "load_date"
    )

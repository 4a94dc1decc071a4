"""Run zone jobs and reports against a directory of raw tables."""

from pyspark.sql import DataFrame, SparkSession

from cupel.plans.networks import silver
from cupel.plans.zones import gold, jobs, reports
from cupel.scratch import checkpoint, stage
from cupel.session import run_concurrently
from cupel.sources.raw import read_payloads, read_raw
from cupel.warehouse import Warehouse


def _load_availability(spark: SparkSession, source_dir: str) -> DataFrame:
    return silver.rows_of(
        silver.AVAILABILITY, read_payloads(spark, source_dir, "station_snapshots")
    )


def _load_daily_stations(spark: SparkSession, source_dir: str) -> DataFrame:
    return silver.build_stations_with_neighbourhoods(
        read_raw(spark, source_dir, "station_snapshots"),
        read_raw(spark, source_dir, "barrios"),
    )


def _load_station_dimension(spark: SparkSession, source_dir: str) -> DataFrame:
    return gold.build_station_dimension(_load_daily_stations(spark, source_dir))


def _load_occupancy(spark: SparkSession, source_dir: str) -> DataFrame:
    return gold.build_hourly_occupancy(
        _load_availability(spark, source_dir),
        _load_station_dimension(spark, source_dir),
    )


def zone_station_dimension(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the latest record for each station, with its zone key."""
    warehouse = Warehouse.scratch(spark)
    jobs.build_dimensions(
        warehouse, checkpoint(_load_daily_stations(spark, source_dir))
    )
    return warehouse.read(jobs.DIM_STATION.target)


def zone_hourly_occupancy_fact(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return hourly occupancy per station, with the share of time spent in each role."""
    warehouse = Warehouse.scratch(spark)
    availability_df, stations_df = run_concurrently(
        spark,
        lambda: stage(_load_availability(spark, source_dir).drop("timestamp_api")),
        lambda: stage(_load_station_dimension(spark, source_dir)),
    )
    jobs.build_occupancy(warehouse, availability_df, stations_df)
    return warehouse.read(jobs.OCCUPANCY.target).drop("fecha_id")


def zone_station_current_type(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each station's current role (return, balanced or rental) and critical status."""
    warehouse = Warehouse.scratch(spark)
    jobs.build_current_state(warehouse, _load_availability(spark, source_dir))
    return warehouse.read(jobs.CURRENT.target)


def zone_time_band_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return mean available bikes and docks by zone, local time band and day type."""
    return reports.build_time_band_profile(_load_occupancy(spark, source_dir))


def zone_critical_hours(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each zone's bottom three local hours by available bikes and by available docks."""
    return reports.rank_critical_hours(_load_occupancy(spark, source_dir))


def zone_hour_drilldown(
    spark: SparkSession,
    source_dir: str,
    tipo_dia: str | None = None,
    comuna: str | None = None,
    barrio: str | None = None,
) -> DataFrame:
    """Return hourly availability and critical hours by day type, district and neighbourhood."""
    stations_df = stage(_load_station_dimension(spark, source_dir))
    occupancy_df = gold.build_hourly_occupancy(
        _load_availability(spark, source_dir), stations_df
    )
    return reports.build_hourly_drilldown(
        occupancy_df, stations_df, tipo_dia, comuna, barrio
    )


def zone_station_role_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each station's percentage of time in the return, balanced and rental roles."""
    stations_df = checkpoint(_load_station_dimension(spark, source_dir))
    occupancy_df = gold.build_hourly_occupancy(
        _load_availability(spark, source_dir), stations_df
    )
    return reports.build_role_profile(occupancy_df, stations_df)


def zone_availability_means(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return current mean available bikes and docks per neighbourhood and per district."""
    current_df = gold.current_roles(_load_availability(spark, source_dir))
    return reports.compute_availability_means(
        current_df, _load_station_dimension(spark, source_dir)
    )


def zone_role_leaders(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the top ten stations by share of time in each role: return, balanced and rental."""
    return reports.rank_stations_by_role(zone_station_role_profile(spark, source_dir))


def zone_live_kpis(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return current counts of available bikes, free docks and unbalanced stations per network."""
    return reports.compute_live_kpis(
        gold.current_roles(_load_availability(spark, source_dir))
    )

"""Station table definitions and incremental load jobs.

Polls and raw API responses share one bronze table. The silver and hourly fact tables are
partitioned by hour, so a run touches only the most recent partitions.
"""

import logging
from datetime import datetime, timedelta
from typing import Any, NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cupel.functions.columns import holds, alias_columns
from cupel.functions.dates import date_of, start_of_hour, time_literal
from cupel.operators.ranking import latest_per_key
from cupel.operators.reshape import combine_counts
from cupel.plans.stations import bronze, gold, silver
from cupel.scratch import checkpoint, stage
from cupel.session import run_concurrently
from cupel.sources.literals import create_literal_df
from cupel.sources.raw import SCHEMAS
from cupel.sources.scans import filter_after_watermark, get_max_value
from cupel.warehouse import (
    Partitions,
    Table,
    Warehouse,
    insert_new,
    merge,
    upsert,
    with_lineage,
)
from cupel.warehouse.merges import (
    build_partition_filter,
    insert_first,
    null_safe_filter_join,
)

log = logging.getLogger(__name__)

BRONZE = Table(
    "bronze.station_readings",
    ("ingestion_id", "response_id", "position"),
    ("ds", "run"),
)
FAILED = Table("bronze.failed_network_requests", ("response_id",))
STATUS = Table("silver.station_status", ("station_id", "snapshot_at"), ("hour_bucket",))
DIM_NETWORK = Table("gold.dim_network", ("network_id",))
DIM_STATION = Table("gold.dim_station", ("station_id",))
CURRENT = Table("gold.station_current", ("station_id",))
HOURLY = Table(
    "gold.fact_station_hourly",
    ("station_id", "network_id", "hour_bucket"),
    ("hour_bucket",),
    rebalance=False,
)

# Number of completed hours that a refresh reprocesses to pick up late-arriving readings.
LATE_HOURS = 3
# For batches with up to this many dates, one scan per date is cheaper than shuffling the payloads.
FEW_DAYS = 8


class RunResult(NamedTuple):
    """A completed run's number and the `hour_bucket` predicate for the fact rows it wrote."""

    number: int
    rebuilt_hours: Column


def ingest(
    warehouse: Warehouse,
    responses: DataFrame | None = None,
    polls: DataFrame | None = None,
    run: int = 1,
    watermark: datetime | None = None,
) -> None:
    """Append new readings from polls and API responses to bronze, and record failed requests.

    Each reading is tagged with its `run` and the silver `watermark` at ingestion time.
    """
    readings = polls
    if readings is None:
        readings = create_literal_df(warehouse.spark, [], SCHEMAS["station_snapshots"])
    if responses is not None:
        parsed = checkpoint(bronze.parse_responses(responses))
        failed_count = insert_new(
            warehouse, FAILED, parsed.dropna(subset=["cause"]).drop("network")
        )
        log.info("%s: %d new rows", FAILED.name, failed_count)
        readings = bronze.explode_stations(parsed).unionByName(
            readings, allowMissingColumns=True
        )
    readings = readings.withColumns(
        {
            "ds": date_of("ingested_at"),
            "run": F.lit(run),
            "watermark": time_literal(watermark),
        }
    )
    days = [
        row.ds
        for row in readings.select("ds")
        .distinct()
        .selectExpr("string(ds) ds")
        .collect()
    ]
    if warehouse.has_rows(BRONZE):
        affected_partitions = create_literal_df(warehouse.spark, zip(days), "ds string")
        existing = warehouse.read(
            BRONZE, build_partition_filter(affected_partitions, ["ds"])
        )
        join_keys = [
            name
            for name in BRONZE.key
            if name in readings.columns and name in existing.columns
        ]
        readings = null_safe_filter_join(readings, existing, join_keys, "left_anti")
    readings = with_lineage(readings)

    def append_day(day: str | None) -> int:
        daily_readings = readings.filter(
            F.col("ds").eqNullSafe(F.lit(day).cast("date"))
        )
        return warehouse.append(BRONZE, daily_readings, into={"ds": day, "run": run})

    write_by_day = 0 < len(days) <= FEW_DAYS
    inserted_count = (
        sum(map(append_day, days))
        if write_by_day
        else warehouse.append(BRONZE, readings)
    )
    log.info("%s: %d new rows", BRONZE.name, inserted_count)


def insert_readings(warehouse: Warehouse, snapshots: DataFrame) -> int:
    """Insert the first valid reading for each station and snapshot time not yet in silver."""
    readings = silver.build_status_candidates(snapshots)
    readings = stage(readings.withColumn("hour_bucket", start_of_hour("snapshot_at")))
    return insert_first(
        warehouse, STATUS, readings, silver.get_arrival_order_columns(snapshots)
    )


def get_watermark(
    warehouse: Warehouse, lookback: timedelta = timedelta(0)
) -> datetime | None:
    """Return the latest snapshot time in silver, minus `lookback` to allow for late arrivals."""
    if (
        latest_hour := _get_max_partition_value(warehouse, STATUS, "hour_bucket")
    ) is None:
        return None
    latest_partition = warehouse.read(
        STATUS, F.col("hour_bucket") == time_literal(latest_hour)
    )
    return get_max_value(latest_partition, "snapshot_at") - lookback


def load_status(
    warehouse: Warehouse, snapshots: DataFrame, lookback: timedelta = timedelta(0)
) -> int:
    """Load bronze rows newer than the watermark into silver."""
    watermark = get_watermark(warehouse, lookback)
    return insert_readings(
        warehouse, filter_after_watermark(snapshots, "ingested_at", watermark)
    )


def merge_dimensions(warehouse: Warehouse, status: DataFrame) -> None:
    """Merge readings into both dimensions and the current state. Batch order does not matter."""
    network_stations = checkpoint(gold.get_latest_network_stations(status))
    networks = gold.build_network_dimension(network_stations)
    stations = gold.station_dimension(network_stations)
    latest = latest_per_key(network_stations, ["station_id"], "last_seen")
    run_concurrently(
        warehouse.spark,
        lambda: upsert(
            warehouse, DIM_NETWORK, networks, prefer=gold.get_network_dedup_order()
        ),
        lambda: merge(warehouse, DIM_STATION, stations, gold.station_dimension),
        lambda: upsert_current_state(
            warehouse, latest.withColumnRenamed("last_seen", "snapshot_at")
        ),
    )


def upsert_current_state(warehouse: Warehouse, latest: DataFrame) -> None:
    upsert(
        warehouse,
        CURRENT,
        gold.build_current_state(latest),
        prefer=[F.desc("snapshot_at")],
    )


def is_in_refresh_window(as_of: datetime | None) -> Column:
    """Return a predicate for the `hour_bucket` values rebuilt by a refresh at `as_of`."""
    return F.col("hour_bucket") >= start_of_hour(time_literal(as_of), LATE_HOURS)


def rebuild_hourly_fact(warehouse: Warehouse, hours: Column | Partitions) -> None:
    """Rebuild facts from silver for `hours`: explicit partitions or an `hour_bucket` predicate."""
    readings = warehouse.read(STATUS, hours).drop("hour_bucket")
    # A single shuffle serves both the aggregation and the output file layout.
    readings = readings.repartitionByRange(
        start_of_hour("snapshot_at"), "network_id", "station_id"
    )
    warehouse.replace_partitions(HOURLY, gold.build_hourly_fact(readings), hours)


def run(
    warehouse: Warehouse,
    snapshots: DataFrame,
    as_of: datetime | None = None,
    lookback: timedelta = timedelta(0),
    catch_up: bool = True,
) -> Column:
    """Load bronze rows into silver, refresh gold, and return a predicate for the rebuilt hours.

    The dimensions and current state are updated from every hour that may contain new readings.
    The fact table is rebuilt for the refresh window at `as_of` (default: the latest poll time)
    and, with `catch_up`, for any hours not yet processed. It is written last because its latest
    partition acts as the high-water mark for gold.
    """
    load_status(warehouse, snapshots, lookback)
    last_built_hour = _get_max_partition_value(warehouse, HOURLY, "hour_bucket")
    incremental_filter = _is_at_or_after_hour(
        last_built_hour and last_built_hour - lookback
    )
    merge_dimensions(warehouse, warehouse.read(STATUS, incremental_filter))

    rebuild_filter = _is_at_or_after_hour(last_built_hour) if catch_up else F.lit(False)
    if last_built_hour or not catch_up:
        rebuild_filter |= is_in_refresh_window(
            as_of or get_max_value(snapshots, "ingested_at")
        )
    rebuild_hourly_fact(warehouse, rebuild_filter)
    return rebuild_filter


def deliver(
    warehouse: Warehouse,
    polls: DataFrame | None = None,
    responses: DataFrame | None = None,
    number: int | None = None,
    lookback: timedelta = timedelta(0),
    catch_up: bool = True,
) -> RunResult:
    """Process a batch of polls, API responses or both through bronze, silver and gold.

    Readings at or before the watermark stay in bronze and are counted in a warning; a later run
    with a large enough `lookback` backfills them. Run 1 always builds all hours. A batch can safely
    be replayed, or retried after an interruption.
    """
    number = number or (_get_max_partition_value(warehouse, BRONZE, "run") or 0) + 1
    watermark = get_watermark(warehouse, lookback)
    ingest(warehouse, responses, polls, number, watermark)
    if watermark and (
        skipped_count := _read_bronze_for_run(warehouse, number)
        .filter(_is_skipped())
        .count()
    ):
        log.warning(
            "%d readings came at or below the watermark %s", skipped_count, watermark
        )
    partition_filter = watermark and F.col("ds") >= date_of(time_literal(watermark))
    readings = warehouse.read(BRONZE, partition_filter)
    return RunResult(
        number, run(warehouse, readings, None, lookback, catch_up or number == 1)
    )


def build_run_report(warehouse: Warehouse, last_run: RunResult) -> DataFrame:
    """Report the latest run's row counts and the table totals for each network.

    `inserted` counts silver rows newer than the run's watermark, so it includes existing rows when
    a `lookback` was used. `uncovered` counts readings not aggregated into any fact row.
    """
    received = _read_bronze_for_run(warehouse, last_run.number)
    row_count, watermark = received.agg(F.count("*"), F.min("watermark")).first()
    watermark = watermark if row_count else get_watermark(warehouse)
    is_new = ~holds(F.col("snapshot_at") <= time_literal(watermark))

    def agg_by_network(table: Table, **metrics: Column) -> DataFrame:
        return warehouse.read(table).groupBy("network_id").agg(*alias_columns(metrics))

    in_run = F.col("run") == last_run.number
    counts = [
        agg_by_network(
            BRONZE,
            received=F.count_if(in_run),
            skipped=F.count_if(in_run & _is_skipped()),
        ),
        agg_by_network(STATUS, inserted=F.count_if(is_new), readings=F.count("*")),
        agg_by_network(DIM_STATION, stations=F.count("*")),
        agg_by_network(CURRENT, bikes=F.sum("free_bikes")),
        agg_by_network(
            HOURLY,
            facts_written=F.count_if(last_run.rebuilt_hours),
            fact_rows=F.count("*"),
            covered=F.sum("snapshots"),
        ),
    ]
    report = combine_counts(counts, ["network_id"]).select(
        F.lit(last_run.number).alias("run"),
        "network_id",
        time_literal(watermark).alias("watermark"),
        *(
            "received",
            "skipped",
            "inserted",
            "facts_written",
            "stations",
            "bikes",
            "fact_rows",
        ),
        (F.col("readings") - F.col("covered")).alias("uncovered"),
    )
    return checkpoint(report)


def _read_bronze_for_run(warehouse: Warehouse, number: int) -> DataFrame:
    return warehouse.read(BRONZE, F.col("run") == number)


def _is_skipped() -> Column:
    return F.col("ingested_at") <= F.col("watermark")


def _is_at_or_after_hour(cutoff: datetime | None) -> Column:
    """Match `hour_bucket` values from the hour of `cutoff` onward, or all hours if it is None."""
    return (
        F.col("hour_bucket") >= start_of_hour(time_literal(cutoff))
        if cutoff
        else F.lit(True)
    )


def _get_max_partition_value(warehouse: Warehouse, table: Table, column: str) -> Any:
    if not warehouse.has_rows(table):
        return None
    return get_max_value(warehouse.partitions(table), column)

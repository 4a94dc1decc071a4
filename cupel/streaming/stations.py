"""Streaming jobs over bronze station readings.

State is kept in tables instead of watermarked operators, because a watermark drops late data and
these jobs must not lose any. `every` is the trigger interval; see `runner.start`.
"""

from datetime import datetime
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cupel.functions import dates
from cupel.functions.columns import holds
from cupel.operators.ordered import (
    RANGE_COLUMN,
    assign_ranges,
    max_before,
    scan_in_order,
)
from cupel.plans.stations import jobs, silver
from cupel.scratch import stage
from cupel.session import run_concurrently
from cupel.sources.scans import get_max_value
from cupel.streaming.runner import BATCH_ID_COLUMN, append_once, batch_table, start
from cupel.warehouse import Partitions, Table, Warehouse, insert_first, upsert

LIVE = Table("gold.station_live", ("station_id",))
ON_TIME = batch_table("bronze.station_readings_on_time", ("ingestion_id",))
LATE = batch_table("bronze.station_readings_late", ("ingestion_id",))
CLOCK = batch_table("bronze.station_stream_clock")
COUNTED = Table(
    "silver.counted_readings",
    ("network_id", "station_id", "snapshot_at"),
    ("hour_bucket",),
)
ACTIVITY = Table(
    "gold.network_hourly_activity", ("network_id", "hour_bucket"), ("hour_bucket",)
)

LIVE_COLUMNS = (
    "station_id",
    "network_id",
    "station_name",
    "free_bikes",
    "empty_slots",
    "total_slots",
    "occupancy_rate",
    "snapshot_at",
    "ingestion_id",
)


def start_status(
    warehouse: Warehouse, bronze: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Append the first valid reading per station and poll to silver, however late it arrives."""
    return start(
        warehouse,
        "status",
        bronze,
        lambda batch, _: jobs.insert_readings(warehouse, batch),
        every,
    )


def start_hourly(
    warehouse: Warehouse, bronze: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Insert readings as `start_status` does, and rebuild every affected hour, however old."""

    def process_batch(batch: DataFrame, _: int) -> None:
        jobs.insert_readings(warehouse, batch)
        affected_hours = batch.select(
            dates.start_of_hour("ingested_at").alias("hour_bucket")
        )
        jobs.rebuild_hourly_fact(warehouse, Partitions.of(jobs.HOURLY, affected_hours))

    return start(warehouse, "hourly", bronze, process_batch, every)


def start_live(
    warehouse: Warehouse, bronze: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Upsert the latest valid reading per station, regardless of batch order."""

    def process_batch(batch: DataFrame, _: int) -> None:
        latest = silver.get_latest_readings(batch).select(*LIVE_COLUMNS)
        upsert(warehouse, LIVE, latest, prefer=[F.desc("snapshot_at"), "ingestion_id"])

    return start(warehouse, "live", bronze, process_batch, every)


def find_late_arrivals(readings: DataFrame, previous_clock: Column) -> DataFrame:
    """Return the readings that arrived after their hour had stopped being refreshed.

    A reading's `stream_clock` is the maximum of `previous_clock` and the `ingested_at` of rows with
    a lower id. It is computed per row, so lateness does not depend on batch boundaries.
    """
    arrivals = assign_ranges(
        readings.select("ingestion_id", "ingested_at"), ["ingestion_id"]
    )
    return (
        scan_in_order(
            arrivals, [], ["ingestion_id"], RANGE_COLUMN, seen=max_before("ingested_at")
        )
        .withColumn("stream_clock", F.greatest("seen", previous_clock))
        .withColumn("cutoff", dates.start_of_hour("stream_clock", jobs.LATE_HOURS))
        .filter(F.col("ingested_at") < F.col("cutoff"))
        .select("ingestion_id", "stream_clock", "cutoff")
    )


def split_by_lateness(
    readings: DataFrame, previous_clock: Column
) -> tuple[DataFrame, DataFrame]:
    """Split readings into `(on_time, late)` without shuffling them, keeping all columns.

    An hour closes when the first reading arrives for an hour more than `LATE_HOURS` later, so a
    broadcast lookup with one row per hour is enough to classify every reading.
    """
    hour = dates.start_of_hour("ingested_at")
    arrival_order = F.struct("ingestion_id")
    hours = readings.groupBy(hour.alias("_hour")).agg(
        F.min(arrival_order).alias("opened_by")
    )
    epoch_hour = F.unix_date(dates.date_of("_hour")).cast("bigint") * 24 + F.hour(
        "_hour"
    )
    later_hours_window = Window.orderBy(-epoch_hour).rangeBetween(
        Window.unboundedPreceding, -jobs.LATE_HOURS - 1
    )
    hour_cutoffs = hours.dropna(subset=["_hour"]).select(
        "_hour", F.min("opened_by").over(later_hours_window).alias("_closed_by")
    )
    already_closed = F.col("ingested_at") < dates.start_of_hour(
        previous_clock, jobs.LATE_HOURS
    )
    is_closed = already_closed | (arrival_order > F.col("_closed_by"))
    is_late = holds(is_closed) & F.col("ingestion_id").isNotNull()
    joined = readings.join(F.broadcast(hour_cutoffs), hour == F.col("_hour"), "left")
    on_time, late = (
        joined.filter(cond).select(*readings.columns) for cond in (~is_late, is_late)
    )
    return on_time, late


def _get_previous_stream_clock(warehouse: Warehouse, batch_id: int) -> datetime | None:
    """Return the previous batch's stream clock, ignoring failed attempts of the current batch."""
    if not warehouse.exists(CLOCK):
        return None
    return get_max_value(
        warehouse.read(CLOCK, F.col(BATCH_ID_COLUMN) == batch_id - 1), "clock"
    )


def start_lateness(
    warehouse: Warehouse, bronze: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Route every reading, valid or not, to `ON_TIME` or to `LATE`."""

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        previous_clock = dates.time_literal(
            _get_previous_stream_clock(warehouse, batch_id)
        )
        on_time, late = split_by_lateness(batch, previous_clock)
        outputs = {
            LATE: late.join(
                stage(find_late_arrivals(batch, previous_clock)), "ingestion_id"
            ),
            ON_TIME: on_time,
            CLOCK: batch.agg(
                F.greatest(F.max("ingested_at"), previous_clock).alias("clock")
            ),
        }
        run_concurrently(
            warehouse.spark,
            *[
                partial(append_once, warehouse, *output, batch_id)
                for output in outputs.items()
            ],
        )

    return start(warehouse, "lateness", bronze, process_batch, every)


def start_activity(
    warehouse: Warehouse, bronze: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Count distinct valid readings per network and hour.

    This is a lightweight way to monitor a feed, as it stores only the readings' keys. Each batch
    recounts the affected hours, so late readings are always counted and duplicates are not.
    """

    def process_batch(batch: DataFrame, _: int) -> None:
        keys = silver.parse_valid_readings(batch).select(*COUNTED.key)
        keys = stage(keys.withColumn("hour_bucket", dates.start_of_hour("snapshot_at")))
        insert_first(warehouse, COUNTED, keys)
        stored_keys = warehouse.read(COUNTED, Partitions.of(COUNTED, keys))
        hourly_counts = stored_keys.groupBy(*ACTIVITY.key).agg(
            F.count("*").alias("readings")
        )
        warehouse.replace_partitions(ACTIVITY, hourly_counts)

    return start(warehouse, "activity", bronze, process_batch, every)

"""Parse, validate and deduplicate readings from active stations."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cupel.functions.columns import or_else
from cupel.functions.numbers import (
    read_boolean,
    read_double,
    read_integer,
    rounded_ratio,
)
from cupel.functions.payloads import parse_json
from cupel.operators.ranking import first_per_key, prune_stale_rows
from cupel.operators.reshape import with_columns_no_pushdown

# Maps each optional column to its field in the payload's `extra` object and its parser.
EXTRA_FIELDS = {
    "ebikes": ("ebikes", read_integer),
    "has_ebikes": ("has_ebikes", read_boolean),
    "address": ("address", F.col),
    "slots": ("slots", read_integer),
    "is_virtual": ("virtual", read_boolean),
}
STATUS_COLUMNS = (
    "station_id",
    "snapshot_at",
    "network_id",
    "network_name",
    "city",
    "country",
    "station_name",
    "latitude",
    "longitude",
    "free_bikes",
    "empty_slots",
    "total_slots",
    "ebikes",
    "has_ebikes",
    "occupancy_rate",
    "is_empty",
    "is_full",
)


def get_arrival_order_columns(bronze: DataFrame) -> list[str]:
    """Return the available arrival order columns: ingestion ID, response ID and position."""
    return [
        name
        for name in ("ingestion_id", "response_id", "position")
        if name in bronze.columns
    ]


def _is_valid() -> Column:
    """Check for non-negative counts, valid coordinates and an active station.

    Missing `renting` and `online` flags are treated as active.
    """
    return (
        (F.col("free_bikes") >= 0)
        & (or_else("empty_slots", 0) >= 0)
        & (F.abs("latitude") <= 90)
        & (F.abs("longitude") <= 180)
        & ~F.col("extra.renting").eqNullSafe("0")
        & ~F.lower("extra.online").eqNullSafe("false")
    )


def parse_valid_readings(
    bronze: DataFrame, extra_columns: Sequence[str] = ()
) -> DataFrame:
    """Return valid readings with the requested `EXTRA_FIELDS`, without deduplicating.

    Parsing dominates the cost, so unrequested fields are skipped. Also supports streaming input.
    """
    field_specs = {name: EXTRA_FIELDS[name] for name in extra_columns}
    field_names = ["renting", "online", *(field for field, _ in field_specs.values())]
    schema = f"""
        name string, latitude string, longitude string, free_bikes string, empty_slots string,
        extra struct<{", ".join(f"{field} string" for field in field_names)}>
    """
    parsed = bronze.withColumn("payload", parse_json("station_payload", schema))
    typed = with_columns_no_pushdown(
        parsed,
        {
            "station_name": F.col("payload.name"),
            "latitude": read_double("payload.latitude"),
            "longitude": read_double("payload.longitude"),
            "free_bikes": read_integer("payload.free_bikes"),
            "empty_slots": read_integer("payload.empty_slots"),
            "extra": F.col("payload.extra"),
        },
    )
    return (
        typed.filter(_is_valid())
        .withColumns(
            {
                name: parse(f"extra.{field}")
                for name, (field, parse) in field_specs.items()
            }
        )
        .withColumnRenamed("ingested_at", "snapshot_at")
        .drop("station_payload", "payload", "extra")
    )


def with_occupancy(readings: DataFrame) -> DataFrame:
    """Add occupancy metrics, treating null `empty_slots` as zero."""
    free_docks = or_else("empty_slots", 0)
    capacity = F.col("free_bikes").cast("bigint") + free_docks
    return readings.withColumns(
        {
            "total_slots": capacity.try_cast("int"),
            "occupancy_rate": rounded_ratio("free_bikes", capacity, 5, 4),
            "is_empty": F.col("free_bikes") == 0,
            "is_full": free_docks == 0,
        }
    )


def deduplicate_readings(
    bronze: DataFrame, extra_columns: Sequence[str] = ()
) -> DataFrame:
    """Keep the first valid reading per station and snapshot time, and add occupancy metrics."""
    readings = parse_valid_readings(bronze, extra_columns)
    deduplicated = first_per_key(
        readings, ["station_id", "snapshot_at"], get_arrival_order_columns(bronze)
    )
    return with_occupancy(deduplicated)


def build_status_candidates(bronze: DataFrame) -> DataFrame:
    """Return all valid readings with the silver status and arrival order columns."""
    readings = with_occupancy(parse_valid_readings(bronze, ["ebikes", "has_ebikes"]))
    return readings.select(*STATUS_COLUMNS, *get_arrival_order_columns(bronze))


def station_status(bronze: DataFrame) -> DataFrame:
    """Return the first valid reading per station and snapshot time, with the silver columns."""
    keys = ["station_id", "snapshot_at"]
    order_by = get_arrival_order_columns(bronze)
    return first_per_key(build_status_candidates(bronze), keys, order_by).drop(
        *order_by
    )


def get_latest_readings(bronze: DataFrame) -> DataFrame:
    """Return each station's latest deduplicated reading, pruning stale rows before sorting."""
    valid_timestamps = parse_valid_readings(bronze).select(
        "station_id", F.col("snapshot_at").alias("ingested_at")
    )
    candidates = prune_stale_rows(
        bronze, valid_timestamps, ["station_id"], "ingested_at"
    )
    order_by = [F.desc("snapshot_at"), *get_arrival_order_columns(bronze)]
    return with_occupancy(
        first_per_key(parse_valid_readings(candidates), ["station_id"], order_by)
    )

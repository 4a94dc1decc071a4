"""Gold station tables: dimensions, current state, hourly facts and the wide usage table."""

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cupel.functions.aggregates import rounded_mean, share_of
from cupel.functions.columns import holds, or_else
from cupel.functions.dates import start_of_hour
from cupel.functions.labels import Bands
from cupel.functions.numbers import clamp, rounded_ratio
from cupel.functions.text import squeeze_spaces
from cupel.operators.dimensions import aggregate_first_last_seen
from cupel.operators.ranking import first_per_key

# Availability levels by occupancy rate.
OCCUPANCY_LEVELS = Bands({"Sin bicis": 0.34, "A medias": 0.67}, "Con bicis")
# Stations with a mean occupancy outside this range are flagged for bike redistribution.
USAGE_EXTRA_FIELDS = (Decimal("0.4"), Decimal("0.6"))
# Optional reading columns required by the usage table.
USAGE_EXTRAS = ("address", "slots", "is_virtual")
# Metrics required by the current state table, in addition to the station attributes.
CURRENT_STATE_METRICS = ("free_bikes", "empty_slots", "occupancy_rate")


def get_latest_network_stations(status: DataFrame) -> DataFrame:
    """Return the latest row per station and network, for the dimensions and current state."""
    keys = ["station_id", "network_id"]
    attributes = [
        "network_name",
        "station_name",
        "city",
        "country",
        "latitude",
        "longitude",
    ]
    timestamps = [
        F.col("snapshot_at").alias(name) for name in ("first_seen", "last_seen")
    ]
    readings = status.select(
        *keys, *attributes, "total_slots", *CURRENT_STATE_METRICS, *timestamps
    )
    return aggregate_first_last_seen(readings, keys, "first_seen", "last_seen")


def get_network_dedup_order() -> list[Column]:
    """Return the network deduplication order: latest reading first, then lowest station ID."""
    return [F.desc("last_seen"), F.asc("station_id")]


def build_network_dimension(members: DataFrame) -> DataFrame:
    columns = [
        "network_id",
        "network_name",
        "city",
        "country",
        "last_seen",
        "station_id",
    ]
    return first_per_key(
        members.select(*columns), ["network_id"], get_network_dedup_order()
    )


def station_dimension(members: DataFrame) -> DataFrame:
    """Return each station's latest attributes with its first and last seen timestamps.

    Also accepts its own output, so it can merge existing and incoming dimension rows.
    """
    stations = members.drop("network_name", *CURRENT_STATE_METRICS)
    return aggregate_first_last_seen(
        stations, ["station_id"], "first_seen", "last_seen"
    )


def build_current_state(latest_readings: DataFrame) -> DataFrame:
    """Build each station's current state, with its availability level and live map marker size."""
    return latest_readings.select(
        "station_id",
        "network_id",
        "station_name",
        "city",
        "latitude",
        "longitude",
        "free_bikes",
        "empty_slots",
        "total_slots",
        "occupancy_rate",
        "snapshot_at",
        OCCUPANCY_LEVELS.of(or_else("occupancy_rate", 0)).alias("nivel"),
        (clamp("total_slots", 5, 40) * 2.5).alias("marker_size"),
    )


def build_hourly_fact(status: DataFrame) -> DataFrame:
    """Aggregate bikes, docks, occupancy and share of time empty or full by station and hour."""

    def rounded_avg(column: str) -> Column:
        return rounded_ratio(F.sum(column), F.count(column), 12, 2)

    def fraction_true(flag_column: str) -> Column:
        return rounded_ratio(F.count_if(flag_column), F.count("*"), 5, 4)

    hour_bucket = start_of_hour("snapshot_at").alias("hour_bucket")
    return status.groupBy("station_id", "network_id", hour_bucket).agg(
        F.count("*").alias("snapshots"),
        rounded_avg("free_bikes").alias("avg_free_bikes"),
        F.min("free_bikes").alias("min_free_bikes"),
        F.max("free_bikes").alias("max_free_bikes"),
        rounded_avg("empty_slots").alias("avg_empty_slots"),
        rounded_mean("occupancy_rate", 5, 4).alias("avg_occupancy"),
        fraction_true("is_empty").alias("pct_time_empty"),
        fraction_true("is_full").alias("pct_time_full"),
    )


def build_usage_table(readings: DataFrame) -> DataFrame:
    """Build one row per station with latest attributes, usage metrics and a redistribution flag."""
    occupancy_sum = F.sum("occupancy_rate")
    occupancy_count = F.count("occupancy_rate")
    lower_bound, upper_bound = (
        occupancy_count * F.lit(limit) for limit in USAGE_EXTRA_FIELDS
    )
    attributes = F.struct("station_name", *USAGE_EXTRAS)
    usage = readings.groupBy("station_id").agg(
        F.max_by(attributes, "snapshot_at").alias("latest"),
        F.count("*").alias("snapshots"),
        F.avg("free_bikes").alias("avg_free_bikes"),
        F.min("free_bikes").alias("min_free_bikes"),
        F.max("free_bikes").alias("max_free_bikes"),
        F.try_divide(occupancy_sum.cast("double"), occupancy_count).alias(
            "avg_occupancy"
        ),
        share_of("is_empty").alias("share_empty"),
        share_of("is_full").alias("share_full"),
        holds(~occupancy_sum.between(lower_bound, upper_bound)).alias("is_critical"),
    )
    return usage.select(
        "station_id",
        squeeze_spaces("latest.station_name").alias("station_name"),
        squeeze_spaces("latest.address").alias("address"),
        "latest.slots",
        "latest.is_virtual",
        *usage.drop("station_id", "latest").columns,
    )

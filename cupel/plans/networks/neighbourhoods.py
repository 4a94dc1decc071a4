"""Assign stations to neighbourhood polygons, with longitude as x and latitude as y."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cupel.functions.numbers import read_double
from cupel.functions.payloads import parse_json
from cupel.operators.ranking import first_per_key
from cupel.operators.reshape import with_columns_no_pushdown
from cupel.operators.spatial import points_in_polygons
from cupel.scratch import checkpoint, stage

POSITION_COLUMNS = ["latitude", "longitude"]


def station_points(snapshots: DataFrame) -> DataFrame:
    """Return the distinct name and position combinations observed for each station."""
    payload = parse_json(
        "station_payload", "name string, latitude string, longitude string"
    )
    raw_points = snapshots.withColumn("payload", payload).select(
        "station_id", "payload.*"
    )
    typed_points = with_columns_no_pushdown(
        raw_points, {axis: read_double(axis) for axis in POSITION_COLUMNS}
    )
    return typed_points.dropna(subset=POSITION_COLUMNS).distinct()


def _find_containing_polygons(points: DataFrame, barrios: DataFrame) -> DataFrame:
    polygons = barrios.select(
        "barrio_id", F.col("nombre").alias("barrio"), "comuna", "ring"
    )
    positions = points.select(*POSITION_COLUMNS).distinct()
    return points_in_polygons(positions, polygons, x="longitude", y="latitude")


def assign_neighbourhoods(snapshots: DataFrame, barrios: DataFrame) -> DataFrame:
    """Left join each station point to every neighbourhood polygon that contains it."""
    points = checkpoint(station_points(snapshots))
    assignments = points.join(
        stage(_find_containing_polygons(points, barrios)), POSITION_COLUMNS, "left"
    )
    return assignments.select(*points.columns, "barrio_id", "barrio", "comuna")


def build_position_lookup(snapshots: DataFrame, barrios: DataFrame) -> DataFrame:
    """Return one neighbourhood per station position, using the lowest id if polygons overlap."""
    matches = _find_containing_polygons(station_points(snapshots), barrios)
    return first_per_key(matches, POSITION_COLUMNS, ["barrio_id"])

"""Synthetic bike station readings for tests."""

import json
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from cupel.sources.literals import create_literal_df
from cupel.sources.raw import SCHEMAS

START = datetime(2025, 3, 28)
VALID_PAYLOAD = {
    "name": "Plaza",
    "latitude": 1.0,
    "longitude": 1.0,
    "free_bikes": 5,
    "empty_slots": 5,
}


def at(hours: float) -> datetime:
    return START + timedelta(hours=hours)


def reading(hours: float, station: str = "s", network: str = "n", **changes) -> tuple:
    """Build a reading polled `hours` after `START`, with `changes` overriding `VALID_PAYLOAD`."""
    return (
        network,
        "Net",
        "City",
        "XA",
        station,
        json.dumps(VALID_PAYLOAD | changes),
        at(hours),
    )


def snapshots(spark: SparkSession, *readings: tuple, first_id: int = 0) -> DataFrame:
    rows = [(snapshot_id, *row) for snapshot_id, row in enumerate(readings, first_id)]
    return create_literal_df(spark, rows, SCHEMAS["station_snapshots"])

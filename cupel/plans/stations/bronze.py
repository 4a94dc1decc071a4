"""Flatten raw network API responses into one bronze row per station."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cupel.functions.columns import or_else
from cupel.functions.labels import first_match
from cupel.functions.payloads import parse_json, parse_json_strict
from cupel.operators.reshape import with_columns_no_pushdown

# Read stations as raw JSON strings to preserve unknown keys and malformed values.
RESPONSE_SCHEMA = """
    network struct<
        name string, location struct<city string, country string>, stations array<string>
    >
"""


def parse_responses(responses: DataFrame) -> DataFrame:
    """Parse network endpoint responses, setting `cause` for failed requests."""
    parsed = with_columns_no_pushdown(
        responses.filter(F.col("endpoint") == "network"),
        {"answer": parse_json_strict("response_json", RESPONSE_SCHEMA)},
    )
    failure_cause = first_match(
        [
            (F.col("network_id").isNull(), "no_network_id"),
            (or_else("status_code", 0) != 200, "status_not_200"),
            (F.col("answer").isNull(), "invalid_json"),
            (F.col("answer.network.stations").isNull(), "no_station_list"),
        ]
    )
    return parsed.select(
        "response_id",
        "network_id",
        "status_code",
        "ts",
        "answer.network",
        failure_cause.alias("cause"),
    )


def explode_stations(parsed_responses: DataFrame) -> DataFrame:
    """Explode successful responses into station rows, dropping null IDs but keeping duplicates."""
    exploded = parsed_responses.filter(F.col("cause").isNull()).select(
        "response_id",
        "network_id",
        F.col("network.name").alias("network_name"),
        "network.location.*",
        F.col("ts").alias("ingested_at"),
        F.posexplode("network.stations").alias("position", "station_payload"),
    )
    stations = with_columns_no_pushdown(
        exploded, {"station": parse_json("station_payload", "id string, name string")}
    )
    return stations.select(
        "response_id",
        "position",
        "network_id",
        "network_name",
        "city",
        "country",
        F.col("station.id").alias("station_id"),
        F.col("station.name").alias("station_name"),
        "station_payload",
        "ingested_at",
    ).dropna(subset=["station_id"])

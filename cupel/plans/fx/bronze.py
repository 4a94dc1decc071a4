"""Parse, validate and deduplicate exchange-rate payloads."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cupel.functions.columns import holds
from cupel.functions.labels import first_match
from cupel.functions.payloads import canonical_json, parse_json, parse_json_strict
from cupel.operators.ranking import first_per_key
from cupel.operators.reshape import with_columns_no_pushdown

PAYLOAD_SCHEMA = "base variant, timestamp bigint, rates map<string, string>, disclaimer string, license string"
MAX_EPOCH_SECONDS = 9_999_999_999


def _parse_and_validate(responses: DataFrame, payload_expr: Column) -> DataFrame:
    parsed = with_columns_no_pushdown(responses, {"payload": payload_expr})
    payload = F.col("payload")
    rejection_reason = first_match(
        [
            (F.col("raw_json").isNull(), "invalid_json"),
            (~holds(F.schema_of_variant(payload.base) == "STRING"), "no_base"),
            (~holds(payload.timestamp.between(0, MAX_EPOCH_SECONDS)), "no_timestamp"),
            (payload.rates.isNull(), "no_rates"),
        ]
    )
    return parsed.select(
        "response_id",
        "ingested_at",
        payload.base.try_cast("string").alias("base_currency"),
        payload.timestamp.alias("api_timestamp"),
        F.size(payload.rates).alias("rate_count"),
        "raw_json",
        "payload.rates",
        "payload.disclaimer",
        "payload.license",
        rejection_reason.alias("cause"),
    )


def validate_responses(responses: DataFrame) -> DataFrame:
    """Return each response's canonical JSON, hash and parsed fields, with a `cause` if invalid."""
    canonical = with_columns_no_pushdown(
        responses, {"raw_json": canonical_json("raw_json")}
    )
    validated = _parse_and_validate(canonical, parse_json("raw_json", PAYLOAD_SCHEMA))
    return validated.select(F.sha2("raw_json", 256).alias("payload_hash"), "*")


def parse_valid_payloads(responses: DataFrame) -> DataFrame:
    """Parse responses in the JVM without a shuffle and return the valid ones, including duplicates.

    Sufficient for callers that do not store the hash, since rates are deduplicated downstream.
    """
    validated = _parse_and_validate(
        responses, parse_json_strict("raw_json", PAYLOAD_SCHEMA)
    )
    return validated.filter(F.col("cause").isNull()).drop("cause")


def deduplicate_payloads(validated: DataFrame) -> DataFrame:
    """Keep the first ingested copy of each valid payload, ignoring key order and whitespace."""
    valid_payloads = validated.filter(F.col("cause").isNull()).drop("cause")
    return first_per_key(
        valid_payloads, ["payload_hash"], ["ingested_at", "response_id"]
    )

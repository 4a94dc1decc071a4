"""Silver exchange rates: one cleaned rate per timestamp and currency."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cupel.functions.dates import from_epoch_seconds
from cupel.functions.numbers import parse_rounded_decimal
from cupel.operators.ranking import first_per_key
from cupel.operators.reshape import with_columns_no_pushdown


def rates(payloads: DataFrame) -> DataFrame:
    """Return positive rates with non-empty currency codes, one per timestamp and currency.

    First write wins, so a corrected payload can only add new currency codes. If the input has a
    `payload_hash` column, it is propagated as `source_payload_hash`.
    """
    has_payload_hash = "payload_hash" in payloads.columns
    lineage = (
        [F.col("payload_hash").alias("source_payload_hash")] if has_payload_hash else []
    )
    exploded = (
        payloads.withColumn("base_currency", F.upper(F.trim("base_currency")))
        .filter(F.col("base_currency") != "")
        .select("*", F.explode("rates").alias("raw_code", "raw_rate"))
    )
    parsed = with_columns_no_pushdown(
        exploded,
        {
            "currency_code": F.upper(F.trim("raw_code")),
            "exchange_rate": parse_rounded_decimal("raw_rate", 18, 6),
        },
    )
    deduplicated = first_per_key(
        parsed.filter((F.col("currency_code") != "") & (F.col("exchange_rate") > 0)),
        ["api_timestamp", "currency_code"],
        ["ingested_at", "response_id", "raw_code"],
    )
    return deduplicated.select(
        "api_timestamp",
        "currency_code",
        from_epoch_seconds("api_timestamp").alias("clear_ts"),
        "base_currency",
        "exchange_rate",
        "response_id",
        *lineage,
    )

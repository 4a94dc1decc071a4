"""Build the currency and time dimensions and the peso rate fact table."""

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cupel.functions.dates import date_of, iso_weekday
from cupel.functions.numbers import rounded_quotient
from cupel.operators.dimensions import aggregate_first_last_seen
from cupel.operators.ordered import last_before, scan_in_order

HOME_CURRENCY = "ARS"
QUOTE_COLUMNS = (
    "api_timestamp",
    "currency_code",
    "clear_ts",
    "rate_per_usd",
    "ars_per_usd",
    "response_id",
    "source_payload_hash",
)


def currency_sightings(rows: DataFrame) -> DataFrame:
    return aggregate_first_last_seen(
        rows, ["currency_code"], "first_seen_at", "last_seen_at"
    )


def build_currency_dimension(rates: DataFrame) -> DataFrame:
    timestamps = [
        F.col("clear_ts").alias(name) for name in ("first_seen_at", "last_seen_at")
    ]
    currencies = currency_sightings(rates.select("currency_code", *timestamps))
    return currencies.withColumn("is_ars", F.col("currency_code") == HOME_CURRENCY)


def build_time_dimension(rates: DataFrame) -> DataFrame:
    return (
        rates.select("api_timestamp", "clear_ts")
        .distinct()
        .withColumns(
            {
                "fecha": date_of("clear_ts"),
                "hour_of_day": F.hour("clear_ts"),
                "day_of_week": iso_weekday("clear_ts"),
                "month": F.month("clear_ts"),
                "year": F.year("clear_ts"),
            }
        )
    )


def join_peso_rates(rates: DataFrame) -> DataFrame:
    """Join each rate to the peso rate at the same timestamp, dropping unmatched rows."""
    peso_rates = rates.filter(F.col("currency_code") == HOME_CURRENCY).select(
        "api_timestamp", F.col("exchange_rate").alias("ars_per_usd")
    )
    quotes = rates.withColumnRenamed("exchange_rate", "rate_per_usd").join(
        peso_rates, "api_timestamp"
    )
    return quotes.select(*(name for name in QUOTE_COLUMNS if name in quotes.columns))


def build_peso_fact(quotes: DataFrame) -> DataFrame:
    """Add peso cross rates and each currency's percentage change since its previous quote.

    Each currency has at most one quote per second, so its history is scanned in daily partitions.
    """
    with_previous = scan_in_order(
        quotes,
        ["currency_code"],
        ["api_timestamp"],
        date_of("clear_ts"),
        previous=last_before(F.struct("ars_per_usd", "rate_per_usd")),
    )
    return with_previous.withColumns(
        {
            "ars_per_currency": rounded_quotient("ars_per_usd", "rate_per_usd", 24, 8),
            "currency_per_ars": rounded_quotient("rate_per_usd", "ars_per_usd", 24, 12),
            "variation_pct_vs_previous": _variation_pct(),
        }
    ).drop("previous")


def _variation_pct() -> Column:
    """Compute the percentage change in the cross rate, cross-multiplying to round only once."""

    def to_micros(rate_column: str) -> Column:
        return (F.col(rate_column) * 1_000_000).cast("decimal(18,0)")

    current = to_micros("ars_per_usd") * to_micros("previous.rate_per_usd")
    previous = to_micros("previous.ars_per_usd") * to_micros("rate_per_usd")
    exact_pct = rounded_quotient(
        F.try_multiply(current - previous, F.lit(Decimal(100))), previous, 18, 6
    )
    # Fallback for 38-digit overflow, which only occurs with both rates in the hundreds of millions.
    approx_pct = (current - previous).cast("double") / previous.cast("double") * 100
    return F.coalesce(exact_pct, approx_pct.try_cast("decimal(18,6)"))

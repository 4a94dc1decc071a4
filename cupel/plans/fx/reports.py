"""Reports for the exchange-rate dashboard."""

from collections.abc import Collection, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cupel.functions.aggregates import sample_stddev
from cupel.functions.columns import holds
from cupel.functions.dates import date_of
from cupel.functions.labels import display_name
from cupel.functions.numbers import percent
from cupel.functions.text import contains_text
from cupel.operators.ranking import rows_at_max, top_per_group, top_rows
from cupel.plans.fx.gold import build_peso_fact
from cupel.scratch import checkpoint
from cupel.sources.scans import get_latest_snapshots

VARIATION_COLUMN = "variation_pct_vs_previous"
# Number of hash buckets used to spread each day's cross-rate self-join across tasks.
CROSS_RATE_BUCKETS = 8


def get_latest_facts(quotes: DataFrame) -> DataFrame:
    """Return fact rows at the latest timestamp, using only the last two quotes per currency."""
    recent_quotes = top_per_group(
        quotes, ["currency_code"], [F.desc("api_timestamp")], 2
    )
    return rows_at_max(
        build_peso_fact(checkpoint(recent_quotes.drop("position"))), "api_timestamp"
    )


def movers(
    latest_facts: DataFrame,
    price_limit: int = 5,
    mover_limit: int = 15,
    alert_pct: float = 5,
) -> DataFrame:
    """Add top-price and top-mover ranks and rate change alerts to the latest rates."""
    latest_facts = checkpoint(
        latest_facts.select(
            "currency_code", "clear_ts", "ars_per_currency", VARIATION_COLUMN
        )
    )
    price_ranks = top_rows(
        latest_facts.dropna(subset=["ars_per_currency"]),
        [F.desc("ars_per_currency"), "currency_code"],
        price_limit,
        "price_position",
    ).select("currency_code", "price_position")
    top_movers = top_rows(
        latest_facts.dropna(subset=[VARIATION_COLUMN]),
        [F.abs(VARIATION_COLUMN).desc(), "currency_code"],
        mover_limit,
        "mover_position",
    )
    mover_ranks = top_rows(
        top_movers, [VARIATION_COLUMN, "currency_code"], mover_limit, "chart_position"
    ).select("currency_code", "mover_position", "chart_position")
    return (
        latest_facts.join(F.broadcast(price_ranks), "currency_code", "left")
        .join(F.broadcast(mover_ranks), "currency_code", "left")
        .withColumn("alert", holds(F.abs(VARIATION_COLUMN) >= alert_pct))
    )


def history(
    facts: DataFrame,
    codes: Collection[str],
    display_names: Mapping[str, str],
    search: str = "",
) -> DataFrame:
    """Return the rate history for `codes` with display names, flagging names matching `search`."""
    currency_name = display_name("currency_code", display_names)
    return facts.filter(F.col("currency_code").isin(list(codes))).select(
        "currency_code",
        "clear_ts",
        currency_name.alias("currency_name"),
        contains_text(currency_name, search).alias("matches"),
        "ars_per_currency",
        VARIATION_COLUMN,
    )


def daily_open_close(rates: DataFrame) -> DataFrame:
    """Compute daily open, high, low, close, percentage change and volatility per currency."""
    open_rate = F.min_by("exchange_rate", "api_timestamp")
    close_rate = F.max_by("exchange_rate", "api_timestamp")
    return rates.groupBy("currency_code", date_of("clear_ts").alias("fecha")).agg(
        open_rate.alias("apertura"),
        close_rate.alias("cierre"),
        F.min("exchange_rate").alias("minimo"),
        F.max("exchange_rate").alias("maximo"),
        F.count("*").alias("snapshots"),
        percent(close_rate - open_rate, open_rate).alias("variacion_pct"),
        sample_stddev("exchange_rate").alias("volatilidad"),
    )


def closing_cross_rates(rates: DataFrame) -> DataFrame:
    """Compute cross rates at each day's last timestamp, in units of `to_code` per `from_code`.

    Rates are filtered to one closing quote per currency and day before the self-join, so the
    output size depends on the number of days and currencies, not on the polling frequency.
    """
    dated_rates = rates.withColumn("fecha", date_of("clear_ts"))
    closing_rates = get_latest_snapshots(dated_rates, "api_timestamp", per=["fecha"])
    from_rates = closing_rates.select(
        "fecha",
        F.pmod(F.hash("currency_code"), F.lit(CROSS_RATE_BUCKETS)).alias("strip"),
        F.col("currency_code").alias("from_code"),
        F.col("exchange_rate").cast("double").alias("from_rate"),
    )
    to_rates = closing_rates.withColumn(
        "strip", F.explode(F.lit(list(range(CROSS_RATE_BUCKETS))))
    )
    return (
        from_rates.join(to_rates, ["fecha", "strip"])
        .filter(F.col("from_code") != F.col("currency_code"))
        .select(
            "fecha",
            "from_code",
            F.col("currency_code").alias("to_code"),
            "api_timestamp",
            (F.col("exchange_rate") / F.col("from_rate")).alias("cross_rate"),
        )
    )

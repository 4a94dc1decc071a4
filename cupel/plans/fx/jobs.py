"""Exchange-rate table definitions and load jobs."""

import logging
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cupel.functions.dates import date_literal, date_of, from_epoch_seconds
from cupel.operators.ranking import latest_per_key
from cupel.plans.fx import bronze, gold, silver
from cupel.scratch import checkpoint
from cupel.session import run_concurrently
from cupel.warehouse import (
    Replacement,
    Table,
    Warehouse,
    insert_new,
    merge,
    upsert,
    with_lineage,
)

log = logging.getLogger(__name__)

BRONZE = Table("bronze.fx_payloads", ("payload_hash",), ("fecha",))
REJECTED = Table("bronze.fx_unusable_responses", ("response_id",))
RATES = Table("silver.exchange_rates", ("api_timestamp", "currency_code"), ("fecha",))
DIM_CURRENCY = Table("gold.dim_currency", ("currency_code",))
DIM_TIME = Table("gold.dim_fx_time", ("api_timestamp",), ("fecha",))
FACT = Table("gold.fact_ars_rates", RATES.key, RATES.partition_by)
# Daily closing quote per currency, so an incremental refresh need not read the fact table.
CLOSING_QUOTES = Table(
    "gold.closing_ars_quotes", ("fecha", "currency_code"), ("fecha",)
)


def _with_date(df: DataFrame) -> DataFrame:
    return df.withColumn("fecha", date_of(from_epoch_seconds("api_timestamp")))


def ingest(
    warehouse: Warehouse, responses: DataFrame, source: str = "fx_responses"
) -> list[date]:
    """Insert new payloads into bronze and record rejected responses.

    Returns the quote dates of all valid payloads in the batch, including those already stored.
    """
    validated = checkpoint(bronze.validate_responses(responses))
    rejected = validated.dropna(subset=["cause"]).select(
        "response_id", "ingested_at", "cause"
    )
    payloads = _with_date(bronze.deduplicate_payloads(validated))
    quote_dates = (
        _with_date(validated.filter(F.col("cause").isNull())).select("fecha").distinct()
    )
    inserted_count, rejected_count, date_rows = run_concurrently(
        warehouse.spark,
        lambda: insert_new(warehouse, BRONZE, with_lineage(payloads, source)),
        lambda: insert_new(warehouse, REJECTED, rejected),
        quote_dates.collect,
    )
    log.info(
        "%s: %d new payloads, %d unusable responses",
        BRONZE.name,
        inserted_count,
        rejected_count,
    )
    return [row.fecha for row in date_rows]


def load_rates(warehouse: Warehouse, payloads: DataFrame) -> int:
    return insert_new(warehouse, RATES, _with_date(silver.rates(payloads)))


def merge_currencies(warehouse: Warehouse, rates: DataFrame) -> None:
    """Merge first- and last-seen timestamps for currencies in `rates`, leaving others unchanged."""
    currencies = with_lineage(gold.build_currency_dimension(rates), RATES.name)
    merge(warehouse, DIM_CURRENCY, currencies, gold.currency_sightings)


def refresh_fact(warehouse: Warehouse, start_date: date = date.min) -> None:
    """Rebuild the fact table from `start_date`, also correcting rows after late-arriving quotes."""
    refresh_filter = F.col("fecha") >= date_literal(
        start_date if warehouse.has_rows(CLOSING_QUOTES) else date.min
    )
    quotes = gold.join_peso_rates(warehouse.read(RATES, refresh_filter))
    closing_quotes = latest_per_key(
        _with_date(quotes), CLOSING_QUOTES.key, "api_timestamp"
    )
    if warehouse.has_rows(CLOSING_QUOTES):
        earlier_closes = warehouse.read(CLOSING_QUOTES, ~refresh_filter).drop("fecha")
        previous_quotes = latest_per_key(
            earlier_closes, ["currency_code"], "api_timestamp"
        )
        quotes = quotes.unionByName(previous_quotes, allowMissingColumns=True)
    facts = with_lineage(
        _with_date(gold.build_peso_fact(quotes)).filter(refresh_filter), RATES.name
    )
    warehouse.replace_together(
        Replacement(FACT, facts), Replacement(CLOSING_QUOTES, closing_quotes)
    )


def run(warehouse: Warehouse, responses: DataFrame) -> None:
    """Load responses into bronze and silver, then refresh gold from their earliest quote date."""
    quote_dates = ingest(warehouse, responses)
    load_rates(warehouse, warehouse.read(BRONZE, F.col("fecha").isin(quote_dates)))
    start_date = min(quote_dates, default=date.max)
    rates = warehouse.read(RATES, F.col("fecha") >= date_literal(start_date))
    run_concurrently(
        warehouse.spark,
        lambda: merge_currencies(warehouse, rates),
        lambda: upsert(warehouse, DIM_TIME, gold.build_time_dimension(rates)),
        lambda: refresh_fact(warehouse, start_date),
    )

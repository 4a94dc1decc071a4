"""Weather table definitions and the jobs that maintain them. All jobs are idempotent."""

import logging
from collections import defaultdict
from datetime import date, datetime, timedelta
from functools import partial, reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cupel.functions.columns import holds
from cupel.functions.dates import date_of, local_time, time_literal
from cupel.plans.weather import gold, reports, silver
from cupel.quality import integrity
from cupel.quality.tally import ObservedMetrics
from cupel.scratch import checkpoint
from cupel.session import run_concurrently
from cupel.sources.scans import get_max_value
from cupel.warehouse import Table, Warehouse, insert_new, upsert, with_lineage

log = logging.getLogger(__name__)

BRONZE = Table("bronze.weather_raw", ("raw_id",), ("load_date",))
OBSERVATIONS = Table("silver.clima_actual", ("city", "fecha_hora"), ("fecha",))
FORECASTS = Table(
    "silver.clima_pronostico", ("city", "fecha_pronostico"), ("fecha_pronostico",)
)
ALL_FORECASTS = Table(
    "silver.clima_pronostico_completo", ("raw_id", "position"), FORECASTS.partition_by
)
RECENT_FORECASTS = Table(
    "silver.clima_pronostico_reciente", FORECASTS.key, FORECASTS.partition_by
)
HOURLY = Table("silver.weather_hourly", ("city", "forecast_time"), ("fecha",))
DISTINCT_HOURLY_FORECASTS = Table(
    "silver.weather_hourly_distinct",
    (*HOURLY.key, *silver.HOURLY_CORE_FIELDS),
    ("fecha",),
)

DIM_CITY = Table("gold.dim_ciudad", ("city",))
DIM_DATE = Table("gold.dim_fecha_clima", ("fecha",))
DIM_CODE = Table("gold.dim_weather_code", ("weather_code",))
DAILY_FACT = Table("gold.fact_clima_diario", ("city", "fecha"), ("fecha",))
ERROR_FACT = Table(
    "gold.fact_error_pronostico", ("city", "fecha_evaluada"), ("fecha_evaluada",)
)
ALERTS = Table("gold.alertas_clima", ALL_FORECASTS.key, ALL_FORECASTS.partition_by)
OUTDOOR_DAYS = Table(
    "gold.weather_outdoor_days", ("city", "forecast_date"), ("forecast_date",)
)
CITY_SUMMARY = Table("gold.weather_city_summary", ("city",))


class ObservationReport(NamedTuple):
    inserted: int
    # Responses that could not be parsed, or whose city and timestamp were already in silver.
    skipped: int


class HourlyReport(NamedTuple):
    processed: int = 0
    invalid: int = 0
    # Rows passed to the upsert, one per city and hour. Newer rows in silver still take precedence.
    written: int = 0
    payloads_without_hours: int = 0


def ingest_responses(
    warehouse: Warehouse, responses: DataFrame, source: str = "weather_raw"
) -> int:
    """Insert each new raw response into bronze with its city, source and load time."""
    df = with_lineage(responses.withColumn("load_date", date_of("ingested_at")), source)
    return insert_new(warehouse, BRONZE, df)


def load_observations(warehouse: Warehouse, responses: DataFrame) -> ObservationReport:
    observations = silver.observations(responses).withColumn(
        "fecha", date_of("fecha_hora")
    )
    inserted = insert_new(warehouse, OBSERVATIONS, observations)
    report = ObservationReport(inserted, responses.count() - inserted)
    log.info("%s: %s", OBSERVATIONS.name, report)
    return report


def load_forecasts(warehouse: Warehouse, responses: DataFrame) -> None:
    forecasts = with_lineage(silver.latest_forecasts(responses), BRONZE.name)
    upsert(
        warehouse,
        FORECASTS,
        forecasts,
        prefer=[F.desc("snapshot_ts"), F.desc("raw_id")],
    )


def load_hourly(warehouse: Warehouse, responses: DataFrame | None) -> HourlyReport:
    """Upsert valid hourly forecasts. A late-arriving response never overwrites a newer one."""
    if responses is None:
        log.warning("%s is absent, so there is nothing to load", BRONZE.name)
        return HourlyReport()
    has_hours = holds(F.array_size("section.time") > 0)
    sections = ObservedMetrics(
        silver.parse_hourly_sections(responses),
        payloads_without_hours=F.count_if(~has_hours),
    )
    candidates = ObservedMetrics(
        silver.explode_hourly_forecasts(sections.rows),
        processed=F.count("*"),
        invalid=F.count_if(~silver.is_valid_hourly_forecast()),
    )
    latest = ObservedMetrics(
        silver.get_latest_valid_hourly_forecasts(candidates.rows), written=F.count("*")
    )
    upsert(
        warehouse,
        HOURLY,
        latest.rows.withColumn("fecha", date_of("forecast_time")),
        prefer=[F.desc("ingested_at"), F.desc("source_raw_id")],
    )
    report = HourlyReport(**sections.result(), **candidates.result(), **latest.result())
    log.info("%s: %s", HOURLY.name, report)
    return report


def load_distinct_hourly_forecasts(warehouse: Warehouse, responses: DataFrame) -> bool:
    """Insert new distinct hourly forecasts and return whether the table is non-empty."""
    forecasts = silver.get_distinct_hourly_forecasts(responses).withColumn(
        "fecha", date_of("forecast_time")
    )
    insert_new(
        warehouse, DISTINCT_HOURLY_FORECASTS, with_lineage(forecasts, BRONZE.name)
    )
    has_rows = warehouse.has_rows(DISTINCT_HOURLY_FORECASTS)
    if not has_rows:
        log.error("check failed: %s came out empty", DISTINCT_HOURLY_FORECASTS.name)
    return has_rows


def update_date_dimension(warehouse: Warehouse, *date_dfs: DataFrame) -> None:
    insert_new(warehouse, DIM_DATE, gold.build_date_dimension(*date_dfs))


def build_code_dimension(warehouse: Warehouse) -> None:
    warehouse.replace(DIM_CODE, gold.code_dimension(warehouse.spark))


def build_daily_fact(
    warehouse: Warehouse, responses: DataFrame, observations: DataFrame
) -> None:
    """Overwrite the fact partitions for `observations` and update the city and date dimensions."""
    daily_actuals = checkpoint(gold.daily_fact(observations))
    run_concurrently(
        warehouse.spark,
        lambda: insert_new(warehouse, DIM_CITY, gold.build_city_dimension(responses)),
        lambda: update_date_dimension(warehouse, daily_actuals.select("fecha")),
        lambda: warehouse.replace_partitions(DAILY_FACT, daily_actuals),
    )
    integrity.assert_audits_pass(
        {
            dimension.name: integrity.count_orphans(
                daily_actuals, dimension.key, warehouse.read(dimension)
            )
            for dimension in (DIM_CITY, DIM_DATE)
        }
    )


def build_error_fact(
    warehouse: Warehouse, forecasts: DataFrame, daily_actuals: DataFrame
) -> None:
    upsert(
        warehouse, ERROR_FACT, gold.compute_forecast_errors(forecasts, daily_actuals)
    )


def build_alerts(warehouse: Warehouse, responses: DataFrame) -> None:
    warehouse.replace(ALL_FORECASTS, silver.get_complete_forecasts(responses))
    warehouse.replace(ALERTS, gold.build_forecast_alerts(warehouse.read(ALL_FORECASTS)))


def append_alerts(warehouse: Warehouse, responses: DataFrame) -> None:
    """Append a batch's new forecasts and their alerts. Existing rows are never updated."""
    forecasts = checkpoint(silver.get_complete_forecasts(responses))
    insert_new(warehouse, ALL_FORECASTS, forecasts)
    insert_new(warehouse, ALERTS, gold.build_forecast_alerts(forecasts))


def build_outdoor_days(warehouse: Warehouse, hourly: DataFrame) -> None:
    upsert(
        warehouse,
        OUTDOOR_DAYS,
        with_lineage(gold.score_outdoor_days(hourly), HOURLY.name),
    )


def build_city_summary(
    warehouse: Warehouse, responses: DataFrame, as_of: datetime | None = None
) -> None:
    """Summarize the forecasts fetched shortly before `as_of` (default: the latest load time)."""
    recent_forecasts = checkpoint(
        silver.get_recent_forecasts(
            responses, as_of or get_max_value(responses, "ingested_at")
        )
    )
    newest_first = [F.desc("ingested_at"), F.desc("raw_id")]
    run_concurrently(
        warehouse.spark,
        lambda: upsert(
            warehouse, RECENT_FORECASTS, recent_forecasts, prefer=newest_first
        ),
        lambda: warehouse.replace(CITY_SUMMARY, gold.city_summary(recent_forecasts)),
    )


def _refresh_outdoor_days(warehouse: Warehouse, local_dates: list[date]) -> None:
    """Recompute outdoor scores for `local_dates`, which can span adjacent UTC date partitions."""
    utc_dates = {
        day + timedelta(offset) for day in local_dates for offset in (-1, 0, 1)
    }
    hourly = warehouse.read(HOURLY, F.col("fecha").isin(list(utc_dates)))
    needs_refresh = date_of(local_time("forecast_time")).isin(local_dates)
    build_outdoor_days(warehouse, hourly.filter(needs_refresh))


def _refresh_city_summary(warehouse: Warehouse, as_of: datetime | None) -> None:
    """Rebuild the city summary from the last two load dates, which cover its lookback window."""
    last_day = (
        as_of.date()
        if as_of
        else get_max_value(warehouse.partitions(BRONZE), "load_date")
    )
    is_recent = F.col("load_date") >= F.date_sub(F.lit(last_day), 1)
    build_city_summary(warehouse, warehouse.read(BRONZE, is_recent), as_of)


def run(
    warehouse: Warehouse, responses: DataFrame, as_of: datetime | None = None
) -> None:
    """Load a batch of responses into bronze and silver, then refresh the affected dates in gold.

    Affected dates are derived from the whole batch, not just its new rows, so an interrupted run
    can be recovered by replaying the batch.
    """
    run_in_parallel = partial(run_concurrently, warehouse.spark)
    dates_by_kind = defaultdict(list)
    _, affected_dates = run_in_parallel(
        lambda: ingest_responses(warehouse, responses),
        silver.get_affected_dates(responses).collect,
    )
    for kind, day in affected_dates:
        dates_by_kind[kind].append(day)

    def read_affected_partitions(table: Table, *kinds: str) -> DataFrame:
        partition_dates = [day for kind in kinds for day in dates_by_kind[kind]]
        return warehouse.read(table, F.col(table.partition_by[0]).isin(partition_dates))

    run_in_parallel(
        lambda: load_observations(warehouse, responses),
        lambda: load_forecasts(warehouse, responses),
        lambda: load_hourly(warehouse, responses),
        lambda: load_distinct_hourly_forecasts(warehouse, responses),
    )
    run_in_parallel(
        lambda: build_code_dimension(warehouse),
        lambda: build_daily_fact(
            warehouse, responses, read_affected_partitions(OBSERVATIONS, "observed")
        ),
        lambda: _refresh_outdoor_days(warehouse, dates_by_kind["local"]),
        lambda: append_alerts(warehouse, responses),
        lambda: _refresh_city_summary(warehouse, as_of),
    )
    forecasts, daily_actuals = (
        read_affected_partitions(table, "forecast", "observed")
        for table in (FORECASTS, DAILY_FACT)
    )
    run_in_parallel(
        lambda: update_date_dimension(warehouse, forecasts.select("fecha_pronostico")),
        lambda: build_error_fact(warehouse, forecasts, daily_actuals),
    )


def status(warehouse: Warehouse, as_of: datetime) -> DataFrame:
    """Report the size and freshness of each main table, labeled by the job that loads it.

    A gold table's load time is the latest load time of its upstream silver tables.
    """
    read = warehouse.read

    def get_last_load_time(df: DataFrame, timestamp_col: str = "ingested_at") -> Column:
        return time_literal(get_max_value(df, timestamp_col))

    bronze_ts, observations_ts, forecasts_ts, hourly_ts = run_concurrently(
        warehouse.spark,
        lambda: get_last_load_time(read(BRONZE)),
        lambda: get_last_load_time(
            read(BRONZE).join(read(OBSERVATIONS), "raw_id", "left_semi")
        ),
        lambda: get_last_load_time(read(FORECASTS), "snapshot_ts"),
        lambda: get_last_load_time(read(HOURLY)),
    )
    tables = {
        "weather_raw": (BRONZE, bronze_ts),
        "weather_observations_load": (OBSERVATIONS, observations_ts),
        "weather_forecast_upsert": (FORECASTS, forecasts_ts),
        "weather_hourly_upsert": (HOURLY, hourly_ts),
        "weather_daily_fact": (DAILY_FACT, observations_ts),
        "weather_forecast_error_fact": (
            ERROR_FACT,
            F.greatest(observations_ts, forecasts_ts),
        ),
        "weather_outdoor_score": (OUTDOOR_DAYS, hourly_ts),
    }
    status_dfs = [
        reports.get_table_status(
            name, table.layer, read(table), table.partition_by[0], loaded_at, as_of
        )
        for name, (table, loaded_at) in tables.items()
    ]
    return reduce(DataFrame.union, status_dfs)

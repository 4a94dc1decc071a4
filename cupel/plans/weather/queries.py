"""Entry points that run the weather jobs and reports on a directory of raw tables."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cupel.functions.dates import start_of_day, time_literal
from cupel.plans.weather import gold, jobs, reports, silver
from cupel.scratch import checkpoint
from cupel.sources.raw import read_raw, read_raw_or_empty, spread
from cupel.sources.scans import get_max_value
from cupel.warehouse import Warehouse, without_lineage

# Default reference time for freshness: the first hour after the nightly load of 1 April 2025.
STATUS_AS_OF = datetime(2025, 4, 2, 1)


def _read_responses(spark: SparkSession, source_dir: str) -> DataFrame:
    return spread(read_raw(spark, source_dir, "weather_raw"))


def _load_forecasts_and_actuals(
    spark: SparkSession, source_dir: str
) -> tuple[DataFrame, DataFrame]:
    responses = _read_responses(spark, source_dir)
    return silver.latest_forecasts(responses), gold.daily_fact(
        silver.observations(responses)
    )


def weather_observations_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the first reported observation for each city and timestamp."""
    warehouse = Warehouse.scratch(spark)
    jobs.ingest_responses(warehouse, _read_responses(spark, source_dir))
    jobs.load_observations(warehouse, warehouse.read(jobs.BRONZE))
    return warehouse.read(jobs.OBSERVATIONS).drop("fecha")


def weather_forecast_upsert(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the latest forecast for each city and day."""
    warehouse = Warehouse.scratch(spark)
    jobs.load_forecasts(warehouse, _read_responses(spark, source_dir))
    return without_lineage(warehouse.read(jobs.FORECASTS)).drop("raw_id")


def weather_calendar_dimension(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build the date dimension from all dates that have an observation or a forecast."""
    warehouse = Warehouse.scratch(spark)
    responses = _read_responses(spark, source_dir)
    jobs.update_date_dimension(
        warehouse,
        silver.observations(responses).select("fecha_hora"),
        silver.latest_forecasts(responses).select("fecha_pronostico"),
    )
    return warehouse.read(jobs.DIM_DATE)


def weather_daily_fact(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return observed weather per city and day, with a thermal comfort level."""
    warehouse = Warehouse.scratch(spark)
    responses = _read_responses(spark, source_dir)
    jobs.build_daily_fact(warehouse, responses, silver.observations(responses))
    return warehouse.read(jobs.DAILY_FACT)


def weather_forecast_error_fact(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each daily forecast's temperature error and whether it predicted rain correctly."""
    warehouse = Warehouse.scratch(spark)
    jobs.build_error_fact(warehouse, *_load_forecasts_and_actuals(spark, source_dir))
    return warehouse.read(jobs.ERROR_FACT)


def weather_forecast_alerts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return every stored daily forecast with its heat, cold or rain alert."""
    warehouse = Warehouse.scratch(spark)
    jobs.build_alerts(warehouse, _read_responses(spark, source_dir))
    return warehouse.read(jobs.ALERTS)


def weather_hourly_upsert(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the latest valid forecast for each city and hour."""
    warehouse = Warehouse.scratch(spark)
    jobs.load_hourly(
        warehouse, spread(read_raw_or_empty(spark, source_dir, "weather_raw"))
    )
    return warehouse.read(jobs.HOURLY).drop("fecha")


def weather_outdoor_score(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the weather category, outdoor score and recommendation per city and local date."""
    warehouse = Warehouse.scratch(spark)
    jobs.build_outdoor_days(
        warehouse, silver.hourly_forecasts(_read_responses(spark, source_dir))
    )
    return without_lineage(warehouse.read(jobs.OUTDOOR_DAYS))


def weather_city_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Summarize each city's outlook from the forecasts fetched in the last six hours."""
    warehouse = Warehouse.scratch(spark)
    jobs.build_city_summary(warehouse, _read_responses(spark, source_dir))
    return warehouse.read(jobs.CITY_SUMMARY)


def weather_hourly_clean(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return all hourly temperature and rain forecasts, dropping incomplete and duplicate rows."""
    warehouse = Warehouse.scratch(spark)
    jobs.load_distinct_hourly_forecasts(warehouse, _read_responses(spark, source_dir))
    return without_lineage(warehouse.read(jobs.DISTINCT_HOURLY_FORECASTS)).drop("fecha")


def weather_end_to_end_run(
    spark: SparkSession, source_dir: str, as_of: datetime = STATUS_AS_OF
) -> DataFrame:
    """Run the pipeline on earlier days, then the last day, and report table size and freshness."""
    warehouse = Warehouse.scratch(spark)
    responses = read_raw(spark, source_dir, "weather_raw")
    last_day = start_of_day(time_literal(get_max_value(responses, "ingested_at")))
    for batch_filter in (
        F.col("ingested_at") < last_day,
        F.col("ingested_at") >= last_day,
    ):
        jobs.run(warehouse, spread(responses.filter(batch_filter)))
    return jobs.status(warehouse, as_of)


def weather_current_conditions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return weather per city on the latest observed day, with its last category and alert flag."""
    warehouse = Warehouse.scratch(spark)
    jobs.build_code_dimension(warehouse)
    observations = checkpoint(silver.observations(_read_responses(spark, source_dir)))
    return reports.get_current_conditions(observations, warehouse.read(jobs.DIM_CODE))


def weather_forecast_accuracy(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return forecast accuracy per city and overall."""
    return reports.compute_forecast_accuracy(
        gold.compute_forecast_errors(*_load_forecasts_and_actuals(spark, source_dir))
    )


def weather_city_pivot(spark: SparkSession, source_dir: str) -> DataFrame:
    """Pivot each city's temperature and rain by day for the last week of forecasts."""
    outdoor_days = gold.score_outdoor_days(
        silver.hourly_forecasts(_read_responses(spark, source_dir))
    )
    return reports.pivot_cities_by_day(checkpoint(outdoor_days))


def weather_alert_overview(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each city's forecast extremes and its heat, cold and rain alert counts."""
    forecasts = silver.get_complete_forecasts(_read_responses(spark, source_dir))
    return reports.summarize_alerts(gold.build_forecast_alerts(forecasts))


def weather_outlook_kpis(
    spark: SparkSession, source_dir: str, as_of: datetime | None = None
) -> DataFrame:
    """Return KPIs for the forecasts fetched in the six hours up to `as_of` or the latest load."""
    responses = _read_responses(spark, source_dir)
    recent_forecasts = silver.get_recent_forecasts(
        responses, as_of or get_max_value(responses, "ingested_at")
    )
    return reports.compute_outlook_kpis(gold.city_summary(recent_forecasts))


def weather_temperature_ranges(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the maximum and minimum observed temperature per city and day, in long format."""
    observations = silver.observations(_read_responses(spark, source_dir))
    return reports.unpivot_temperature_ranges(gold.daily_fact(observations))


def weather_outdoor_kpis(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return temperature, rain, wind and best outdoor day per city, across all forecast days."""
    hourly = silver.hourly_forecasts(_read_responses(spark, source_dir))
    return reports.compute_outdoor_kpis(gold.score_outdoor_days(hourly))

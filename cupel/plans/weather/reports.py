"""Reporting tables for the weather dashboards."""

from datetime import date, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cupel.functions.aggregates import value_with_max_score, rounded_mean
from cupel.functions.dates import date_of, seconds_between, time_literal
from cupel.functions.labels import Bands, display_name
from cupel.functions.numbers import percent, rounded_ratio
from cupel.operators.ranking import rows_at_max
from cupel.plans.weather.gold import daily_fact
from cupel.scratch import checkpoint

# Freshness status (green, yellow or red) by seconds since a table's last load.
FRESHNESS_LEVELS = Bands({"verde": 2 * 3600, "amarillo": 4 * 3600}, "rojo")


def get_current_conditions(observations: DataFrame, codes: DataFrame) -> DataFrame:
    """Return each city's weather on the latest observed day.

    Cities whose latest weather code is unknown are excluded.
    """
    latest_day = rows_at_max(
        observations.withColumn("day", date_of("fecha_hora")), "day"
    )
    daily_actuals = daily_fact(
        latest_day,
        F.count("temperatura_c").alias("mediciones"),
        F.max_by("weather_code", "fecha_hora").alias("weather_code"),
    )
    return daily_actuals.join(codes, "weather_code").select(
        *daily_actuals.columns, "categoria", "es_alerta"
    )


def compute_forecast_accuracy(errors: DataFrame) -> DataFrame:
    """Compute the mean error, zero-error count and rain prediction accuracy per city.

    The result always includes one overall row.
    """
    city_totals = checkpoint(
        errors.groupBy("city").agg(
            F.count("*").alias("evaluaciones"),
            F.sum("error_max_c").alias("error"),
            F.count("error_max_c").alias("measured"),
            F.count_if(F.col("error_max_c") == 0).alias("sin_error"),
            F.count_if("acierto_lluvia").alias("hits"),
            F.count("acierto_lluvia").alias("calls"),
        )
    )
    overall_totals = city_totals.agg(
        *[F.sum(name).alias(name) for name in city_totals.drop("city").columns]
    )

    def compute_metrics(totals: DataFrame, scope: str, city: Column) -> DataFrame:
        return totals.fillna(0).select(
            F.lit(scope).alias("scope"),
            city.alias("city"),
            "evaluaciones",
            F.try_divide(F.col("error").cast("double"), "measured").alias(
                "error_promedio_c"
            ),
            "sin_error",
            percent("hits", "calls").alias("precision_lluvia_pct"),
        )

    return compute_metrics(city_totals, "city", F.col("city")).union(
        compute_metrics(overall_totals, "all", F.lit("*"))
    )


def pivot_cities_by_day(
    outdoor_days: DataFrame, last_day: date | None = None, days: int = 7
) -> DataFrame:
    """Pivot to one row per city with daily columns (`temp_1`, `rain_1` and so on).

    The date range ends on `last_day`, which defaults to the latest forecast date.
    """
    end_date = (
        F.lit(last_day)
        if last_day
        else outdoor_days.agg(F.max("forecast_date")).scalar()
    )
    indexed_days = outdoor_days.withColumn(
        "day", days - F.datediff(end_date, "forecast_date")
    )
    pivot_columns = [
        F.max(F.when(F.col("day") == day, F.col(measure))).alias(f"{prefix}_{day}")
        for prefix, measure in {
            "temp": "avg_temperature",
            "rain": "total_precipitation",
        }.items()
        for day in range(1, days + 1)
    ]
    return (
        indexed_days.filter(F.col("day").between(1, days))
        .groupBy("city")
        .agg(*pivot_columns, F.avg("outdoor_score").alias("avg_outdoor_score"))
    )


def summarize_alerts(alerts: DataFrame) -> DataFrame:
    """Return each city's forecast extremes and its alert counts by type."""
    alert_labels = {
        "calor": "Alerta Calor",
        "frio": "Alerta Frío",
        "lluvia": "Alerta Lluvia",
    }
    return alerts.groupBy("city").agg(
        F.count("*").alias("pronosticos"),
        F.max("temp_max").alias("temp_max_pico"),
        F.min("temp_min").alias("temp_min_pico"),
        F.max("lluvia_mm").alias("lluvia_max_mm"),
        F.max("amplitud_termica").alias("amplitud_max"),
        *[
            F.count_if(F.col("alerta_climatica") == label).alias(
                f"alertas_{alert_type}"
            )
            for alert_type, label in alert_labels.items()
        ],
    )


def compute_outlook_kpis(city_summary: DataFrame) -> DataFrame:
    """Aggregate city summaries into one KPI row, including the city with the most rainy days."""
    return city_summary.agg(
        F.count("*").alias("cities"),
        F.avg(F.col("avg_temp_max").cast("double")).alias("avg_temp_max"),
        F.max("max_temp_max").alias("max_temp_max"),
        F.sum("total_precipitation").alias("total_precipitation"),
        value_with_max_score("city", "rainy_days").alias("rainiest_city"),
    )


def unpivot_temperature_ranges(daily_actuals: DataFrame) -> DataFrame:
    """Unpivot the daily maximum and minimum temperatures into rows for comparison across cities."""
    labels = {"temp_max_real_c": "Máxima", "temp_min_real_c": "Mínima"}
    extremes = daily_actuals.unpivot(
        ["city", "fecha"], list(labels), "tipo", "temperatura"
    )
    return extremes.withColumn("tipo", display_name("tipo", labels))


def compute_outdoor_kpis(outdoor_days: DataFrame) -> DataFrame:
    """Aggregate daily forecasts by city, including the date with the highest outdoor score."""
    return outdoor_days.groupBy("city").agg(
        F.count("*").alias("days"),
        rounded_mean("avg_temperature", 12, 2).alias("avg_temperature"),
        F.max("max_temperature").alias("max_temperature"),
        F.min("min_temperature").alias("min_temperature"),
        F.sum("total_precipitation").alias("total_precipitation"),
        rounded_mean("avg_wind_speed", 12, 2).alias("avg_wind_speed"),
        value_with_max_score("forecast_date", "outdoor_score").alias("best_day"),
    )


def get_table_status(
    name: str,
    layer: str,
    df: DataFrame,
    date_col: str,
    loaded_at: Column,
    as_of: datetime,
) -> DataFrame:
    """Return one row with a table's size and its freshness, measured from `loaded_at` to `as_of`.

    For a forecast error table, also report the mean error and rain prediction accuracy.
    """
    has_error_metrics = "acierto_lluvia" in df.columns
    mean_error = (
        rounded_mean("error_max_c", 12, 2) if has_error_metrics else F.lit(None)
    )
    rain_hits = F.count_if("acierto_lluvia") if has_error_metrics else F.lit(None)
    last_load_time = F.when(F.count("*") > 0, loaded_at)
    age_seconds = seconds_between(last_load_time, time_literal(as_of))
    return df.agg(
        F.lit(name).alias("tabla"),
        F.lit(layer).alias("capa"),
        F.count("*").alias("filas"),
        F.count_distinct(date_col).alias("dias"),
        last_load_time.alias("ultima_ingesta"),
        F.when(last_load_time.isNull(), "sin datos")
        .otherwise(FRESHNESS_LEVELS.of(age_seconds))
        .alias("estado"),
        mean_error.cast("decimal(12,2)").alias("error_promedio_c"),
        rounded_ratio(rain_hits * 100, F.count("*"), 4, 1).alias(
            "precision_lluvia_pct"
        ),
    )

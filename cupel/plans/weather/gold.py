"""Weather dimensions, facts and daily summaries. Sums and means use exact decimal arithmetic."""

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cupel.functions.aggregates import decimal_mean, rounded_mean
from cupel.functions.columns import alias_columns, or_else
from cupel.functions.dates import LOCAL_ZONE, date_of, local_time, spanish_day_name
from cupel.functions.labels import Bands, first_match
from cupel.operators.dimensions import build_observed_calendar
from cupel.operators.ranking import first_per_key
from cupel.sources.literals import create_literal_df

# The WMO weather codes by category, and those that warrant an alert.
WEATHER_CODES = {
    "despejado": (0, 1),
    "nublado": (2, 3),
    "niebla": (45, 48),
    "llovizna": (51, 53, 55),
    "lluvia": (61, 63, 65, 80, 81, 82),
    "nieve": (71, 73, 75, 77, 85, 86),
    "tormenta": (95, 96, 99),
}
ALERT_CODES = (65, 75, 82, 86, 95, 96, 99)

# Thermal comfort levels by daily mean temperature in degrees Celsius.
COMFORT_LEVELS = Bands(
    {"Frío extremo": 0, "Frío": 10, "Fresco": 18, "Confortable": 24, "Cálido": 30},
    "Calor extremo",
)
# A forecast at or above this probability counts as predicting rain.
RAIN_PROBABILITY_THRESHOLD_PCT = 50
GOOD_OUTDOOR_SCORE = 80


def _round_to_two_decimals(value: Column) -> Column:
    return value.try_cast("decimal(12,2)")


def _cast_decimal_columns(df: DataFrame, data_type: str, *columns: str) -> DataFrame:
    return df.withColumns({name: F.col(name).try_cast(data_type) for name in columns})


def code_dimension(spark: SparkSession) -> DataFrame:
    rows = [
        (code, category, code in ALERT_CODES)
        for category, codes in WEATHER_CODES.items()
        for code in codes
    ]
    return create_literal_df(
        spark, rows, "weather_code int, categoria string, es_alerta boolean"
    )


def build_city_dimension(responses: DataFrame) -> DataFrame:
    """Return one row per city with the coordinates from its earliest response."""
    earliest_responses = first_per_key(responses, ["city"], ["ingested_at", "raw_id"])
    return earliest_responses.select("city", "latitude", "longitude")


def build_date_dimension(*date_dfs: DataFrame) -> DataFrame:
    """Build a date dimension with Spanish day names from the single-column `date_dfs`."""
    dates = [df.select(date_of(df.columns[0]).alias("fecha")) for df in date_dfs]
    attributes = ("anio", "mes", "dia", "dia_semana", "es_fin_de_semana")
    calendar = build_observed_calendar(
        reduce(DataFrame.union, dates), "fecha", *attributes
    )
    return calendar.withColumn("dia_semana", spanish_day_name("fecha"))


def daily_fact(observations: DataFrame, *extra_aggregates: Column) -> DataFrame:
    """Aggregate observations by city and day. The comfort level uses the unrounded mean."""
    return (
        _cast_decimal_columns(
            observations, "decimal(12,2)", "temperatura_c", "lluvia_mm"
        )
        .groupBy("city", date_of("fecha_hora").alias("fecha"))
        .agg(
            rounded_mean("temperatura_c", 12, 2).alias("temp_promedio_c"),
            F.max("temperatura_c").alias("temp_max_real_c"),
            F.min("temperatura_c").alias("temp_min_real_c"),
            _round_to_two_decimals(F.sum("lluvia_mm")).alias("lluvia_total_mm"),
            COMFORT_LEVELS.of(decimal_mean("temperatura_c")).alias("confort_termico"),
            *extra_aggregates,
        )
    )


def compute_forecast_errors(
    forecasts: DataFrame, daily_actuals: DataFrame
) -> DataFrame:
    """Compare each forecast with that day's actuals. Unknown outcomes stay null, not false."""
    rain_predicted = (_round_to_two_decimals(F.col("lluvia_acumulada_mm")) > 0) | (
        F.col("precipitacion_prob_pct") >= RAIN_PROBABILITY_THRESHOLD_PCT
    )
    rain_observed = F.col("lluvia_total_mm") > 0
    predicted_max_temp = _round_to_two_decimals(F.col("temp_max_c"))
    return (
        forecasts.withColumnRenamed("fecha_pronostico", "fecha")
        .join(daily_actuals, ["city", "fecha"])
        .select(
            "city",
            F.col("fecha").alias("fecha_evaluada"),
            predicted_max_temp.alias("temp_max_pronosticada"),
            F.col("temp_max_real_c").alias("temp_max_real"),
            _round_to_two_decimals(
                F.abs(predicted_max_temp - F.col("temp_max_real_c"))
            ).alias("error_max_c"),
            rain_predicted.alias("lluvio_pronostico"),
            rain_observed.alias("lluvio_real"),
            (rain_predicted == rain_observed).alias("acierto_lluvia"),
        )
    )


def build_forecast_alerts(forecasts: DataFrame) -> DataFrame:
    """Label each complete forecast with its highest-priority alert: heat, then cold, then rain."""
    alert_rules = [
        (F.col("temp_max") > 30, "Alerta Calor"),
        (F.col("temp_min") < 5, "Alerta Frío"),
        (F.col("lluvia_mm") > 10, "Alerta Lluvia"),
    ]
    return forecasts.withColumns(
        {
            "amplitud_termica": F.col("temp_max") - F.col("temp_min"),
            "alerta_climatica": first_match(alert_rules, "Normal"),
        }
    )


def score_outdoor_days(hourly: DataFrame, time_zone: str = LOCAL_ZONE) -> DataFrame:
    """Aggregate hourly forecasts by city and local date, and add an outdoor activity score."""
    temperature = "temperature_2m"
    rain = "precipitation"
    wind = "wind_speed_10m"
    aggregates = {
        "avg_temperature": rounded_mean(temperature, 12, 2),
        "max_temperature": _round_to_two_decimals(F.max(temperature)),
        "min_temperature": _round_to_two_decimals(F.min(temperature)),
        "temperature_range": _round_to_two_decimals(
            F.max(temperature) - F.min(temperature)
        ),
        "total_precipitation": _round_to_two_decimals(or_else(F.sum(rain), 0)),
        "rainy_hours": F.count_if("rainy"),
        "avg_wind_speed": rounded_mean(wind, 12, 2),
        "max_wind_speed": _round_to_two_decimals(F.max(wind)),
        "hourly_records": F.count("*"),
    }
    hourly = hourly.withColumn("rainy", F.col(rain) > 0)
    daily = (
        _cast_decimal_columns(hourly, "decimal(18,8)", temperature, rain, wind)
        .groupBy(
            "city",
            date_of(local_time("forecast_time", time_zone)).alias("forecast_date"),
        )
        .agg(*alias_columns(aggregates))
    )
    return _with_outdoor_recommendation(daily)


def _with_outdoor_recommendation(daily: DataFrame) -> DataFrame:
    # Adverse weather rules in order of precedence: (condition, category, penalty out of 100).
    penalty_rules = [
        (F.col("total_precipitation") > 5, "lluvioso", 35),
        (F.col("rainy_hours") >= 4, "lluvioso", 20),
        (F.col("max_wind_speed") >= 30, "ventoso", 20),
        (F.col("avg_temperature") < 10, "frio", 15),
        (F.col("avg_temperature") > 28, "caluroso", 15),
    ]
    category = first_match(
        [(condition, label) for condition, label, _ in penalty_rules], "agradable"
    )
    score = 100 - sum(
        F.when(condition, penalty).otherwise(0)
        for condition, _, penalty in penalty_rules
    )
    recommendation = first_match(
        [
            (category == "lluvioso", "Dia con lluvia: revisar horarios antes de salir"),
            (score >= GOOD_OUTDOOR_SCORE, "Buen dia para actividades al aire libre"),
        ],
        "Dia aceptable, revisar condiciones",
    )
    return daily.withColumns(
        {
            "weather_category": category,
            "outdoor_score": score,
            "outdoor_recommendation": recommendation,
        }
    )


def city_summary(forecasts: DataFrame) -> DataFrame:
    """Summarize daily forecasts in one row per city, rounding half to even."""
    aggregates = {
        "avg_temp_max": decimal_mean("temp_max"),
        "avg_temp_min": decimal_mean("temp_min"),
        "max_temp_max": F.max("temp_max"),
        "min_temp_min": F.min("temp_min"),
        "total_precipitation": or_else(F.sum("lluvia_mm"), 0),
    }
    forecasts = forecasts.withColumn("rainy", F.col("lluvia_mm") > 0)
    return (
        _cast_decimal_columns(
            forecasts, "decimal(18,8)", "temp_max", "temp_min", "lluvia_mm"
        )
        .groupBy("city")
        .agg(
            F.count("*").alias("days"),
            *[
                _round_to_two_decimals(F.bround(value, 2)).alias(name)
                for name, value in aggregates.items()
            ],
            F.count_if("rainy").alias("rainy_days"),
        )
    )

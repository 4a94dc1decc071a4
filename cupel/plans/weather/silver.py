"""Parse raw weather API responses into typed rows. Malformed JSON payloads produce no rows."""

from collections.abc import Iterable, Mapping
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cupel.functions.columns import holds
from cupel.functions.dates import date_of, local_time, parse_date, read_minute
from cupel.functions.numbers import read_double, read_integer
from cupel.functions.payloads import parse_json_strict
from cupel.operators.ranking import first_per_key, latest_per_key
from cupel.operators.reshape import explode_parallel_arrays, with_columns_no_pushdown
from cupel.sources.scans import filter_trailing_window

RESPONSE_COLUMNS = ("raw_id", "city", "ingested_at")

# Map silver column names to the weather API's field names for each payload section.
CURRENT_FIELDS = {
    "temperatura_c": "temperature_2m",
    "sensacion_termica_c": "apparent_temperature",
    "humedad_relativa": "relative_humidity_2m",
    "lluvia_mm": "precipitation",
    "viento_kmh": "wind_speed_10m",
    "weather_code": "weather_code",
}
DAILY_FIELDS = {
    "temp_max_c": "temperature_2m_max",
    "temp_min_c": "temperature_2m_min",
    "sensacion_max_c": "apparent_temperature_max",
    "sensacion_min_c": "apparent_temperature_min",
    "lluvia_acumulada_mm": "precipitation_sum",
    "precipitacion_prob_pct": "precipitation_probability_max",
    "viento_max_kmh": "wind_speed_10m_max",
    "weather_code": "weather_code",
}
DAILY_CORE_FIELDS = {
    "temp_max": "temperature_2m_max",
    "temp_min": "temperature_2m_min",
    "lluvia_mm": "precipitation_sum",
}
HOURLY_FIELDS = {
    name: name for name in ("temperature_2m", "precipitation", "wind_speed_10m")
}
HOURLY_CORE_FIELDS = {"temperature": "temperature_2m", "precipitation": "precipitation"}
INTEGER_FIELDS = {"humedad_relativa", "precipitacion_prob_pct", "weather_code"}

# Valid range for forecast air temperatures, in °C.
COLDEST, HOTTEST = -80, 60
FORECAST_LOOKBACK = timedelta(hours=6)


def _parse_section(
    answers: DataFrame, section: str, keys: Iterable[str], field_type: str
) -> DataFrame:
    fields_ddl = ", ".join(f"{key} {field_type}" for key in ("time", *keys))
    parsed = parse_json_strict("payload", f"{section} struct<{fields_ddl}>")[section]
    return with_columns_no_pushdown(answers, {"section": parsed}).select(
        *RESPONSE_COLUMNS, "section"
    )


def _parse_numeric_field(name: str, raw_value: Column) -> Column:
    return read_integer(raw_value) if name in INTEGER_FIELDS else read_double(raw_value)


def _explode_section(
    sections_df: DataFrame,
    time_col: Column,
    fields: Mapping[str, str],
    shortest: bool = False,
) -> DataFrame:
    arrays = {
        name: F.col("section")[key] for name, key in {"time": "time", **fields}.items()
    }
    numeric_cols = {name: _parse_numeric_field(name, F.col(name)) for name in fields}
    return with_columns_no_pushdown(
        explode_parallel_arrays(sections_df, RESPONSE_COLUMNS, arrays, shortest),
        {"time": time_col, **numeric_cols},
    )


def _parse_daily_forecasts(
    answers: DataFrame, fields: Mapping[str, str], shortest: bool = False
) -> DataFrame:
    sections_df = _parse_section(answers, "daily", fields.values(), "array<string>")
    daily_df = _explode_section(sections_df, parse_date("time"), fields, shortest)
    return daily_df.dropna(subset=["time"]).withColumnRenamed(
        "time", "fecha_pronostico"
    )


def observations(answers: DataFrame) -> DataFrame:
    """Return the first ingested observation per city and timestamp, even if its values are null."""
    numeric_cols = {
        name: _parse_numeric_field(name, F.col("section")[key])
        for name, key in CURRENT_FIELDS.items()
    }
    observations_df = (
        _parse_section(answers, "current", CURRENT_FIELDS.values(), "string")
        .withColumns({"fecha_hora": read_minute("section.time"), **numeric_cols})
        .dropna(subset=["fecha_hora"])
    )
    deduplicated_df = first_per_key(
        observations_df, ["city", "fecha_hora"], ["ingested_at", "raw_id"]
    )
    return deduplicated_df.select("city", "fecha_hora", *CURRENT_FIELDS, "raw_id")


def latest_forecasts(answers: DataFrame) -> DataFrame:
    """Return the latest forecast row per city and date, requiring an entry in all nine arrays."""
    daily_df = _parse_daily_forecasts(answers, DAILY_FIELDS, shortest=True)
    key_cols = ["city", "fecha_pronostico"]
    latest_df = latest_per_key(daily_df, key_cols, "ingested_at", "raw_id", "position")
    return latest_df.select(
        *key_cols, F.col("ingested_at").alias("snapshot_ts"), *DAILY_FIELDS, "raw_id"
    )


def get_complete_forecasts(answers: DataFrame) -> DataFrame:
    """Return daily forecasts with non-null temperatures and rainfall, including superseded ones."""
    return (
        _parse_daily_forecasts(answers, DAILY_CORE_FIELDS)
        .dropna(subset=list(DAILY_CORE_FIELDS))
        .withColumnRenamed("ingested_at", "fecha_extraccion")
        .select(
            "raw_id",
            "position",
            "city",
            "fecha_pronostico",
            "fecha_extraccion",
            *DAILY_CORE_FIELDS,
        )
    )


def get_recent_forecasts(answers: DataFrame, as_of: datetime | None) -> DataFrame:
    """Return the latest forecast with a temperature per city and date in the lookback window."""
    daily_df = _parse_daily_forecasts(
        filter_trailing_window(answers, "ingested_at", as_of, FORECAST_LOOKBACK),
        DAILY_CORE_FIELDS,
    )
    return first_per_key(
        daily_df.dropna("all", subset=["temp_max", "temp_min"]),
        ["city", "fecha_pronostico"],
        [F.desc("ingested_at"), F.desc("raw_id"), "position"],
    ).drop("position")


def parse_hourly_sections(
    answers: DataFrame, fields: Mapping[str, str] = HOURLY_FIELDS
) -> DataFrame:
    """Parse each response's hourly arrays into a `section` struct, or null if they are absent."""
    return _parse_section(answers, "hourly", fields.values(), "array<string>")


def explode_hourly_forecasts(
    sections_df: DataFrame, fields: Mapping[str, str] = HOURLY_FIELDS
) -> DataFrame:
    return _explode_section(sections_df, read_minute("time"), fields).withColumnRenamed(
        "time", "forecast_time"
    )


def is_valid_hourly_forecast() -> Column:
    """Check that an hourly forecast has a city, a timestamp and no out-of-range values."""
    is_out_of_range = (
        (F.col("precipitation") < 0)
        | (F.col("wind_speed_10m") < 0)
        | ~F.col("temperature_2m").between(COLDEST, HOTTEST)
    )
    return (
        holds(F.col("city") != "")
        & F.col("forecast_time").isNotNull()
        & ~holds(is_out_of_range)
    )


def get_latest_valid_hourly_forecasts(hourly_df: DataFrame) -> DataFrame:
    key_cols = ["city", "forecast_time"]
    valid_df = hourly_df.filter(is_valid_hourly_forecast())
    latest_df = latest_per_key(valid_df, key_cols, "ingested_at", "raw_id", "position")
    return latest_df.select(
        *key_cols, *HOURLY_FIELDS, "ingested_at", F.col("raw_id").alias("source_raw_id")
    )


def hourly_forecasts(answers: DataFrame) -> DataFrame:
    """Return the latest valid forecast per city and hour."""
    return get_latest_valid_hourly_forecasts(
        explode_hourly_forecasts(parse_hourly_sections(answers))
    )


def get_distinct_hourly_forecasts(answers: DataFrame) -> DataFrame:
    """Return the distinct pairs of non-null temperature and precipitation per city and hour."""
    hourly_df = explode_hourly_forecasts(
        parse_hourly_sections(answers, HOURLY_CORE_FIELDS), HOURLY_CORE_FIELDS
    )
    return (
        hourly_df.select("city", "forecast_time", *HOURLY_CORE_FIELDS)
        .dropna()
        .distinct()
    )


def get_affected_dates(answers: DataFrame) -> DataFrame:
    """Return the responses' distinct dates by kind: `observed`, `forecast` or `local` (hourly)."""
    time_schema = """
        current struct<time string>, daily struct<time array<string>>,
        hourly struct<time array<string>>
    """
    parsed_df = with_columns_no_pushdown(
        answers, {"times": parse_json_strict("payload", time_schema)}
    )
    unpivoted_df = parsed_df.selectExpr(
        """stack(3, 'observed', array(times.current.time), 'forecast', times.daily.time,
        'local', times.hourly.time) AS (kind, texts)"""
    )
    date_col = (
        F.when(F.col("kind") == "forecast", parse_date("text"))
        .when(F.col("kind") == "observed", date_of(read_minute("text")))
        .otherwise(date_of(local_time(read_minute("text"))))
    )
    distinct_times_df = unpivoted_df.select(
        "kind", F.explode("texts").alias("text")
    ).distinct()
    return distinct_times_df.select("kind", date_col.alias("day")).dropna().distinct()

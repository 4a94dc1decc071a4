"""Zone and station dimensions, and fact tables for station roles.

Stations with few bikes are classified as return stations, and those with many as rental stations.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cupel.functions import dates
from cupel.functions.columns import holds, alias_columns, or_else
from cupel.functions.labels import first_match
from cupel.functions.numbers import rounded_ratio
from cupel.operators.dimensions import date_attributes
from cupel.operators.ranking import latest_per_key

# Inclusive range of dock occupancy percentages for a balanced station.
BALANCED_PCT = (40, 60)
UNKNOWN_ZONE_ID = "sin_comuna_sin_barrio"
STATION_KEY = ["station_id", "network_id"]


def _build_role_conditions() -> dict[str, Column]:
    pct, (low, high) = F.col("free_bikes_pct"), BALANCED_PCT
    return {
        "devolucion": pct < low,
        "equilibrada": pct.between(low, high),
        "alquiler": pct > high,
    }


def build_zone_key() -> Column:
    return F.concat_ws(
        "_",
        or_else(F.col("comuna").cast("string"), "sin_comuna"),
        or_else(F.translate(F.lower("barrio"), " ", "_"), "sin_barrio"),
    )


def build_zone_dimension(daily_stations_df: DataFrame) -> DataFrame:
    return (
        daily_stations_df.select("barrio", "comuna")
        .distinct()
        .withColumn("zona_id", build_zone_key())
    )


def build_station_dimension(daily_stations_df: DataFrame) -> DataFrame:
    """Keep only the latest record per station, so joins cannot duplicate fact rows."""
    latest_df = latest_per_key(daily_stations_df, ["station_id"], "ds")
    return latest_df.drop("ds").withColumn("zona_id", build_zone_key())


def build_time_dimension(availability_df: DataFrame) -> DataFrame:
    hours_df = availability_df.select(
        dates.start_of_hour("ts").alias("hour")
    ).distinct()
    return hours_df.select(
        dates.hour_key("hour").alias("time_id"),
        dates.date_of("hour").alias("fecha"),
        F.hour("hour").alias("hora"),
        (F.dayofweek("hour") - 1).alias("dia_semana"),
        dates.english_day_name("hour").alias("nombre_dia"),
        *date_attributes("mes", "nombre_mes", "anio", day="hour"),
    )


def build_hourly_occupancy(
    availability_df: DataFrame, stations_df: DataFrame
) -> DataFrame:
    """Aggregate occupancy by station and hour, with the zone key and share of time in each role."""
    observation_count = F.count("*")
    measures = {
        "cantidad_observaciones": observation_count,
        "free_bikes_promedio": rounded_ratio(
            F.sum("free_bikes"), observation_count, 12, 2
        ),
        "empty_slots_promedio": rounded_ratio(
            F.sum("empty_slots"), observation_count, 12, 2
        ),
        "free_bikes_pct_promedio": F.avg("free_bikes_pct"),
        "free_bikes_pct_maxima": F.max("free_bikes_pct"),
        "free_bikes_pct_minima": F.min("free_bikes_pct"),
    } | {
        f"porcentaje_tiempo_{role}": rounded_ratio(
            F.count_if(condition), observation_count, 5, 4
        )
        for role, condition in _build_role_conditions().items()
    }
    return (
        availability_df.dropna(subset=["free_bikes_pct"])
        .groupBy(dates.hour_key("ts").alias("time_id"), *STATION_KEY)
        .agg(*alias_columns(measures))
        .join(stations_df.select(*STATION_KEY, "zona_id"), STATION_KEY, "left")
        .select(
            "time_id",
            *STATION_KEY,
            or_else("zona_id", UNKNOWN_ZONE_ID).alias("zona_id"),
            *measures,
        )
    )


def current_roles(availability_df: DataFrame) -> DataFrame:
    """Return each station's latest reading and role. Missing counts are not flagged as critical."""
    role_conditions = _build_role_conditions()
    role = first_match(
        [
            (role_conditions["devolucion"], "Estación de devolución"),
            (role_conditions["equilibrada"], "Estación equilibrada"),
        ],
        "Estación de alquiler",
    )
    return latest_per_key(availability_df, STATION_KEY, "ts").select(
        *STATION_KEY,
        dates.hour_key("ts").alias("time_id"),
        "ts",
        F.col("free_bikes").alias("free_bikes_actuales"),
        F.col("empty_slots").alias("empty_slots_actuales"),
        F.col("free_bikes_pct").alias("free_bikes_pct_actual"),
        role.alias("tipo_estacion_actual"),
        holds(~role_conditions["equilibrada"]).alias("estado_critico_actual"),
    )

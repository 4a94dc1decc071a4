"""Reports for the neighbourhood dashboard. All hourly fact rows are weighted equally."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cupel.functions.aggregates import rounded_mean, rounded_mean_percent
from cupel.functions.columns import alias_columns
from cupel.functions.dates import LOCAL_ZONE, from_hour_key, is_weekend, local_time
from cupel.functions.labels import first_match
from cupel.operators.ranking import top_per_group

AVAILABILITY_METRICS = ["free_bikes", "empty_slots"]
ROLES = ["devolucion", "equilibrada", "alquiler"]
# Map each dashboard filter to the label of its "all" option, which matches every fact row.
ROLLUP_LABELS = {
    "tipo_dia": "Todos los días",
    "comuna": "Todas las comunas",
    "barrio": "Todos los barrios",
}


def _classify_day_type(local_ts: Column | str) -> Column:
    return F.when(is_weekend(local_ts), "Fin de semana").otherwise("Semana")


def _format_district_label() -> Column:
    return F.concat(F.lit("Comuna "), F.col("comuna").cast("string")).alias("comuna")


def _compute_mean_availability_by_group(
    occupancy_df: DataFrame, *group_cols: str
) -> DataFrame:
    """Compute mean available bikes and docks per group, unpivoted to one row per metric."""
    means = [
        F.avg(F.col(f"{metric}_promedio").cast("double")).alias(metric)
        for metric in AVAILABILITY_METRICS
    ]
    wide_df = occupancy_df.groupBy(*group_cols).agg(*means)
    return wide_df.unpivot(
        list(group_cols), AVAILABILITY_METRICS, "metrica", "promedio"
    )


def build_time_band_profile(
    occupancy_df: DataFrame, timezone: str = LOCAL_ZONE
) -> DataFrame:
    """Compute mean available bikes and docks by zone, local time band and weekday or weekend."""
    hour = F.hour("local")
    bands = [
        (hour.between(6, 11), "Mañana (6-12)"),
        (hour.between(12, 17), "Tarde (12-18)"),
    ]
    local_time_df = occupancy_df.withColumn(
        "local", local_time(from_hour_key("time_id"), timezone)
    )
    labelled_df = local_time_df.withColumns(
        {
            "tipo_dia": _classify_day_type("local"),
            "franja": first_match(bands, "Noche (18-6)"),
        }
    )
    return _compute_mean_availability_by_group(
        labelled_df, "zona_id", "tipo_dia", "franja"
    )


def rank_critical_hours(
    occupancy_df: DataFrame, count: int = 3, timezone: str = LOCAL_ZONE
) -> DataFrame:
    """Return each zone's bottom `count` local hours by available bikes and by available docks."""
    local_hour = F.hour(local_time(from_hour_key("time_id"), timezone)).alias("hora")
    means = [
        rounded_mean(f"{metric}_promedio", 12, 2).alias(metric)
        for metric in AVAILABILITY_METRICS
    ]
    hourly_df = occupancy_df.groupBy("zona_id", local_hour).agg(*means)
    return top_per_group(
        hourly_df.unpivot(
            ["zona_id", "hora"], AVAILABILITY_METRICS, "metrica", "promedio"
        ),
        ["zona_id", "metrica"],
        ["promedio", "hora"],
        count,
    ).select("zona_id", "metrica", "position", "hora", "promedio")


def build_hourly_drilldown(
    occupancy_df: DataFrame,
    stations_df: DataFrame,
    tipo_dia: str | None = None,
    comuna: str | None = None,
    barrio: str | None = None,
    count: int = 3,
    timezone: str = LOCAL_ZONE,
) -> DataFrame:
    """Average availability by local hour and rank the bottom `count` hours per filter combination.

    An omitted filter expands to each of its values plus its "all" label from `ROLLUP_LABELS`.
    Fact rows are pre-aggregated once, so only the sums are exploded across matching combinations.
    """
    local_ts = local_time(from_hour_key("time_id"), timezone)
    hourly_df = (
        occupancy_df.join(
            stations_df.select("station_id", _format_district_label(), "barrio"),
            "station_id",
            "left",
        )
        .withColumns(
            {"tipo_dia": _classify_day_type(local_ts), "hora": F.hour(local_ts)}
        )
        .groupBy(*ROLLUP_LABELS, "hora")
        .agg(
            F.count("*").alias("fact_rows"),
            *[
                F.sum(f"{metric}_promedio").alias(metric)
                for metric in AVAILABILITY_METRICS
            ],
        )
    )
    for (name, rollup_label), filter_value in zip(
        ROLLUP_LABELS.items(), (tipo_dia, comuna, barrio)
    ):
        matching_values = F.array_distinct(
            F.array_compact(F.array(name, F.lit(rollup_label)))
        )
        hourly_df = hourly_df.withColumn(name, F.explode(matching_values))
        if filter_value is not None:
            hourly_df = hourly_df.filter(F.col(name) == filter_value)
    sums = {name: F.sum(name) for name in ("fact_rows", *AVAILABILITY_METRICS)}

    def rank_lowest_hours(metric: str) -> Column:
        exact_mean = F.col(metric).cast("decimal(20,2)") / F.col("fact_rows")
        rank = F.row_number().over(
            Window.partitionBy(*ROLLUP_LABELS).orderBy(exact_mean, "hora")
        )
        return F.when(rank <= count, rank)

    totals_df = hourly_df.groupBy(*ROLLUP_LABELS, "hora").agg(*alias_columns(sums))
    return totals_df.select(
        *ROLLUP_LABELS,
        "hora",
        "fact_rows",
        *[
            (F.col(metric).cast("double") / F.col("fact_rows")).alias(f"avg_{metric}")
            for metric in AVAILABILITY_METRICS
        ],
        rank_lowest_hours("free_bikes").alias("bikes_position"),
        rank_lowest_hours("empty_slots").alias("slots_position"),
    )


def build_role_profile(occupancy_df: DataFrame, stations_df: DataFrame) -> DataFrame:
    """Compute the percentage of time spent in each role for stations in the station dimension."""
    profile_df = occupancy_df.groupBy("station_id").agg(
        *[
            rounded_mean_percent(f"porcentaje_tiempo_{role}").alias(
                f"pct_tiempo_{role}"
            )
            for role in ROLES
        ],
        rounded_mean("free_bikes_promedio", 11, 1).alias("avg_free_bikes"),
        F.avg("free_bikes_pct_promedio").alias("avg_free_bikes_pct"),
    )
    station_attributes_df = stations_df.select(
        "station_id", F.col("name").alias("station_name"), "barrio", "comuna"
    )
    return station_attributes_df.join(profile_df, "station_id")


def compute_availability_means(
    current_df: DataFrame, stations_df: DataFrame
) -> DataFrame:
    """Compute current mean available bikes and docks per neighbourhood and per district."""
    metric_cols = [f"{metric}_actuales" for metric in AVAILABILITY_METRICS]
    return (
        current_df.join(
            stations_df.select("station_id", "barrio", _format_district_label()),
            "station_id",
        )
        .unpivot(metric_cols, ["barrio", "comuna"], "agrupacion", "zona")
        .dropna(subset=["zona"])
        .groupBy("agrupacion", "zona")
        .agg(
            F.count("*").alias("stations"),
            *[
                F.avg(f"{metric}_actuales").alias(f"avg_{metric}")
                for metric in AVAILABILITY_METRICS
            ],
        )
    )


def rank_stations_by_role(profile_df: DataFrame, count: int = 10) -> DataFrame:
    """Return the top `count` stations from `build_role_profile` by share of time in each role."""
    station_cols = ["station_id", "station_name", "barrio", "comuna"]
    role_pct_cols = [F.col(f"pct_tiempo_{role}").alias(role) for role in ROLES]
    by_role_df = profile_df.unpivot(station_cols, role_pct_cols, "rol", "pct_tiempo")
    top_stations_df = top_per_group(
        by_role_df, ["rol"], [F.desc("pct_tiempo"), "station_id"], count
    )
    return top_stations_df.select("rol", "position", *station_cols, "pct_tiempo")


def compute_live_kpis(current_df: DataFrame, timezone: str = LOCAL_ZONE) -> DataFrame:
    """Count bikes, free docks and unbalanced stations per network, with its last snapshot time."""
    return current_df.groupBy("network_id").agg(
        F.count("*").alias("stations"),
        *[F.sum(f"{metric}_actuales").alias(metric) for metric in AVAILABILITY_METRICS],
        F.count_if("estado_critico_actual").alias("unbalanced_stations"),
        local_time(F.max("ts"), timezone).alias("last_snapshot_local"),
    )

"""Report tables for the station dashboard. All hourly fact rows are weighted equally."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cupel.functions.aggregates import rounded_mean_percent
from cupel.functions.columns import or_else
from cupel.functions.numbers import percent, rounded_quotient, rounded_ratio
from cupel.operators.ranking import top_per_group
from cupel.plans.stations.gold import OCCUPANCY_LEVELS
from cupel.scratch import stage

# Minimum hours of data a network needs for its ranking to be meaningful.
MIN_RANKED_HOURS = 3


def compute_network_kpis(current_state: DataFrame) -> DataFrame:
    """Compute per-network totals, empty and full rates, and counts by availability level."""
    empty_count = F.count_if(F.col("free_bikes") == 0)
    full_count = F.count_if(or_else("empty_slots", 0) == 0)
    return current_state.groupBy("network_id").agg(
        F.count("*").alias("stations"),
        F.sum("free_bikes").alias("bikes"),
        F.sum("total_slots").alias("slots"),
        F.max("snapshot_at").alias("last_update"),
        percent(empty_count, F.count("*")).alias("pct_empty"),
        percent(full_count, F.count("*")).alias("pct_full"),
        *[
            F.count_if(F.col("nivel") == level).alias(level.lower().replace(" ", "_"))
            for level in OCCUPANCY_LEVELS.labels
        ],
        F.when(empty_count >= full_count, "empty")
        .otherwise("full")
        .alias("main_problem"),
    )


def compute_system_kpis(current_state: DataFrame) -> DataFrame:
    """Aggregate all networks into one row. `pct_full` excludes stations with null `empty_slots`."""

    def percent_zero(count: str) -> Column:
        return rounded_ratio(F.count_if(F.col(count) == 0) * 100, F.count(count), 4, 1)

    return current_state.agg(
        F.count_distinct("network_id").alias("networks"),
        F.count("*").alias("stations"),
        or_else(F.sum("free_bikes"), 0).alias("bikes"),
        percent_zero("free_bikes").alias("pct_empty"),
        percent_zero("empty_slots").alias("pct_full"),
    )


def compute_hour_of_day_pattern(hourly: DataFrame) -> DataFrame:
    """Compute occupancy by network and UTC hour, flagging the hour with the highest `empty_pct`."""
    hourly_stats = hourly.groupBy(
        "network_id", F.hour("hour_bucket").alias("hora")
    ).agg(
        rounded_mean_percent("avg_occupancy").alias("occupancy_pct"),
        rounded_mean_percent("pct_time_empty").alias("empty_pct"),
    )
    rank_window = Window.partitionBy("network_id").orderBy(F.desc("empty_pct"), "hora")
    return hourly_stats.withColumn("is_worst", F.row_number().over(rank_window) == 1)


def rank_critical_stations(
    hourly: DataFrame, stations: DataFrame, count: int = 10
) -> DataFrame:
    """Rank each network's top `count` stations by share of time empty and by share of time full."""
    eligible_networks = (
        hourly.groupBy("network_id")
        .agg(F.count_distinct("hour_bucket").alias("hours"))
        .filter(F.col("hours") >= MIN_RANKED_HOURS)
    )
    rates = (
        hourly.groupBy("network_id", "station_id")
        .agg(
            rounded_mean_percent("pct_time_empty").alias("empty"),
            rounded_mean_percent("pct_time_full").alias("full"),
        )
        .unpivot(["network_id", "station_id"], ["empty", "full"], "board", "pct_time")
    )
    return (
        top_per_group(
            rates, ["network_id", "board"], [F.desc("pct_time"), "station_id"], count
        )
        .join(eligible_networks, "network_id")
        .join(stations.select("station_id", "station_name"), "station_id")
        .select(
            "network_id", "board", "position", "station_id", "station_name", "pct_time"
        )
    )


def compare_cities(hourly: DataFrame, networks: DataFrame) -> DataFrame:
    """Compare cities by mean occupancy and size. Networks with a null city share one row."""
    station_totals = hourly.groupBy("network_id", "station_id").agg(
        F.sum("avg_occupancy").alias("occupancy"),
        F.count("avg_occupancy").alias("hours"),
    )
    return (
        station_totals.join(stage(networks.select("network_id", "city")), "network_id")
        .groupBy("city")
        .agg(
            F.count_distinct("network_id").alias("networks"),
            F.count_distinct("station_id").alias("stations"),
            rounded_quotient(F.sum("occupancy") * 100, F.sum("hours"), 4, 1).alias(
                "occupancy_pct"
            ),
        )
    )


def build_empty_station_heatmap(hourly: DataFrame) -> DataFrame:
    """Pivot each station's share of time without bikes into UTC hour columns `h00` to `h23`.

    Hours with no readings are null.
    """
    return (
        hourly.withColumn("hour", F.hour("hour_bucket"))
        .groupBy("station_id")
        .pivot("hour", list(range(24)))
        .agg(F.avg(F.col("pct_time_empty").cast("double")))
        .toDF("station_id", *[f"h{hour:02}" for hour in range(24)])
    )

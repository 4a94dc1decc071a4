"""The market star schema, coin analytical base table (ABT) and daily panel for modelling."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cupel.functions.aggregates import sample_stddev
from cupel.functions.columns import alias_columns
from cupel.functions.dates import date_key
from cupel.functions.labels import Bands
from cupel.operators.dimensions import build_observed_calendar
from cupel.operators.ranking import latest_per_key
from cupel.plans.market.silver import arrival_order_columns, with_day
from cupel.scratch import checkpoint

SIZE_TIERS = Bands({"top_10": 10, "top_25": 25}, "rest", inclusive=True)
PRICE_TIERS = Bands({"micro": 1, "small": 100, "medium": 10000}, "large")
VOLATILITY = Bands({"baja": 2, "media": 5}, "alta")

GLOBAL_MEASURES = (
    "total_market_cap_usd",
    "total_volume_usd",
    "btc_dominance",
    "eth_dominance",
    "active_cryptocurrencies",
    "markets",
    "market_cap_change_pct_24h",
)
# Fact columns that the ABT takes from each coin's latest snapshot.
LATEST_STATE_COLUMNS = (
    "current_price",
    "market_cap",
    "total_volume",
    "price_change_percentage_24h",
    "market_cap_rank",
    "high_24h",
    "low_24h",
    "spread_24h",
    "spread_pct",
    "circulating_supply",
    "supply_ratio",
    "ath_distance_pct",
    "atl_distance_pct",
    "fdv_ratio",
)


def get_latest_snapshots(silver: DataFrame) -> DataFrame:
    return latest_per_key(silver, ["id"], "snapshot_ts")


def coin_dimension(silver: DataFrame) -> DataFrame:
    return get_latest_snapshots(silver).select(
        F.col("id").alias("crypto_id"),
        "symbol",
        "name",
        "max_supply",
        "total_supply",
        "ath",
        "ath_date",
        "atl",
        "atl_date",
    )


def build_date_dimension(silver: DataFrame) -> DataFrame:
    return build_observed_calendar(
        silver,
        "ds",
        "fecha_id",
        "anio",
        "mes",
        "trimestre",
        "dia_semana",
        "es_fin_de_semana",
    )


def with_measures(silver: DataFrame) -> DataFrame:
    """Add the derived spreads and ratios; division by zero yields null."""
    spread = F.col("high_24h") - F.col("low_24h")
    return silver.withColumns(
        {
            "spread_24h": spread,
            "spread_pct": F.try_divide(spread, "current_price") * 100,
            "supply_ratio": F.try_divide("circulating_supply", "total_supply"),
            "fdv_ratio": F.try_divide("market_cap", "fully_diluted_valuation"),
            "ath_distance_pct": F.col("ath_change_percentage"),
            "atl_distance_pct": F.col("atl_change_percentage"),
        }
    )


def build_snapshot_fact(silver: DataFrame) -> DataFrame:
    return with_measures(silver).select(
        F.col("id").alias("crypto_id"),
        "snapshot_ts",
        date_key("ds").alias("fecha_id"),
        "current_price",
        "high_24h",
        "low_24h",
        "price_change_24h",
        "spread_24h",
        "spread_pct",
        "price_change_percentage_24h",
        "market_cap_change_percentage_24h",
        "market_cap",
        "total_volume",
        "fully_diluted_valuation",
        "circulating_supply",
        "supply_ratio",
        "market_cap_rank",
        "fdv_ratio",
        "ath_distance_pct",
        "atl_distance_pct",
    )


def build_global_daily_fact(global_market: DataFrame) -> DataFrame:
    """Return the last ingested global market measures for each day.

    Each bronze row is self-contained, so no silver layer is needed.
    """
    dated = with_day(global_market).dropna(subset=["ds"])
    latest = latest_per_key(
        dated, ["ds"], "ingested_at", "snapshot_ts", *arrival_order_columns(dated)
    )
    return latest.select(date_key("ds").alias("fecha_id"), *GLOBAL_MEASURES)


def build_coin_abt(
    facts: DataFrame, global_market: DataFrame | None = None
) -> DataFrame:
    """Build one row per coin: latest state, historical stats, shares, tiers and global measures.

    Without `global_market`, the columns derived from it are null.
    """
    history_aggs = {
        "avg_price": F.avg("current_price"),
        "price_std": sample_stddev("current_price"),
        "avg_spread_pct": F.avg("spread_pct"),
        "n_snapshots": F.count("*"),
    }
    coins = checkpoint(
        facts.groupBy(F.col("crypto_id").alias("id"))
        .agg(
            F.max_by(F.struct(*LATEST_STATE_COLUMNS), "snapshot_ts").alias("latest"),
            *alias_columns(history_aggs),
        )
        .select("id", "latest.*", *history_aggs)
    )
    global_columns = {
        "global_total_market_cap": "total_market_cap_usd",
        "global_btc_dominance": "btc_dominance",
        "global_market_change_24h": "market_cap_change_pct_24h",
    }
    if global_market is None:
        global_struct = F.struct(
            *[
                F.lit(None).cast("double").alias(name)
                for name in global_columns.values()
            ]
        )
    else:
        latest_first = map(
            F.desc,
            ["snapshot_ts", "ingested_at", *arrival_order_columns(global_market)],
        )
        latest = global_market.orderBy(*latest_first).limit(1)
        global_struct = latest.select(F.struct(*global_columns.values())).scalar()

    tracked_market_cap = coins.agg(F.sum("market_cap")).scalar()
    global_share = F.try_divide("market_cap", "_whole.total_market_cap_usd")
    return coins.withColumn("_whole", global_struct).select(
        *coins.columns,
        F.try_divide("current_price", "total_volume").alias("price_to_volume_ratio"),
        F.round(F.try_divide("market_cap", tracked_market_cap) * 100, 4).alias(
            "market_dominance"
        ),
        VOLATILITY.of(F.abs("price_change_percentage_24h")).alias(
            "volatility_category"
        ),
        SIZE_TIERS.of("market_cap_rank").alias("market_cap_tier"),
        PRICE_TIERS.of("current_price").alias("price_tier"),
        *[
            F.col("_whole")[source].alias(name)
            for name, source in global_columns.items()
        ],
        F.round(global_share * 100, 6).alias("real_market_share"),
    )


def build_daily_panel(silver: DataFrame) -> DataFrame:
    """Build a daily coin panel with trailing returns and a label for a higher next close.

    Windows run over one row per coin and observed day. Each coin's last day has no label and is
    dropped.
    """
    coin_window = Window.partitionBy("id").orderBy("ds")
    daily_closes = latest_per_key(silver, ["id", "ds"], "snapshot_ts").withColumn(
        "volume", F.last("total_volume", ignorenulls=True).over(coin_window)
    )
    lag_features = {
        name: F.try_divide(measure, F.lag(measure, offset).over(coin_window)) - 1
        for name, measure, offset in [
            ("ret_1d", "current_price", 1),
            ("ret_3d", "current_price", 3),
            ("vol_chg", "volume", 1),
        ]
    }
    is_next_close_higher = F.lead("current_price").over(coin_window) > F.col(
        "current_price"
    )
    return daily_closes.select(
        F.col("id").alias("crypto_id"),
        F.col("ds").alias("fecha"),
        "current_price",
        *alias_columns(lag_features),
        F.col("market_cap_rank").alias("mcap_rank"),
        is_next_close_higher.cast("int").alias("target_next"),
    ).dropna(subset=["target_next"])

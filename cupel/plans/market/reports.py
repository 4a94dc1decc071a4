"""Report tables for the market dashboards."""

from collections.abc import Collection
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cupel.functions.columns import holds, or_else
from cupel.functions.numbers import percent
from cupel.operators.ranking import with_row_number, top_per_group, top_rows
from cupel.plans.market.gold import PRICE_TIERS, SIZE_TIERS, VOLATILITY
from cupel.scratch import checkpoint
from cupel.sources.literals import create_literal_df


class Leaderboard(NamedTuple):
    measure: str
    size: int
    greatest_first: bool


LEADERBOARDS = {
    "market_cap": Leaderboard("market_cap", 10, greatest_first=True),
    "gainers": Leaderboard("price_change_percentage_24h", 5, greatest_first=True),
    "losers": Leaderboard("price_change_percentage_24h", 5, greatest_first=False),
    "spread": Leaderboard("spread_pct", 15, greatest_first=True),
    "ath_distance": Leaderboard("ath_distance_pct", 20, greatest_first=False),
}
TIERS = {
    "market_cap_tier": SIZE_TIERS,
    "price_tier": PRICE_TIERS,
    "volatility_category": VOLATILITY,
}
SCREENER_COLUMNS = (
    "market_cap_rank",
    "name",
    "symbol",
    "current_price",
    "market_cap",
    "total_volume",
    "price_change_percentage_24h",
    "high_24h",
    "low_24h",
)
DEFAULT_COMPARISON_COUNT = 3


def overview(coins: DataFrame, global_daily: DataFrame) -> DataFrame:
    """Return one row of KPIs from the latest coin snapshots and the latest global market day."""
    latest_day = global_daily.agg(F.max_by(F.struct("*"), "fecha_id")).scalar()
    coin_totals = coins.agg(
        F.count("*").alias("coins"),
        F.sum("market_cap").alias("total_market_cap"),
        F.sum("total_volume").alias("total_volume"),
        F.avg("price_change_percentage_24h").alias("avg_change_pct"),
    )
    return coin_totals.withColumn("whole", latest_day).select(
        *coin_totals.columns,
        F.col("whole.total_market_cap_usd").alias("global_market_cap"),
        F.col("whole.total_volume_usd").alias("global_volume"),
        "whole.active_cryptocurrencies",
        "whole.btc_dominance",
        "whole.eth_dominance",
        (100 - F.col("whole.btc_dominance") - F.col("whole.eth_dominance")).alias(
            "altcoin_dominance"
        ),
    )


def leaderboards(latest: DataFrame, max_rank: int = 50) -> DataFrame:
    """Build the `LEADERBOARDS` and a `ranking` board up to `max_rank` from the latest snapshots."""
    id_columns = [F.col("id").alias("crypto_id"), "name", "symbol"]
    measures = dict.fromkeys(board.measure for board in LEADERBOARDS.values())
    coins = checkpoint(latest.select(*id_columns, "market_cap_rank", *measures))

    entries = [
        F.struct(
            F.lit(name).alias("board"),
            F.lit(board.size).alias("size"),
            F.col(board.measure).alias("value"),
            (F.col(board.measure) * (-1 if board.greatest_first else 1) + 0.0).alias(
                "order"
            ),
        )
        for name, board in LEADERBOARDS.items()
    ]
    candidates = coins.select(
        "crypto_id", "name", "symbol", F.inline(F.array(*entries))
    )
    max_size = max(board.size for board in LEADERBOARDS.values())
    boards = top_per_group(
        candidates.dropna(subset=["value"]), ["board"], ["order", "crypto_id"], max_size
    ).filter(F.col("position") <= F.col("size"))

    # Ranks are not guaranteed to be unique, so `max_rank` does not bound the row count.
    ranked = coins.filter(F.col("market_cap_rank") <= max_rank).dropna(
        subset=["market_cap"]
    )
    ranking = with_row_number(
        ranked, [F.desc("market_cap"), "crypto_id"], "position"
    ).withColumns({"board": F.lit("ranking"), "value": F.col("market_cap")})
    columns = [
        "board",
        F.col("position").cast("int"),
        "crypto_id",
        "name",
        "symbol",
        "value",
    ]
    return boards.select(*columns).unionByName(ranking.select(*columns))


def price_screener(
    latest: DataFrame,
    price_range: tuple[float, float],
    max_rank: int,
    names: Collection[str] | None = None,
) -> DataFrame:
    """Return coins with a latest price in `price_range` (inclusive) and a rank up to `max_rank`.

    Rows are numbered by descending market cap, and coins in `names` are flagged as `compared`.
    `names` defaults to the first `DEFAULT_COMPARISON_COUNT` names in alphabetical order.
    """
    condition = F.col("current_price").between(*price_range) & (
        F.col("market_cap_rank") <= max_rank
    )
    coins = latest.filter(condition).select(
        F.col("id").alias("crypto_id"), *SCREENER_COLUMNS
    )
    coins = with_row_number(
        coins, [F.desc_nulls_last("market_cap"), "crypto_id"], "position"
    )
    if names is None:
        default_names = (
            coins.select("name")
            .dropna()
            .distinct()
            .orderBy("name")
            .limit(DEFAULT_COMPARISON_COUNT)
        )
        names = [row.name for row in default_names.collect()]
    is_compared = holds(F.col("name").isin(list(names))).alias("compared")
    return coins.select(
        "crypto_id", F.col("position").cast("int"), *SCREENER_COLUMNS, is_compared
    )


def concentration(coins: DataFrame, leaders: int = 10) -> DataFrame:
    """Return the top `leaders` coins by market dominance, plus one row aggregating the rest."""
    shares = coins.select(
        F.col("id").alias("label"), "market_cap", "market_dominance"
    ).dropna()
    top_coins = top_rows(shares, [F.desc("market_dominance"), "label"], leaders)
    is_leader = F.col("position") <= leaders
    return (
        shares.join(F.broadcast(top_coins.select("label", "position")), "label", "left")
        .groupBy(or_else("position", leaders + 1).alias("position"))
        .agg(
            F.count("*").alias("coins"),
            F.sum("market_cap").alias("market_cap"),
            F.sum(F.col("market_dominance").try_cast("decimal(28,4)")).alias(
                "dominance"
            ),
            F.min("label").alias("label"),
        )
        .select(
            "position",
            F.when(is_leader, F.col("label"))
            .otherwise(F.format_string("Otros (%d)", "coins"))
            .alias("label"),
            "coins",
            "market_cap",
            F.col("dominance").cast("double").alias("market_dominance"),
        )
    )


def tier_shares(coins: DataFrame) -> DataFrame:
    """Return the coin count and market cap share per tier category, including empty categories."""
    categories = create_literal_df(
        coins.sparkSession,
        [
            (dimension, category, position)
            for dimension, buckets in TIERS.items()
            for position, category in enumerate(buckets.labels, start=1)
        ],
        "dimension string, category string, position int",
    )
    category_totals = (
        coins.unpivot("market_cap", list(TIERS), "dimension", "category")
        .groupBy("dimension", "category")
        .agg(F.count("*").alias("coins"), F.sum("market_cap").alias("market_cap"))
    )
    total_market_cap = coins.agg(F.sum("market_cap")).scalar()
    return (
        categories.join(category_totals, ["dimension", "category"], "left")
        .fillna(0)
        .withColumn("share_pct", F.round(percent("market_cap", total_market_cap), 2))
    )


def price_drift(silver: DataFrame) -> DataFrame:
    """Compute daily row counts, price range and mean price drift from the previous calendar day."""
    daily = checkpoint(
        silver.groupBy("ds").agg(
            F.count("*").alias("row_count"),
            F.count_distinct("id").alias("coins"),
            F.min("current_price").alias("min_price"),
            F.max("current_price").alias("max_price"),
            F.avg("current_price").alias("avg_price"),
        )
    )
    previous_day = daily.select(
        F.date_add("ds", 1).alias("ds"), F.col("avg_price").alias("previous_avg_price")
    )
    drift = percent(
        F.col("avg_price") - F.col("previous_avg_price"), "previous_avg_price"
    )
    return daily.join(previous_day, "ds", "left").withColumn("drift_pct", drift)

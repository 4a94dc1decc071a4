"""Reports on the product catalog and the orders star schema. A null category is its own group."""

from collections.abc import Collection
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cupel.functions.columns import or_else
from cupel.functions.dates import time_literal
from cupel.functions.labels import Bands
from cupel.functions.numbers import finite, rounded_ratio
from cupel.functions.text import contains_text, trim_to_null
from cupel.operators.ranking import with_row_number, top_per_group, top_rows
from cupel.scratch import checkpoint

UNPRICED = "sin precio"


def select_products(part: DataFrame) -> DataFrame:
    return part.select(
        F.col("p_partkey").alias("product_id"),
        F.col("p_name").alias("name"),
        F.col("p_type").alias("category"),
        finite("p_retailprice").alias("price"),
    )


def search_products(
    products: DataFrame,
    text: str | None = None,
    categories: Collection[str] | None = None,
    prices: tuple[float, float] | None = None,
) -> DataFrame:
    """Return products matching all given filters by descending price. `prices` is inclusive."""
    if text is not None:
        products = products.filter(contains_text("name", text))
    if categories is not None:
        products = products.filter(F.col("category").isin(list(categories)))
    if prices is not None:
        products = products.filter(F.col("price").between(*prices))
    return products.orderBy(F.desc_nulls_last("price"), "product_id")


def rank_matching_products(
    products: DataFrame, price_floor: float, prefix: str | None = None
) -> DataFrame:
    """Filter by exclusive price floor and literal name prefix, then rank by descending price."""
    matches = products.filter(F.col("price") > price_floor)
    if prefix is not None:
        matches = matches.filter(F.col("name").startswith(prefix))
    matches = matches.select("product_id", F.col("name").alias("product_name"), "price")
    return with_row_number(matches, [F.desc("price"), "product_id"], "position")


def category_profile(products: DataFrame, more_than: int = 10) -> DataFrame:
    """Return size, catalog share and price stats for categories with over `more_than` products."""
    total_products = products.agg(F.count("*")).scalar()
    category_stats = products.groupBy("category").agg(
        F.count("*").alias("products"),
        F.avg("price").alias("avg_price"),
        F.min("price").alias("min_price"),
        F.max("price").alias("max_price"),
    )
    return category_stats.filter(F.col("products") > more_than).select(
        "category",
        "products",
        rounded_ratio(F.col("products") * 100, total_products, 5, 2).alias("share_pct"),
        "avg_price",
        "min_price",
        "max_price",
    )


def price_bands(products: DataFrame, bands: Bands) -> DataFrame:
    """Count products by category and price band. Null prices fall in the `UNPRICED` band."""
    band = F.when(F.col("price").isNull(), UNPRICED).otherwise(bands.of("price"))
    return products.groupBy("category", band.alias("band")).agg(
        F.count("*").alias("products"),
        F.min("price").alias("min_price"),
        F.max("price").alias("max_price"),
    )


def top_products(
    products: DataFrame,
    lineitem: DataFrame,
    num_best_sellers: int = 10,
    dearest: int = 3,
) -> DataFrame:
    """Return two rankings: top products by units sold, and top products by price per category."""
    units_sold = (
        lineitem.groupBy(F.col("l_partkey").alias("product_id"))
        .agg(F.sum(finite("l_quantity")).alias("value"))
        .dropna()
    )
    best_sellers = checkpoint(
        top_rows(units_sold, [F.desc("value"), "product_id"], num_best_sellers)
    )
    # Filter to the few best sellers with a broadcast semi-join to avoid shuffling the catalog.
    matched_products = products.join(
        F.broadcast(best_sellers), "product_id", "left_semi"
    )
    by_units = best_sellers.join(F.broadcast(matched_products), "product_id", "left")

    priced_products = products.withColumnRenamed("price", "value").dropna(
        subset=["value"]
    )
    by_price = top_per_group(
        priced_products, ["category"], [F.desc("value"), "product_id"], dearest
    )

    def label_ranking(name: str, df: DataFrame) -> DataFrame:
        return df.select(
            F.lit(name).alias("board"), "product_id", "category", "position", "value"
        )

    return label_ranking("units", by_units).union(label_ranking("price", by_price))


def customer_directory(
    customer: DataFrame, nation: DataFrame, orders: DataFrame
) -> DataFrame:
    """Return every customer with their normalized country, order count and last order date."""
    order_stats = orders.groupBy(F.col("o_custkey").alias("c_custkey")).agg(
        F.count("*").alias("orders"),
        F.max("o_orderdate").cast("date").alias("last_order"),
    )
    return (
        customer.join(nation, F.col("c_nationkey") == F.col("n_nationkey"), "left")
        .join(order_stats, "c_custkey", "left")
        .select(
            F.col("c_custkey").alias("customer_id"),
            F.col("c_name").alias("name"),
            or_else(F.upper(trim_to_null("n_name")), "SIN DATO").alias("country"),
            or_else("orders", 0).alias("orders"),
            "last_order",
        )
    )


def quarter_revenue(
    lineitem: DataFrame,
    orders: DataFrame,
    part: DataFrame,
    customer: DataFrame,
    nation: DataFrame,
    year: int,
    quarter: int,
) -> DataFrame:
    """Aggregate a quarter's lines, orders, revenue and average ticket by category and country."""
    start = time_literal(datetime(year, 3 * quarter - 2, 1))
    end = F.timestamp_add("QUARTER", F.lit(1), start)
    # Filter orders to the quarter up front, so line items join the smallest input first.
    quarter_orders = (
        orders.filter((F.col("o_orderdate") >= start) & (F.col("o_orderdate") < end))
        .join(customer, F.col("o_custkey") == F.col("c_custkey"))
        .join(nation, F.col("c_nationkey") == F.col("n_nationkey"))
    )
    return (
        lineitem.join(quarter_orders, F.col("l_orderkey") == F.col("o_orderkey"))
        .join(part, F.col("l_partkey") == F.col("p_partkey"))
        .groupBy(F.col("p_type").alias("category"), F.col("n_name").alias("country"))
        .agg(
            F.count("*").alias("line_count"),
            F.count_distinct("l_orderkey").alias("order_count"),
            F.sum("l_extendedprice").alias("revenue"),
            F.avg("l_extendedprice").alias("avg_ticket"),
        )
    )

"""Entry points that run catalog reports on a directory of raw tables."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cupel.functions.labels import Bands
from cupel.plans.catalog import reports
from cupel.sources.raw import read_raw

# Part prices range from 900 to 1000, so the band thresholds fall within that range.
PART_PRICE_BANDS = Bands({"economico": 920, "medio": 950}, "premium")
# Saved searches: search name -> (exclusive price floor, product name prefix).
SEARCHES = {"price": (30, None), "prefix": (910, "b")}


def _read_products(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.select_products(read_raw(spark, source_dir, "part"))


def star_quarter_revenue(
    spark: SparkSession, source_dir: str, year: int = 1997, quarter: int = 1
) -> DataFrame:
    """Return a quarter's revenue, average ticket and orders by category and customer country."""
    table_names = ("lineitem", "orders", "part", "customer", "nation")
    tables = {name: read_raw(spark, source_dir, name) for name in table_names}
    return reports.quarter_revenue(**tables, year=year, quarter=quarter)


def catalog_category_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return product count, catalog share and price stats for categories with over ten products."""
    return reports.category_profile(_read_products(spark, source_dir))


def catalog_price_bands(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count products by category and price band."""
    return reports.price_bands(_read_products(spark, source_dir), PART_PRICE_BANDS)


def catalog_product_search(
    spark: SparkSession,
    source_dir: str,
    searches: Mapping[str, tuple[float, str | None]] = SEARCHES,
) -> DataFrame:
    """Rank the products matching each search's price floor and name prefix by descending price."""
    products = _read_products(spark, source_dir)
    results = [
        reports.rank_matching_products(products, *criteria).select(
            F.lit(name).alias("search_name"), "*"
        )
        for name, criteria in searches.items()
    ]
    return reduce(DataFrame.union, results)


def catalog_top_products(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the ten best-selling products overall and the three most expensive per category."""
    lineitem = read_raw(spark, source_dir, "lineitem")
    return reports.top_products(_read_products(spark, source_dir), lineitem)


def catalog_customer_directory(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return every customer with their normalized country and order count (0 if none)."""
    tables = [
        read_raw(spark, source_dir, name) for name in ("customer", "nation", "orders")
    ]
    return reports.customer_directory(*tables)

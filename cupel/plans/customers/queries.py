"""Entry points that run customer jobs and reports on a directory of raw tables."""

from pyspark.sql import DataFrame, SparkSession

from cupel.plans.customers import dimensions, features, jobs
from cupel.plans.sales.silver import accepted_sales, branch_sales, get_last_load_date
from cupel.scratch import stage
from cupel.sources.raw import read_raw
from cupel.warehouse import Warehouse


def customer_scd2_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the SCD Type 2 customer history, with each version's validity period."""
    warehouse = Warehouse.scratch(spark)
    change_log = jobs.update_change_log(
        warehouse, read_raw(spark, source_dir, "clientes_raw")
    )
    jobs.merge_versions(warehouse, change_log)
    return warehouse.read(jobs.VERSIONS).drop("bucket")


def customer_scd_current(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each customer's latest record, with the previous city and when it changed."""
    warehouse = Warehouse.scratch(spark)
    change_log = jobs.update_change_log(
        warehouse, read_raw(spark, source_dir, "clientes_raw")
    )
    jobs.merge_current(warehouse, change_log)
    return warehouse.read(jobs.CURRENT).drop("bucket")


def ventas_by_customer_version(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return monthly revenue by customer country and segment as of the purchase date."""
    change_log = dimensions.build_change_log(
        read_raw(spark, source_dir, "clientes_raw")
    )
    sales = accepted_sales(read_raw(spark, source_dir, "ventas_raw"))
    return dimensions.revenue_by_version(
        sales, dimensions.build_customer_versions(change_log)
    )


def ventas_customer_features(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return modelling features per customer, with active and high-value labels."""
    warehouse = Warehouse.scratch(spark)
    raw_sales = read_raw(spark, source_dir, "ventas_raw")
    jobs.build_features(
        warehouse, branch_sales(raw_sales), get_last_load_date(raw_sales)
    )
    return warehouse.read(jobs.FEATURES)


def ventas_customer_segments(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return a summary of accepted purchases and a value segment for each customer."""
    warehouse = Warehouse.scratch(spark)
    raw_sales = read_raw(spark, source_dir, "ventas_raw")
    purchases = stage(
        accepted_sales(raw_sales).select("cliente_id", "precio", "cantidad", "fecha")
    )
    jobs.build_segments(warehouse, purchases, get_last_load_date(raw_sales))
    return warehouse.read(jobs.SEGMENTS)


def churn_abt(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return demographics, purchase behaviour and a churn label for every known customer."""
    warehouse = Warehouse.scratch(spark)
    raw_sales = read_raw(spark, source_dir, "ventas_raw")
    customers = dimensions.get_latest_records(
        read_raw(spark, source_dir, "clientes_raw")
    )
    jobs.build_churn(
        warehouse, customers, accepted_sales(raw_sales), get_last_load_date(raw_sales)
    )
    return warehouse.read(jobs.CHURN)


def customer_trailing_features(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return rolling 30-, 60- and 90-day purchases and spend per customer and purchase date."""
    return features.build_trailing_features(
        accepted_sales(read_raw(spark, source_dir, "ventas_raw"))
    )

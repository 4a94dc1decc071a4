"""Landing jobs and reports, run from a folder of raw tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cupel.plans.landing import jobs, reports
from cupel.plans.landing.jobs import GENERIC_LANDING, LANDED_SALES, SALES_LANDING
from cupel.plans.sales.reports import aggregate_monthly_product_sales
from cupel.sources.landing import LandingDataset
from cupel.sources.raw import read_payloads, read_raw, spread
from cupel.warehouse import Warehouse

SALE_COLUMNS = ("venta_id", "producto", "precio", "cantidad", "fecha", "cliente_email")


def _load(spark: SparkSession, source_dir: str, landing: LandingDataset) -> Warehouse:
    warehouse = Warehouse.scratch(spark)
    landing.load(warehouse, read_payloads(spark, source_dir, "landing_files"))
    return warehouse


def landing_multiformat_ingest(spark: SparkSession, source_dir: str) -> DataFrame:
    """Ingest all readable CSV, JSON, JSON Lines and Parquet files, deduplicated by file content."""
    warehouse = _load(spark, source_dir, GENERIC_LANDING)
    return GENERIC_LANDING.records(warehouse, SALE_COLUMNS).drop("contract_version")


def landing_quarantine_manifest(spark: SparkSession, source_dir: str) -> DataFrame:
    """List the files that could not be parsed in any format, with the failure reason."""
    manifest = _load(spark, source_dir, GENERIC_LANDING).read(
        GENERIC_LANDING.quarantine
    )
    return manifest.select("file_id", "file_name", "ds", "file_hash", "rule", "details")


def landing_bronze_checks(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count files, duplicate file hashes, populated key values and negative prices per day."""
    warehouse = _load(spark, source_dir, GENERIC_LANDING)
    records = GENERIC_LANDING.records(warehouse, SALE_COLUMNS)
    return reports.daily_checks(warehouse.read(GENERIC_LANDING.ledger), records)


def landing_schema_evolution(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report the first-seen date and completeness of each bronze column.

    The first day's files create the table; later files are appended and evolve its schema.
    """
    warehouse = Warehouse.scratch(spark)
    files = read_raw(spark, source_dir, "landing_files")
    is_first_day = F.col("ds") == F.lit(files.agg(F.min("ds")).first()[0])
    for batch in (files.filter(is_first_day), spread(files.filter(~is_first_day))):
        GENERIC_LANDING.load(warehouse, batch)
    return reports.column_history(
        *map(warehouse.read, (GENERIC_LANDING.ledger, GENERIC_LANDING.bronze))
    )


def landing_contract_ingest(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the result of validating each sales file against the contract's schema."""
    return reports.file_validation_results(
        _load(spark, source_dir, SALES_LANDING).read(SALES_LANDING.ledger)
    )


def landing_to_gold_run(spark: SparkSession, source_dir: str) -> DataFrame:
    """Run the landing-to-gold pipeline and return monthly sales by product from the star schema."""
    warehouse = Warehouse.scratch(spark)
    jobs.run(warehouse, read_payloads(spark, source_dir, "landing_files"))
    star_tables = (LANDED_SALES.facts, LANDED_SALES.products, LANDED_SALES.days)
    return aggregate_monthly_product_sales(*map(warehouse.read, star_tables))

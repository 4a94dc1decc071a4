"""Sales jobs and reports, run from a folder of raw tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cupel.contracts.rows import parse_fields
from cupel.plans.sales import gold, jobs, reports, silver
from cupel.plans.sales.jobs import POS_SALES
from cupel.scratch import stage
from cupel.sources.raw import read_raw
from cupel.warehouse import Warehouse


def ventas_basic_clean(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return all sales normalised and typed, with flags for unparseable prices and dates."""
    warehouse = Warehouse.scratch(spark)
    jobs.load_cleaned_sales(warehouse, read_raw(spark, source_dir, "ventas_raw"))
    return warehouse.read(jobs.CLEANED)


def ventas_contract_split(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return every sale parsed by the contract, with its validation status and failure reasons."""
    warehouse = Warehouse.scratch(spark)
    jobs.validate(warehouse, read_raw(spark, source_dir, "ventas_raw"))
    accepted = warehouse.read(POS_SALES.accepted).withColumn(
        "status", F.lit("accepted")
    )
    quarantined = parse_fields(
        warehouse.read(POS_SALES.quarantine), silver.CONTRACT.columns
    )
    all_sales = accepted.unionByName(
        quarantined.withColumn("status", F.lit("quarantined")), allowMissingColumns=True
    )
    return all_sales.select(*silver.CONTRACT.names, "status", "reasons")


def ventas_branch_star(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the sales facts, keyed by `fact_id`, joined to the branch and date dimensions."""
    warehouse = Warehouse.scratch(spark)
    jobs.build_branch_star(warehouse, read_raw(spark, source_dir, "ventas_raw"))
    return (
        warehouse.read(jobs.BRANCH_FACT)
        .join(warehouse.read(jobs.DIM_BRANCH), "sucursal_id")
        .join(warehouse.read(jobs.DIM_DATE), "fecha", "left")
        .select(
            "fact_id",
            "venta_id",
            "sucursal_id",
            "sucursal",
            "monto_final",
            "items_vendidos",
            "fecha",
            "nombre_mes",
        )
    )


def ventas_product_star(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the accepted sales facts joined to the product and date dimensions."""
    warehouse = Warehouse.scratch(spark)
    accepted = silver.accepted_sales(read_raw(spark, source_dir, "ventas_raw"))
    jobs.build_product_star(warehouse, stage(accepted.drop("cliente_email")))
    return (
        warehouse.read(POS_SALES.facts)
        .join(warehouse.read(POS_SALES.products), "producto_id")
        .join(warehouse.read(POS_SALES.days), "fecha_id")
        .select(
            "venta_id",
            "cliente_id",
            "producto_id",
            "producto",
            "fecha_id",
            "anio",
            "mes",
            "trimestre",
            "dia_semana",
            "precio",
            "cantidad",
            "monto_total",
        )
    )


def ventas_contract_reprocess(spark: SparkSession, source_dir: str) -> DataFrame:
    """Reprocess bronze with the revised contract; report sales and revenue impact per load date."""
    warehouse = Warehouse.scratch(spark)
    jobs.load(warehouse, read_raw(spark, source_dir, "ventas_raw"))
    jobs.reprocess(warehouse, silver.CONTRACT, silver.REVISED_CONTRACT)
    outputs = map(warehouse.read, (POS_SALES.accepted, POS_SALES.quarantine))
    return reports.summarize_reprocessing_impact(*outputs)


def calendar_full_dimension(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return a continuous calendar with holidays, covering the date range of accepted sales."""
    return gold.build_calendar_dimension(
        silver.accepted_sales(read_raw(spark, source_dir, "ventas_raw"))
    )


def ventas_monthly_best_sellers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each month's total revenue and its top five products by revenue."""
    accepted = silver.accepted_sales(read_raw(spark, source_dir, "ventas_raw"))
    return reports.rank_monthly_best_sellers(accepted)

"""Fact tables for the two sales star schemas, and a continuous calendar dimension."""

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cupel.functions.columns import or_else
from cupel.functions.dates import date_key, spanish_day_name
from cupel.operators.dimensions import date_attributes, build_date_spine
from cupel.operators.ranking import with_row_number
from cupel.plans.sales.silver import amount
from cupel.scratch import checkpoint

# New Year, Labour Day and Christmas, as MM-dd.
FIXED_HOLIDAYS = ("01-01", "05-01", "12-25")


def build_branch_fact(stored_sales: DataFrame, branches: DataFrame) -> DataFrame:
    """Build one fact row with a sequential `fact_id` for each sale that has a branch.

    `stored_sales` must be read from a file-backed table, since `_metadata.row_index` is required.
    """
    facts = (
        # Duplicate sales tie on every column; the file row index spreads them across range partitions.
        stored_sales.withColumn("_place", F.col("_metadata.row_index"))
        .join(branches, "sucursal")
        .select(
            "fecha",
            "sucursal_id",
            "venta_id",
            F.col("monto").cast("decimal(20,2)").alias("monto_final"),
            F.col("cantidad").alias("items_vendidos"),
            "_place",
        )
    )
    return with_row_number(
        facts, list(map(F.asc_nulls_last, facts.columns)), "fact_id"
    ).drop("_place")


def build_product_fact(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Build one fact row per accepted sale, with keys and measures only."""
    return sales.join(products, "producto").select(
        "venta_id",
        "cliente_id",
        "producto_id",
        date_key("fecha").alias("fecha_id"),
        "precio",
        "cantidad",
        amount().alias("monto_total"),
    )


def build_calendar_dimension(
    sales: DataFrame, holidays: Collection[str] = FIXED_HOLIDAYS
) -> DataFrame:
    """Build one row per day from the first sale to the last, with the daily sales count.

    Holidays in `MM-dd` format recur every year; those in `yyyy-MM-dd` format apply to one date.
    """
    daily_counts = checkpoint(sales.groupBy("fecha").agg(F.count("*").alias("ventas")))
    date_str = F.col("fecha").cast("string")
    is_holiday = date_str.isin(list(holidays)) | date_str.substr(6, 5).isin(
        list(holidays)
    )
    return (
        build_date_spine(daily_counts, "fecha")
        .join(daily_counts, "fecha", "left")
        .select(
            *date_attributes("fecha_id"),
            "fecha",
            *date_attributes("anio", "mes"),
            F.format_string("Q%d", F.quarter("fecha")).alias("trimestre"),
            spanish_day_name("fecha").alias("dia_semana"),
            *date_attributes("es_fin_de_semana"),
            is_holiday.alias("es_feriado"),
            or_else("ventas", 0).alias("ventas"),
        )
    )

"""Reports built on the sales star schemas."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cupel.functions.columns import or_else
from cupel.functions.dates import date_of
from cupel.functions.numbers import percent
from cupel.operators.ranking import top_per_group
from cupel.plans.sales.silver import amount
from cupel.scratch import checkpoint


def aggregate_monthly_product_sales(
    facts: DataFrame, products: DataFrame, date_dim: DataFrame
) -> DataFrame:
    """Aggregate sales, units and revenue by month and product from the product star schema."""
    monthly = (
        facts.join(date_dim, "fecha_id")
        .groupBy("anio", "mes", "producto_id")
        .agg(
            F.count("*").alias("ventas"),
            F.sum("cantidad").alias("unidades"),
            F.sum("monto_total").alias("monto_total"),
        )
    )
    return monthly.join(products, "producto_id").select(
        "anio", "mes", "producto", "producto_id", "ventas", "unidades", "monto_total"
    )


def rank_monthly_best_sellers(sales: DataFrame, count: int = 5) -> DataFrame:
    """Return each month's top products by revenue, with the monthly total and their share of it."""
    month_keys = ["anio", "mes"]
    product_revenue = checkpoint(
        sales.groupBy(
            F.year("fecha").alias("anio"), F.month("fecha").alias("mes"), "producto"
        ).agg(F.sum(amount()).alias("monto_total"))
    )
    monthly_totals = product_revenue.groupBy(*month_keys).agg(
        F.sum("monto_total").cast("decimal(34,4)").alias("monto_mes")
    )
    top_products = top_per_group(
        product_revenue, month_keys, [F.desc("monto_total"), "producto"], count
    )
    return top_products.join(monthly_totals, month_keys).select(
        *month_keys,
        "position",
        "producto",
        "monto_total",
        "monto_mes",
        percent("monto_total", "monto_mes").alias("share_pct"),
    )


def summarize_reprocessing_impact(
    accepted: DataFrame, quarantined: DataFrame
) -> DataFrame:
    """Count sales by reprocessing outcome and sum revenue before and after, per load date."""
    common_columns = [
        date_of("ingested_at").alias("load_date"),
        "accepted_before",
        "monto_before",
    ]
    sales = accepted.select(
        *common_columns, F.lit(True).alias("accepted"), amount().alias("monto_after")
    )
    sales = sales.union(quarantined.select(*common_columns, F.lit(False), F.lit(None)))
    was_accepted = F.col("accepted_before")
    is_accepted = F.col("accepted")
    return sales.groupBy("load_date").agg(
        F.count_if(was_accepted & is_accepted).alias("kept"),
        F.count_if(~was_accepted & is_accepted).alias("released"),
        F.count_if(was_accepted & ~is_accepted).alias("withdrawn"),
        F.count_if(~was_accepted & ~is_accepted).alias("rejected"),
        *[
            or_else(F.sum(name), 0).cast("decimal(34,4)").alias(name)
            for name in ("monto_before", "monto_after")
        ],
    )

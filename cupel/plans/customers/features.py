"""Customer-level analytical base tables (ABTs) for segmentation and modelling.

`as_of` is the reference date for recency calculations.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cupel.functions.aggregates import value_with_max_score
from cupel.functions.columns import holds, or_else
from cupel.functions.labels import Bands
from cupel.functions.numbers import rounded_quotient
from cupel.plans.sales.silver import amount
from cupel.scratch import checkpoint

VALUE_SEGMENTS = Bands({"Bronze": 100, "Silver": 1000}, "Gold", inclusive=True)
# A customer is considered churned after more than this many days without a purchase.
ACTIVE_DAYS = 60
# Default recency for customers with no purchases.
NO_PURCHASE_RECENCY_DAYS = 999


def summarize_purchases(sales: DataFrame) -> DataFrame:
    return (
        sales.dropna(subset=["cliente_id"])
        .groupBy("cliente_id")
        .agg(
            F.count("*").alias("total_compras"),
            F.sum(amount()).alias("monto_total"),
            F.min("fecha").alias("primera_compra"),
            F.max("fecha").alias("ultima_compra"),
        )
    )


def build_value_segments(sales: DataFrame, as_of: Column) -> DataFrame:
    """Aggregate accepted purchases per customer and assign a value segment by total spend."""
    return summarize_purchases(sales).select(
        "cliente_id",
        "total_compras",
        "monto_total",
        rounded_quotient("monto_total", "total_compras", 22, 2).alias(
            "ticket_promedio"
        ),
        "primera_compra",
        "ultima_compra",
        F.datediff(as_of, "ultima_compra").alias("recencia_dias"),
        VALUE_SEGMENTS.of("monto_total").alias("segmento_valor"),
    )


def build_churn_table(
    customers: DataFrame, sales: DataFrame, as_of: Column
) -> DataFrame:
    """Return demographics, spend and a churn label for all customers, including non-buyers."""
    recency_days = or_else(F.datediff(as_of, "ultima_compra"), NO_PURCHASE_RECENCY_DAYS)
    avg_order_value = F.col("monto_total").cast("double") / F.col("total_compras")
    return (
        customers.join(summarize_purchases(sales), "cliente_id", "left")
        .select(
            "cliente_id",
            "edad",
            "ciudad",
            "segmento",
            or_else("total_compras", 0).alias("total_compras"),
            or_else("monto_total", 0).alias("gasto_total"),
            or_else(avg_order_value, 0.0).alias("ticket_promedio"),
            recency_days.alias("dias_sin_comprar"),
        )
        .withColumn("churn", (F.col("dias_sin_comprar") > ACTIVE_DAYS).cast("int"))
    )


def build_trailing_features(
    sales: DataFrame, window_days: Sequence[int] = (30, 60, 90)
) -> DataFrame:
    """Compute rolling purchase counts and spend over `window_days` per customer and purchase date.

    Sales are pre-aggregated by day, so even skewed customers have at most one row per calendar day.
    """
    daily_totals = (
        sales.dropna(subset=["cliente_id"])
        .groupBy("cliente_id", F.unix_date("fecha").alias("day"))
        .agg(F.count("*").alias("compras"), F.sum(amount()).alias("monto"))
    )
    window = Window.partitionBy("cliente_id").orderBy("day")

    def build_rolling_sums(measure: str, data_type: str) -> list[Column]:
        totals = {
            days: F.sum(measure).over(window.rangeBetween(1 - days, 0))
            for days in window_days
        }
        return [
            total.cast(data_type).alias(f"{measure}_{days}d")
            for days, total in totals.items()
        ]

    return daily_totals.select(
        "cliente_id",
        F.date_from_unix_date("day").alias("fecha"),
        *build_rolling_sums("compras", "bigint"),
        *build_rolling_sums("monto", "decimal(34,4)"),
        (F.col("day") - F.lag("day").over(window)).alias("dias_desde_anterior"),
    )


def build_modelling_features(branch_sales: DataFrame, as_of: Column) -> DataFrame:
    """Build spend, recency, diversity and preference features with active and high-value labels."""
    totals = checkpoint(_aggregate_totals_and_favourites(branch_sales))
    # High value means above-average spend. Cross-multiply to keep the comparison exact.
    global_totals = totals.agg(
        F.struct(F.sum("monto").alias("sum"), F.count("monto").alias("n"))
    )
    is_high_value = F.col("monto") * F.col("_overall.n") > F.col("_overall.sum")
    spend = F.col("monto").cast("double")
    recency_days = F.datediff(as_of, "ultima_compra")
    return totals.withColumns(
        {"_overall": global_totals.scalar(), "_idle": recency_days}
    ).select(
        "cliente_id",
        F.col("compras").alias("num_compras_totales"),
        spend.alias("lifetime_value"),
        F.try_divide(spend, "con_monto").alias("ticket_promedio"),
        F.col("minimo").cast("double").alias("ticket_minimo"),
        F.col("maximo").cast("double").alias("ticket_maximo"),
        F.col("items").alias("items_totales_comprados"),
        F.try_divide("items", "con_items").alias("items_promedio_por_compra"),
        "primera_compra",
        "ultima_compra",
        F.datediff("ultima_compra", "primera_compra").alias("dias_como_cliente"),
        F.col("_idle").alias("dias_desde_ultima_compra"),
        F.col("productos").alias("productos_distintos_comprados"),
        F.col("sucursales").alias("sucursales_distintas_visitadas"),
        "producto_favorito",
        "sucursal_favorita",
        holds(F.col("_idle") <= ACTIVE_DAYS).cast("int").alias("is_cliente_activo"),
        holds(is_high_value).cast("int").alias("is_high_value_customer"),
    )


def _aggregate_totals_and_favourites(sales: DataFrame) -> DataFrame:
    """Roll up product and branch subtotals per customer, in a single scan with no join."""
    subtotals = (
        sales.dropna(subset=["cliente_id"])
        .groupingSets(
            [["cliente_id", "producto"], ["cliente_id", "sucursal"]],
            "cliente_id",
            "producto",
            "sucursal",
        )
        .agg(
            (F.grouping("sucursal") == 1).alias("by_product"),
            F.count("*").alias("compras"),
            F.sum("monto").alias("monto"),
            F.count("monto").alias("con_monto"),
            F.sum("cantidad").alias("items"),
            F.count("cantidad").alias("con_items"),
            F.min("monto").alias("minimo"),
            F.max("monto").alias("maximo"),
            F.min("fecha").alias("primera_compra"),
            F.max("fecha").alias("ultima_compra"),
        )
    )
    # Each sale appears in both grouping sets, so sum only one to avoid double counting.
    sum_columns = ("compras", "monto", "con_monto", "items", "con_items")
    return subtotals.groupBy("cliente_id").agg(
        *[
            F.sum(F.when(F.col("by_product"), F.col(name))).alias(name)
            for name in sum_columns
        ],
        *[F.min(name).alias(name) for name in ("minimo", "primera_compra")],
        *[F.max(name).alias(name) for name in ("maximo", "ultima_compra")],
        F.count("producto").alias("productos"),
        F.count("sucursal").alias("sucursales"),
        value_with_max_score("producto", "compras").alias("producto_favorito"),
        value_with_max_score("sucursal", "compras").alias("sucursal_favorita"),
    )

"""Canonical metric definitions: fact source, aggregation and additivity over time."""

from pyspark.sql import functions as F

from cupel.operators.metrics import Additivity, FactSource, Metric
from cupel.plans.sales.silver import amount

SALES = FactSource("sales", date="fecha")
MARKET = FactSource("market", date="ds", entity="id", clock="snapshot_ts")

METRICS = {
    metric.name: metric
    for metric in [
        Metric("revenue", SALES, lambda: F.sum(amount()), Additivity.ADDITIVE),
        Metric(
            "avg_ticket",
            SALES,
            lambda: F.sum(amount()).cast("double") / F.count("*"),
            Additivity.NON_ADDITIVE,
        ),
        Metric(
            "customers",
            SALES,
            lambda: F.count_distinct("cliente_id"),
            Additivity.NON_ADDITIVE,
        ),
        Metric(
            "market_cap", MARKET, lambda: F.sum("market_cap"), Additivity.SEMI_ADDITIVE
        ),
    ]
}

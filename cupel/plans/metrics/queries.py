"""Metric queries that read from a directory of raw tables."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from cupel.operators.metrics import evaluate_metrics
from cupel.plans.market.silver import get_valid_snapshots
from cupel.plans.metrics.definitions import MARKET, METRICS, SALES
from cupel.plans.sales.silver import accepted_sales
from cupel.sources.raw import read_raw


def governed_metrics(
    spark: SparkSession,
    source_dir: str,
    metrics: Sequence[str] = tuple(METRICS),
    grains: Sequence[str] = ("day", "month", "quarter"),
) -> DataFrame:
    """Compute the requested metrics for every period at each time grain."""
    facts = {
        SALES.name: accepted_sales(read_raw(spark, source_dir, "ventas_raw")),
        MARKET.name: get_valid_snapshots(read_raw(spark, source_dir, "crypto_markets")),
    }
    return evaluate_metrics([METRICS[name] for name in metrics], facts, grains)

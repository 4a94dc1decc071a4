"""Reusable metric definitions that can be evaluated at any time grain."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from enum import Enum
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cupel.operators.ranking import latest_per_key

GRAINS = ("day", "week", "month", "quarter", "year")


class Additivity(Enum):
    """How a metric aggregates over time."""

    # Can be summed across periods, e.g. revenue.
    ADDITIVE = "additive"
    # Can be summed across entities using each one's last value in the period, e.g. a balance.
    SEMI_ADDITIVE = "semi_additive"
    # Must be computed from the facts for every period, e.g. a ratio or a distinct count.
    NON_ADDITIVE = "non_additive"


@dataclass(frozen=True)
class FactSource:
    """A fact table's name and date column, plus the entity and timestamp columns for snapshots."""

    name: str
    date: str
    entity: str | None = None
    clock: str | None = None


@dataclass(frozen=True)
class Metric:
    name: str
    fact: FactSource
    formula: Callable[[], Column]
    additivity: Additivity


def evaluate_metrics(
    metrics: Sequence[Metric],
    facts: Mapping[str, DataFrame],
    grains: Sequence[str],
    by: Sequence[str] = (),
) -> DataFrame:
    """Return one row per metric, grain, period and combination of the `by` columns.

    Every value is computed from the facts, never rolled up from a finer grain. Metrics that read
    the same rows share one scan and one aggregation for all grains.
    """
    if unknown := set(grains) - set(GRAINS):
        raise ValueError(f"unknown grains {sorted(unknown)}; choose from {GRAINS}")
    metric_groups: dict[tuple[FactSource, bool], list[Metric]] = {}
    for metric in dict.fromkeys(metrics):
        is_semi_additive = metric.additivity is Additivity.SEMI_ADDITIVE
        metric_groups.setdefault((metric.fact, is_semi_additive), []).append(metric)

    group_cols = ["grain", "period_start", *by]
    results = []
    for (fact, is_semi_additive), fact_metrics in metric_groups.items():
        df = facts[fact.name].select("*", _explode_periods(fact.date, grains))
        if is_semi_additive:
            df = latest_per_key(df, ["grain", "period_start", fact.entity], fact.clock)
        aggs = [
            metric.formula().cast("double").alias(metric.name)
            for metric in fact_metrics
        ]
        results.append(
            df.groupBy(*group_cols)
            .agg(*aggs)
            .unpivot(group_cols, None, "metric", "value")
        )
    return reduce(DataFrame.union, results).select("metric", *group_cols, "value")


def _explode_periods(date_col: str, grains: Sequence[str]) -> Column:
    def build_period(grain: str) -> Column:
        start = F.col(date_col) if grain == "day" else F.trunc(date_col, grain)
        return F.struct(F.lit(grain).alias("grain"), start.alias("period_start"))

    return F.inline(F.array(*map(build_period, dict.fromkeys(grains))))

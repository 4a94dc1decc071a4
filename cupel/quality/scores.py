"""Data quality scores and the processing decisions based on them."""

import logging
from collections.abc import Sequence
from typing import NamedTuple, Self

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cupel.functions.columns import or_else, quoted
from cupel.functions.labels import Bands
from cupel.functions.numbers import percent

log = logging.getLogger(__name__)

# Maps a batch's completeness percentage to a processing decision.
QUALITY_DECISIONS = Bands(
    {"HALT_AND_ALERT": 85, "PROCESS_WITH_WARNING": 95}, "PROCESS_TO_SILVER"
)


class ValidationCounts(NamedTuple):
    """Row counts from validating a batch against its contract."""

    accepted: int
    quarantined: int

    @property
    def success_pct(self) -> float | None:
        total = self.accepted + self.quarantined
        return 100 * self.accepted / total if total else None

    def logged(self, table: str) -> Self:
        summary = (
            "no rows"
            if self.success_pct is None
            else f"{self.success_pct:.2f}% success"
        )
        log.info("%s: %d accepted, %d quarantined, %s", table, *self, summary)
        return self


class ScoredCheck(NamedTuple):
    name: str
    score: Column
    threshold: float
    # Most scores must meet their threshold; metrics such as data age must stay below it.
    lower_is_better: bool = False


def completeness(columns: Sequence[str]) -> Column:
    """Return an aggregate expression for the percentage of non-null cells in `columns`."""
    non_null_count = sum(
        F.col(quoted(name)).isNotNull().cast("int") for name in columns
    )
    return percent(F.sum(non_null_count), F.count("*") * len(columns))


def evaluate_checks(metrics_df: DataFrame, checks: Sequence[ScoredCheck]) -> DataFrame:
    """Expand one row of metrics into a `PASS` or `WARN` row per check. A null score is a `WARN`."""

    def build_result(check: ScoredCheck) -> Column:
        reaches_threshold = check.score >= check.threshold
        passed = ~reaches_threshold if check.lower_is_better else reaches_threshold
        return F.struct(
            F.lit(check.name).alias("check_name"),
            check.score.cast("double").alias("score"),
            F.lit(float(check.threshold)).alias("threshold"),
            F.when(passed, "PASS").otherwise("WARN").alias("status"),
        )

    return metrics_df.select(F.inline(F.array(*map(build_result, checks))))


def outcome_distribution(validated_df: DataFrame, group_col: str) -> DataFrame:
    """Return each group's row counts and percentages by `reasons`, treating null as `accepted`."""
    counts_df = validated_df.groupBy(
        group_col, or_else("reasons", "accepted").alias("outcome")
    ).agg(F.count("*").alias("records"))
    # Window partitions stay small: one row per combination of contract rules at any group size.
    total = F.sum("records").over(Window.partitionBy(group_col))
    return counts_df.withColumn("share_pct", percent("records", total))

"""Slowly changing dimensions (SCD) built from a change log, unique by key and timestamp."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cupel.operators.ordered import (
    RANGE_COLUMN,
    assign_ranges,
    last_before,
    next_value,
    scan_in_order,
    sum_before,
)


def _with_previous(
    change_log: DataFrame,
    keys: Sequence[str],
    time_col: str,
    tracked_cols: Sequence[str],
) -> DataFrame:
    partitioned = assign_ranges(change_log, [*keys, time_col])
    return scan_in_order(
        partitioned,
        keys,
        [time_col],
        RANGE_COLUMN,
        _previous=last_before(F.struct(*tracked_cols)),
    )


def build_scd2_history(
    change_log: DataFrame,
    keys: Sequence[str],
    time_col: str,
    tracked_cols: Sequence[str],
) -> DataFrame:
    """Build SCD Type 2 history: one row per key and interval with unchanged tracked values.

    Adds `version` (from 1), `valid_from`, `valid_to` (exclusive; null for the last version) and
    `is_current`. Comparison is null-safe, and reverting to earlier values creates a new version.
    """
    with_previous = _with_previous(
        change_log.select(*keys, time_col, *tracked_cols), keys, time_col, tracked_cols
    )
    changes = with_previous.filter(
        ~F.struct(*tracked_cols).eqNullSafe(F.col("_previous"))
    ).drop("_previous")
    versions = scan_in_order(
        changes,
        keys,
        [time_col],
        RANGE_COLUMN,
        _earlier=sum_before(F.lit(1)),
        _end=next_value(time_col),
    )
    return versions.select(
        *keys,
        (F.col("_earlier") + 1).alias("version"),
        *tracked_cols,
        F.col(time_col).alias("valid_from"),
        F.col("_end").alias("valid_to"),
        F.col("_end").isNull().alias("is_current"),
    )


def get_current_records(
    change_log: DataFrame,
    keys: Sequence[str],
    time_col: str,
    scd3_cols: Sequence[str] = (),
) -> DataFrame:
    """Return the latest record per key (SCD Type 1), with Type 3 history for `scd3_cols`.

    Adds `<name>_previous` and `<name>_changed_at` for each Type 3 column. They describe its most
    recent change and are null if it never changed.
    """

    def last_change_aggs(name: str) -> list[Column]:
        previous_value = F.col("_previous")[name]
        has_changed = F.col("_previous").isNotNull() & ~F.col(name).eqNullSafe(
            previous_value
        )
        changed_at = F.when(has_changed, F.col(time_col))
        return [
            F.max_by(previous_value, changed_at).alias(f"{name}_previous"),
            F.max(changed_at).alias(f"{name}_changed_at"),
        ]

    attributes = [name for name in change_log.columns if name not in keys]
    if scd3_cols:
        change_log = _with_previous(change_log, keys, time_col, scd3_cols)
    current = change_log.groupBy(*keys).agg(
        F.max_by(F.struct(*attributes), time_col).alias("_latest"),
        *[column for name in scd3_cols for column in last_change_aggs(name)],
    )
    return current.select(*keys, "_latest.*", *current.drop(*keys, "_latest").columns)

"""Skew-resistant window functions over a key's preceding and following rows.

A window partitioned by key sorts each key's whole history in one task. This module splits the
history into consecutive slices instead. Each slice is windowed independently, and values that
carry across slice boundaries are computed from a summary with one row per slice.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from cupel.functions.columns import ColumnOrName, as_column, alias_columns, or_else
from cupel.scratch import checkpoint

RANGE_COLUMN = "_range"


@dataclass(frozen=True)
class Scan:
    """A window computation over a key's ordered rows."""

    value: Column
    # Applies the window function to a slice's ordered rows or to a key's ordered slice summaries.
    over: Callable[[Column, WindowSpec], Column]
    # Aggregates a slice into its summary, given the value and the ordering column.
    summary: Callable[[Column, Column], Column]
    # Merges the result from a row's own slice with the result carried from the other slices.
    combine: Callable[[Column, Column], Column]


def _earlier(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def last_before(value: ColumnOrName) -> Scan:
    """Build a scan for the last preceding non-null value. Pass a struct to get the previous row."""
    return Scan(
        as_column(value),
        over=lambda column, window: F.last(column, ignorenulls=True).over(
            _earlier(window)
        ),
        summary=lambda column, order: F.max_by(
            column, F.when(column.isNotNull(), order)
        ),
        combine=F.coalesce,
    )


def next_value(value: ColumnOrName) -> Scan:
    """Build a scan for the next row's value, which must not be null."""
    return Scan(
        as_column(value),
        over=lambda column, window: F.lead(column).over(window),
        summary=F.min_by,
        combine=F.coalesce,
    )


def max_before(value: ColumnOrName) -> Scan:
    """Build a scan for the running maximum of the preceding rows."""
    return Scan(
        as_column(value),
        over=lambda column, window: F.max(column).over(_earlier(window)),
        summary=lambda column, _: F.max(column),
        combine=F.greatest,
    )


def sum_before(value: ColumnOrName) -> Scan:
    """Build a scan for the running sum of the preceding rows (0 for the first row)."""
    return Scan(
        as_column(value),
        over=lambda column, window: F.sum(column).over(_earlier(window)),
        summary=lambda column, _: F.sum(column),
        combine=lambda local_sum, carried_sum: or_else(local_sum, 0)
        + or_else(carried_sum, 0),
    )


def assign_ranges(df: DataFrame, order: Sequence[ColumnOrName]) -> DataFrame:
    """Range-partition by `order` into similarly sized slices, identified by `RANGE_COLUMN`.

    Range boundaries are sampled, so the result is checkpointed to keep them stable.
    """
    return checkpoint(
        df.repartitionByRange(*order).withColumn(RANGE_COLUMN, F.spark_partition_id())
    )


def scan_in_order(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    slice_by: ColumnOrName,
    **scans: Scan,
) -> DataFrame:
    """Add one column per scan, computed over each key's rows in ascending `order`.

    `slice_by` must be non-decreasing in that order, e.g. a timestamp's date or the `RANGE_COLUMN`
    from `assign_ranges`. The input is read twice, so it should be materialized or checkpointed.
    """
    sliced = df.withColumn(
        "_slice", F.struct(*keys, as_column(slice_by).alias("_step"))
    )
    slice_window = Window.partitionBy("_slice").orderBy(*order)
    summary_window = Window.partitionBy(
        *[F.col("_slice")[key] for key in keys]
    ).orderBy("_slice._step")

    summaries = sliced.groupBy("_slice").agg(
        *alias_columns(
            {
                name: scan.summary(scan.value, F.struct(*order))
                for name, scan in scans.items()
            }
        )
    )
    carry_exprs = {
        name: scan.over(F.col(name), summary_window) for name, scan in scans.items()
    }
    carried_values = summaries.select("_slice", *alias_columns(carry_exprs)).dropna(
        "all", subset=list(scans)
    )

    local_exprs = {
        name: scan.over(scan.value, slice_window) for name, scan in scans.items()
    }
    combined_exprs = {
        name: scan.combine(F.col(name), F.col("_other")[name])
        for name, scan in scans.items()
    }
    return (
        sliced.withColumns(local_exprs)
        .join(
            carried_values.select("_slice", F.struct(*scans).alias("_other")),
            "_slice",
            "left",
        )
        .withColumns(combined_exprs)
        .drop("_slice", "_other")
    )

"""Aggregate expressions with fixed-size state, allowing partial aggregation before the shuffle."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from cupel.functions.columns import ColumnOrName, as_column, or_else


def decimal_mean(value: ColumnOrName) -> Column:
    """Return the mean of a decimal column (precision <= 18) with at least ten extra decimal places.

    Spark's `avg` adds only four, so rounding its result can be off by one in the last digit.
    """
    return F.try_divide(F.sum(value), F.count(value))


def rounded_mean(value: ColumnOrName, precision: int, scale: int) -> Column:
    """Return the `decimal_mean`, rounded half away from zero."""
    return decimal_mean(value).try_cast(DecimalType(precision, scale))


def rounded_mean_percent(ratio: ColumnOrName) -> Column:
    """Return the mean of decimal ratios in [0, 1] as a percentage with one decimal place."""
    return rounded_mean(as_column(ratio) * 100, 4, 1)


def share_of(condition: ColumnOrName) -> Column:
    """Return the fraction of rows where `condition` is true, ignoring nulls."""
    return F.try_divide(F.count_if(condition), F.count(condition))


def sum_if(condition: Column, value: ColumnOrName) -> Column:
    """Sum `value` over the rows matching `condition`, returning 0 if there are none."""
    return or_else(F.sum(F.when(condition, as_column(value))), 0)


def sample_stddev(value: ColumnOrName) -> Column:
    """Return the sample standard deviation, or exactly 0 for a single or constant value."""
    return F.when(F.min(value) == F.max(value), 0.0).otherwise(F.stddev_samp(value))


def value_with_max_score(value: ColumnOrName, score: ColumnOrName) -> Column:
    """Return the non-null value with the highest score, breaking ties by the smallest value.

    When the scores are counts, this is the mode.
    """
    value = as_column(value)
    candidate = F.struct((-as_column(score)).alias("rank"), value.alias("value"))
    return F.min(F.when(value.isNotNull(), candidate))["value"]

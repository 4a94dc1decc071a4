"""Exact percentiles for arbitrarily large groups."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cupel.functions.columns import alias_columns
from cupel.operators.ordered import RANGE_COLUMN, assign_ranges
from cupel.scratch import stage

QUARTILES = {"p25": 0.25, "p75": 0.75}
# Values further than this many interquartile ranges outside the quartiles are outliers.
IQR_MULTIPLIER = 1.5


def value_counts(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Count occurrences (`copies`) of each non-null value per key and range-partition them."""
    non_null = df.select(*keys, F.col(value_col).alias("value")).dropna(
        subset=["value"]
    )
    counts = non_null.groupBy(*keys, "value").agg(F.count("*").alias("copies"))
    return assign_ranges(counts, [*keys, "value"])


def exact_percentiles(
    counts: DataFrame, keys: Sequence[str], percentiles: Mapping[str, float]
) -> DataFrame:
    """Return one row per key of a `value_counts` result, with a column per named percentile.

    Percentile p (0 to 1) of n values is at position p * (n - 1), with linear interpolation.
    Spark's built-in `percentile` holds all of a group's values in one task. This function uses
    the range sizes to find the ranges containing a target position, and sorts only those.
    """
    positions = {
        name: (F.col("n") - 1) * fraction for name, fraction in percentiles.items()
    }
    sliced = counts.withColumn("_slice", F.struct(*keys, RANGE_COLUMN))

    key_window = Window.partitionBy(*[F.col("_slice")[key] for key in keys])
    slice_sizes = sliced.groupBy("_slice").agg(F.sum("copies").alias("size"))
    slice_offsets = slice_sizes.withColumns(
        {
            "n": F.sum("size").over(key_window),
            "start": F.sum("size").over(
                key_window.orderBy(F.col("_slice")[RANGE_COLUMN])
            )
            - F.col("size"),
        }
    )
    has_target_position = F.exists(
        F.array(*positions.values()),
        lambda position: position.between(
            F.col("start") - 1, F.col("start") + F.col("size")
        ),
    )
    end_offset = F.col("start") + F.sum("copies").over(
        Window.partitionBy("_slice").orderBy("value")
    )

    def value_at(position: Column) -> Column:
        contains_position = (F.col("end") - F.col("copies") <= position) & (
            position < F.col("end")
        )
        return F.max(F.when(contains_position, F.col("value")))

    def interpolate(position: Column) -> Column:
        lower = value_at(F.floor(position))
        upper = value_at(F.ceil(position))
        return lower + (upper - lower) * (position - F.floor(position))

    return (
        sliced.join(stage(slice_offsets.filter(has_target_position)), "_slice")
        .withColumn("end", end_offset)
        .groupBy(*keys, "n")
        .agg(
            *alias_columns(
                {name: interpolate(position) for name, position in positions.items()}
            )
        )
        .drop("n")
    )


def outlier_fences() -> tuple[Column, Column]:
    """Return the lower and upper outlier bounds from `p25` and `p75`; null if the IQR is 0."""
    iqr = F.col("p75") - F.col("p25")
    margin = F.when(iqr > 0, iqr * IQR_MULTIPLIER)
    return F.col("p25") - margin, F.col("p75") + margin

"""Helpers to add, clean, explode and unpivot columns, and to combine count tables."""

from collections.abc import Collection, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    DoubleType,
    FloatType,
    MapType,
    StringType,
    StructType,
)

from cupel.functions.columns import or_else, quoted
from cupel.functions.numbers import finite
from cupel.functions.text import trim_to_null


def with_columns_no_pushdown(df: DataFrame, columns: Mapping[str, Column]) -> DataFrame:
    """Add columns like `withColumns`, but block predicate pushdown for expensive expressions.

    Catalyst pushes a filter below a projection by inlining the projected expression into each
    predicate, so a payload would be parsed once per predicate. Passing the values through a
    one-row generator prevents this; filters on other columns are still pushed down to the scan.
    """
    if not columns:
        return df
    projected = df.withColumns(dict(columns))
    passthrough_cols = [
        quoted(name) for name in projected.columns if name not in columns
    ]
    generator_expr = f"inline(array(struct({', '.join(map(quoted, columns))})))"
    return projected.selectExpr(*passthrough_cols, generator_expr).selectExpr(
        *map(quoted, projected.columns)
    )


def explode_parallel_arrays(
    df: DataFrame,
    passthrough_cols: Sequence[str],
    arrays: Mapping[str, Column],
    shortest: bool = False,
) -> DataFrame:
    """Explode parallel arrays into one row per zero-based `position`.

    The first array sets the length and shorter ones are padded with nulls. With `shortest`, the
    output is truncated to the shortest array instead, so a null array produces no rows.
    """
    (first_name, first_array), *other_arrays = arrays.items()
    if shortest and other_arrays:
        sizes = [F.coalesce(F.array_size(array), F.lit(0)) for array in arrays.values()]
        first_array = F.slice(first_array, 1, F.least(*sizes))
    exploded = df.select("*", F.posexplode(first_array).alias("position", first_name))
    elements = [
        F.get(array, F.col("position")).alias(name) for name, array in other_arrays
    ]
    return exploded.select(*passthrough_cols, "position", first_name, *elements)


def clean_by_type(df: DataFrame, untouched: Collection[str] = ()) -> DataFrame:
    """Trim strings and replace blanks, NaN and infinity with null, skipping `untouched` columns."""
    cleaners = {StringType: trim_to_null, DoubleType: finite, FloatType: finite}
    return df.withColumns(
        {
            field.name: cleaners[type(field.dataType)](quoted(field.name))
            for field in df.schema
            if type(field.dataType) in cleaners and field.name not in untouched
        }
    )


def cast_columns_to_string(df: DataFrame) -> DataFrame:
    """Cast every column to string, serializing nested types as JSON."""

    def to_string(name: str, is_nested: bool) -> Column:
        column = F.col(quoted(name))
        return (F.to_json(column) if is_nested else column.cast("string")).alias(name)

    nested_types = (ArrayType, MapType, StructType)
    return df.select(
        *[
            to_string(field.name, isinstance(field.dataType, nested_types))
            for field in df.schema
        ]
    )


def unpivot_columns(df: DataFrame) -> DataFrame:
    """Unpivot all columns into `(column_name, value)` rows. The columns must share a type."""
    return df.unpivot([], list(map(quoted, df.columns)), "column_name", "value")


def combine_counts(count_dfs: Sequence[DataFrame], keys: Sequence[str]) -> DataFrame:
    """Merge tables with different count columns into one row per key; missing counts are 0."""
    unioned = reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), count_dfs
    )
    sums = [or_else(F.sum(name), 0).alias(name) for name in unioned.drop(*keys).columns]
    return unioned.groupBy(*keys).agg(*sums)

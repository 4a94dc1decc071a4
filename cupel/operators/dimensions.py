"""Dimension table builders: surrogate keys, date dimensions and first/last seen times."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cupel.functions import dates
from cupel.functions.columns import ColumnOrName
from cupel.operators.ranking import with_row_number

# Date dimension attributes derived from `fecha`, keyed by output column name.
DATE_ATTRIBUTES: dict[str, Callable[[ColumnOrName], Column]] = {
    "fecha_id": dates.date_key,
    "anio": F.year,
    "mes": F.month,
    "dia": F.dayofmonth,
    "trimestre": F.quarter,
    "nombre_mes": dates.english_month_name,
    "dia_semana": dates.english_day_name,
    "es_fin_de_semana": dates.is_weekend,
}


def build_surrogate_dimension(df: DataFrame, column: str, key_col: str) -> DataFrame:
    """Assign surrogate keys 1..n to distinct non-null values of `column`, in code point order."""
    members = df.select(column).dropna().distinct()
    return with_row_number(members, [column], key_col).select(
        F.col(key_col).cast("int"), column
    )


def date_attributes(*names: str, day: ColumnOrName = "fecha") -> list[Column]:
    return [DATE_ATTRIBUTES[name](day).alias(name) for name in names]


def build_observed_calendar(
    df: DataFrame, day: ColumnOrName, *attributes: str
) -> DataFrame:
    """Return one row per distinct date (`fecha`) in `day`, with the given `DATE_ATTRIBUTES`."""
    days = df.select(dates.date_of(day).alias("fecha")).distinct().dropna()
    return days.select("fecha", *date_attributes(*attributes))


def build_date_spine(df: DataFrame, day: str) -> DataFrame:
    """Return one row per date (`fecha`) from min to max `day`, or no rows for empty input."""
    date_range = df.agg(F.sequence(F.min(day), F.max(day)).alias("days"))
    return date_range.select(F.explode("days").alias("fecha"))


def aggregate_first_last_seen(
    df: DataFrame, keys: Sequence[str], first_col: str, last_col: str
) -> DataFrame:
    """Aggregate to one row per key: the minimum `first_col`, the maximum `last_col`, and the
    remaining columns from the latest record.

    Aggregating a union of partial results is equivalent to aggregating all their input rows, so
    this can also merge a batch into an existing dimension.
    """
    attributes = [
        name for name in df.columns if name not in (*keys, first_col, last_col)
    ]
    latest_aggs = (
        [F.max_by(F.struct(*attributes), last_col).alias("_latest")]
        if attributes
        else []
    )
    aggregated = df.groupBy(*keys).agg(
        F.min(first_col).alias(first_col), F.max(last_col).alias(last_col), *latest_aggs
    )
    return aggregated.select(
        *keys,
        *[F.col("_latest")[name].alias(name) for name in attributes],
        first_col,
        last_col
    )

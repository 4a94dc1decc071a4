"""Filters for incremental reads of growing tables.

The reference time is always an argument, never the wall clock, so runs are reproducible.
"""

from collections.abc import Sequence
from datetime import datetime, timedelta
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cupel.functions.columns import ColumnOrName
from cupel.functions.dates import time_literal
from cupel.scratch import stage


def get_max_value(df: DataFrame, column: ColumnOrName) -> Any:
    """Return a column's maximum, such as the last load time, or None if there are no rows."""
    return df.agg(F.max(column)).first()[0]


def filter_after_watermark(
    df: DataFrame, time_col: str, watermark: datetime | None
) -> DataFrame:
    """Return the rows after `watermark`, or all rows if it is None (nothing processed yet)."""
    return (
        df
        if watermark is None
        else df.filter(F.col(time_col) > time_literal(watermark))
    )


def filter_trailing_window(
    df: DataFrame, time_col: str, as_of: datetime | None, lookback: timedelta
) -> DataFrame:
    """Return the rows between `as_of - lookback` and `as_of`, inclusive."""
    end = time_literal(as_of)
    return df.filter(F.col(time_col).between(end - F.lit(lookback), end))


def get_latest_snapshots(
    df: DataFrame, time_col: str, per: Sequence[str] = ()
) -> DataFrame:
    """Return all rows of the latest snapshot per group, such as each day's last listing."""
    latest = stage(df.groupBy(*per).agg(F.max(time_col).alias(time_col)))
    return df.join(latest, [*per, time_col], "left_semi").select(*df.columns)

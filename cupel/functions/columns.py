"""Shared helpers for column names, aliases and common expressions."""

from collections.abc import Iterable, Mapping
from functools import reduce
from operator import and_

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    return F.col(value) if isinstance(value, str) else value


def quoted(name: str) -> str:
    """Quote a column name from source data so that dots and backticks are treated literally."""
    return "`" + name.replace("`", "``") + "`"


def alias_columns(columns: Mapping[str, Column]) -> list[Column]:
    return [column.alias(name) for name, column in columns.items()]


def all_of(conditions: Iterable[Column]) -> Column:
    return reduce(and_, conditions, F.lit(True))


def holds(condition: Column) -> Column:
    """Return `condition` with null coalesced to false."""
    return F.coalesce(condition, F.lit(False))


def or_else(value: ColumnOrName, default: object) -> Column:
    return F.coalesce(as_column(value), F.lit(default))

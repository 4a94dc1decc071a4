"""Helpers for word counting and for temporary columns that avoid name collisions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cupel.functions.columns import ColumnOrName, or_else

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def word_count(text: ColumnOrName) -> Column:
    """Count words delimited by ASCII whitespace. Returns 0 for null."""
    return F.regexp_count(or_else(text, ""), F.lit(WORD_PATTERN)).cast("long")


def unique_column_name(df: DataFrame, base_name: str) -> str:
    """Prefix `base_name` with underscores until it matches no lowercased column name in `df`."""
    existing_names = {column.lower() for column in df.columns}
    name = f"_{base_name}"
    while name in existing_names:
        name = f"_{name}"
    return name


def expand_struct(df: DataFrame, struct: Column) -> DataFrame:
    """Evaluate `struct` once per row and add its fields as top-level columns."""
    temp_column = unique_column_name(df, "fields")
    df = df.withColumn(temp_column, struct)
    fields = df.schema[temp_column].dataType.names
    return df.withColumns({field: F.col(temp_column)[field] for field in fields}).drop(
        temp_column
    )

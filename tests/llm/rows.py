"""Helpers for building small test corpora. All text is synthetic."""

import random
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cupel.sources.literals import create_literal_df

# Column names that the operators use internally, plus two that require quoting.
CONFLICTING_NAMES = """
    id key value count size digest item keep_id fingerprint draw load _digest _winner _position
    _rule _copy _fields _salt _salts _hot_key _table_key _boilerplate _key a.b `c""".split()


def documents(spark: SparkSession, rows) -> DataFrame:
    """Create a DataFrame of `(doc_id, text)` rows spread over a few partitions."""
    return create_literal_df(spark, rows, "doc_id long, text string")


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select("*", *(F.lit(name).alias(name) for name in CONFLICTING_NAMES))


def assert_columns_preserved(result_df: DataFrame) -> None:
    """Assert that each column added by `with_conflicting_columns` appears once, unchanged."""
    assert [
        name for name in result_df.columns if name in CONFLICTING_NAMES
    ] == CONFLICTING_NAMES
    rows = result_df.collect()
    assert rows and all(row[name] == name for row in rows for name in CONFLICTING_NAMES)


def generate_text(
    rng: random.Random, word_count: int, vocabulary_size: int = 2000
) -> str:
    """Generate random text with Zipf-like word frequencies, as in natural language."""
    return " ".join(
        f"w{int(vocabulary_size ** rng.random())}" for _ in range(word_count)
    )


def read_source_rows(source_dir: str, table_name: str, *columns: str) -> list[tuple]:
    arrow_table = pq.read_table(
        Path(source_dir, f"{table_name}.parquet"), columns=list(columns)
    )
    return list(zip(*arrow_table.to_pydict().values()))


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()

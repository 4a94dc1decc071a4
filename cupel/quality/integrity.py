"""Audits for key and check constraints, which Parquet does not enforce.

Each audit returns one row with `rows_checked` and `violations`.
"""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cupel.contracts import Contract
from cupel.functions.aggregates import sum_if
from cupel.functions.columns import all_of, or_else


class IntegrityError(RuntimeError):
    """Raised when stored tables violate an integrity constraint."""


def _count_rows_per_key(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    return df.groupBy(*columns).agg(F.count("*").alias("_copies"))


def count_duplicates(df: DataFrame, key_columns: Sequence[str]) -> DataFrame:
    """Count duplicate rows by key, excluding the first occurrence of each key."""
    return _count_rows_per_key(df, key_columns).agg(
        or_else(F.sum("_copies"), 0).alias("rows_checked"),
        or_else(F.sum(F.col("_copies") - 1), 0).alias("violations"),
    )


def count_orphans(
    df: DataFrame,
    columns: Sequence[str],
    parent_df: DataFrame,
    parent_columns: Sequence[str] | None = None,
) -> DataFrame:
    """Count rows whose foreign key has no match in `parent_df`. Keys containing a null pass.

    Rows are aggregated by key before the join, so a hot key is joined only once.
    """
    parent_keys_df = (
        parent_df.select(*parent_columns or columns).distinct().toDF(*columns)
    )
    joined_df = _count_rows_per_key(df, columns).join(
        parent_keys_df.withColumn("_known", F.lit(True)), list(columns), "left"
    )
    is_orphan = F.col("_known").isNull() & all_of(
        F.col(name).isNotNull() for name in columns
    )
    return joined_df.agg(
        or_else(F.sum("_copies"), 0).alias("rows_checked"),
        sum_if(is_orphan, "_copies").alias("violations"),
    )


def count_check_violations(df: DataFrame, condition: Column) -> DataFrame:
    """Count rows where `condition` is false. A null result is not a violation."""
    return df.agg(
        F.count("*").alias("rows_checked"), F.count_if(~condition).alias("violations")
    )


def build_audit_report(audits: Mapping[str, DataFrame]) -> DataFrame:
    """Return one row per named audit, with a `passed` flag."""
    labelled_dfs = [
        audit_df.select(F.lit(name).alias("check_name"), "*")
        for name, audit_df in audits.items()
    ]
    return reduce(DataFrame.unionByName, labelled_dfs).withColumn(
        "passed", F.col("violations") == 0
    )


def assert_audits_pass(audits: Mapping[str, DataFrame]) -> None:
    """Run the audits and raise `IntegrityError` if any finds a violation."""
    failures = build_audit_report(audits).filter("NOT passed").collect()
    if failures:
        raise IntegrityError(
            "; ".join(f"{row.check_name}: {row.violations}" for row in failures)
        )


def audit_contracts(
    contracts: Sequence[Contract], tables: Mapping[str, DataFrame]
) -> DataFrame:
    """Audit every primary key, foreign key and check constraint declared in the contracts."""
    audits = {}
    for contract in contracts:
        df = tables[contract.table]
        if contract.primary_key:
            name = contract.primary_key_name or f"pk_{contract.dataset}"
            audits[name] = count_duplicates(df, contract.primary_key)
        for fk in contract.foreign_keys:
            parent_df = tables[fk.references]
            audits[fk.name] = count_orphans(
                df, fk.columns, parent_df, fk.referenced_columns
            )
        for check in contract.checks:
            audits[check.name] = count_check_violations(df, F.expr(check.condition))
    return build_audit_report(audits)

"""Ingestion reports for landed files. They are informational and never fail a load."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cupel.functions.aggregates import sum_if
from cupel.functions.columns import or_else
from cupel.operators.ranking import latest_per_key
from cupel.operators.reshape import combine_counts
from cupel.plans.sales.silver import parse_money
from cupel.sources.files import FILE_IDENTITY_COLUMNS
from cupel.sources.landing import loaded_files


def file_validation_results(ledger: DataFrame) -> DataFrame:
    """Return each file's failed rule, if any, and whether it is the copy loaded into bronze."""
    loaded = loaded_files(ledger).select(
        *FILE_IDENTITY_COLUMNS, F.lit(True).alias("loaded")
    )
    return ledger.join(loaded, list(FILE_IDENTITY_COLUMNS), "left").select(
        "file_id",
        "file_name",
        "ds",
        "file_hash",
        F.col("rule").isNull().alias("accepted"),
        "rule",
        F.when(F.col("rule") == "required_columns", F.col("details")).alias(
            "missing_columns"
        ),
        "records",
        or_else("loaded", False).alias("loaded"),
    )


def daily_checks(ledger: DataFrame, records: DataFrame) -> DataFrame:
    """Count duplicate file hashes, populated key values and negative prices per landing date."""
    file_counts = (
        ledger.groupBy("ds", "file_hash")
        .agg(F.count("*").alias("copies"))
        .groupBy("ds")
        .agg(
            F.sum("copies").alias("files"),
            F.count_if(F.col("copies") > 1).alias("repeated_hashes"),
        )
    )
    record_counts = records.groupBy("ds").agg(
        F.count("*").alias("total"),
        F.count_if(F.col("venta_id") != "").alias("ids_present"),
        F.count_if(F.col("producto") != "").alias("products_present"),
        F.count_if(parse_money("precio") < 0).alias("negative_prices"),
    )
    return file_counts.join(record_counts, "ds", "left").fillna(0)


def column_history(ledger: DataFrame, bronze: DataFrame) -> DataFrame:
    """Return each payload column's first-seen date, file count and completeness in bronze."""
    first_seen = (
        loaded_files(ledger)
        .select("ds", F.explode("columns").alias("column_name"))
        .groupBy("column_name")
        .agg(F.min("ds").alias("first_ds"), F.count("*").alias("files"))
    )
    cells = bronze.select(F.explode("cells").alias("column_name", "value"))
    non_null_counts = cells.groupBy("column_name").agg(
        F.count("value").alias("filled_rows")
    )
    total_rows = bronze.agg(F.count("*")).scalar()
    return first_seen.join(non_null_counts, "column_name").withColumn(
        "null_rows", total_rows - F.col("filled_rows")
    )


def daily_reconciliation(
    files: DataFrame, in_dataset: Column, ledger: DataFrame, bronze: DataFrame
) -> DataFrame:
    """Count `files` by ingestion outcome, and rows written and retained, per landing date.

    A readable file counts as loaded unless a duplicate with higher precedence was processed in
    the same run or an earlier one.
    """
    precedence = ("ds", "file_name", "file_id")
    readable = ledger.filter(F.col("rule").isNull())
    cumulative_window = Window.partitionBy("file_hash").orderBy("_processed_at")
    latest_per_run = latest_per_key(
        readable, ["file_hash", "_processed_at"], *precedence
    ).withColumn(
        "won",
        F.struct(*precedence) == F.max(F.struct(*precedence)).over(cumulative_window),
    )
    counts = [
        files.groupBy("ds").agg(
            F.count("*").alias("files"), F.count_if(~in_dataset).alias("ignored")
        ),
        ledger.groupBy("ds").agg(
            F.count("rule").alias("quarantined"), F.count("records").alias("readable")
        ),
        latest_per_run.groupBy("ds").agg(
            F.count_if("won").alias("loaded"),
            sum_if(F.col("won"), "records").alias("rows_written"),
        ),
        bronze.groupBy("ds").agg(F.count("*").alias("rows_kept")),
    ]
    return combine_counts(counts, ["ds"]).select(
        "ds",
        "files",
        "ignored",
        "quarantined",
        (F.col("readable") - F.col("loaded")).alias("superseded"),
        "loaded",
        "rows_written",
        "rows_kept",
    )

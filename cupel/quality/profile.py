"""Schema-driven data profiling for any table."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from cupel.functions.aggregates import sum_if
from cupel.functions.columns import holds, or_else, quoted
from cupel.functions.dates import MIXED_DATE_FORMATS, parse_date
from cupel.functions.labels import first_match
from cupel.functions.numbers import finite
from cupel.functions.text import trim_to_null
from cupel.operators.percentiles import exact_percentiles, outlier_fences, value_counts
from cupel.operators.reshape import cast_columns_to_string, unpivot_columns
from cupel.scratch import checkpoint
from cupel.sources.literals import create_literal_df

# Minimum fraction of all rows that must parse as dates, or as numbers, to infer that role.
ROLE_INFERENCE_THRESHOLD = 0.8
# Minimum ratio of distinct values to rows for a column to be flagged as a likely identifier.
ID_UNIQUENESS_THRESHOLD = 0.95
# Categorical columns closest to this uniqueness ratio are the best business key candidates.
KEY_UNIQUENESS_TARGET = 0.15
# Trust score penalty weights for null cells, duplicate rows and duplicate keys.
NULL_WEIGHT = 0.6
ROW_WEIGHT = 0.25
KEY_WEIGHT = 0.15
PERCENTILES = {f"p{point:02}": point / 100 for point in (1, 5, 25, 50, 75, 95, 99)}


def _cast_to_trimmed_strings(df: DataFrame) -> DataFrame:
    return cast_columns_to_string(df).select(
        *[trim_to_null(quoted(name)).alias(name) for name in df.columns]
    )


def _parse_values(values_df: DataFrame) -> DataFrame:
    is_number = F.col("value").rlike(r"^-?\d++(?:\.\d++)?\z")
    return values_df.withColumns(
        {"is_number": is_number, "date": parse_date("value", MIXED_DATE_FORMATS)}
    )


def _join_column_metadata(df: DataFrame, stats_df: DataFrame) -> DataFrame:
    """Return each column's statistics with an `is_numeric` flag, keeping columns with no values."""
    metadata = [
        (field.name, isinstance(field.dataType, NumericType)) for field in df.schema
    ]
    metadata_df = create_literal_df(
        df.sparkSession, metadata, "column_name string, is_numeric boolean"
    )
    return metadata_df.join(stats_df, "column_name", "left")


def _infer_role(number_share: Column, date_share: Column) -> Column:
    return first_match(
        [
            (date_share >= ROLE_INFERENCE_THRESHOLD, "date_like"),
            (
                F.col("is_numeric") | (number_share >= ROLE_INFERENCE_THRESHOLD),
                "numeric",
            ),
        ],
        "categorical",
    )


def profile_columns(df: DataFrame) -> DataFrame:
    """Return each column's role, counts of null, distinct and unparseable values, and date range.

    All statistics are exact and computed in one pass. Each distinct value is parsed only once.
    """
    counts_df = (
        unpivot_columns(_cast_to_trimmed_strings(df))
        .groupBy("column_name", "value")
        .count()
    )
    stats_df = (
        _parse_values(counts_df)
        .groupBy("column_name")
        .agg(
            F.sum("count").alias("rows"),
            sum_if(F.col("value").isNull(), "count").alias("nulls"),
            F.count("value").alias("distinct_values"),
            F.max(F.when(F.col("value").isNotNull(), F.col("count"))).alias(
                "commonest"
            ),
            sum_if(F.col("is_number"), "count").alias("numbers"),
            sum_if(F.col("date").isNotNull(), "count").alias("dates"),
            F.min("date").alias("min_date"),
            F.max("date").alias("max_date"),
        )
    )
    role = _infer_role(F.try_divide("numbers", "rows"), F.try_divide("dates", "rows"))
    non_null_count = F.col("rows") - F.col("nulls")
    unique_ratio = F.try_divide("distinct_values", "rows")
    parsed_count = F.when(role == "numeric", F.col("numbers")).when(
        role == "date_like", F.col("dates")
    )
    return (
        _join_column_metadata(df, stats_df)
        .fillna(0)
        .select(
            "column_name",
            role.alias("role"),
            holds(
                (role != "date_like") & (unique_ratio >= ID_UNIQUENESS_THRESHOLD)
            ).alias("id_like"),
            "nulls",
            "distinct_values",
            F.try_divide("nulls", "rows").alias("null_rate"),
            unique_ratio.alias("unique_ratio"),
            F.when(
                role == "categorical", F.try_divide("commonest", non_null_count)
            ).alias("top1_share"),
            (non_null_count - parsed_count).alias("non_parseable"),
            F.when(role == "date_like", F.col("min_date")).alias("min_date"),
            F.when(role == "date_like", F.col("max_date")).alias("max_date"),
        )
    )


def infer_roles_from_sample(
    df: DataFrame, size: int = 2000, seed: int = 42, place: Sequence[str] = ()
) -> DataFrame:
    """Infer each column's role from a uniform sample of exactly `size` rows, or all if fewer.

    Rows are sampled by a seeded hash, so the sample does not depend on partitioning. Duplicate rows
    are sampled together unless the `place` columns, e.g. `ROW_POSITION_COLUMNS`, distinguish them.
    """
    sample_hash = F.xxhash64(F.lit(seed), *map(quoted, df.columns), *place)
    # Checkpoint right after the limit to keep a per-task top-k; later operators can force a sort.
    sample_df = checkpoint(
        df.withColumn("_draw", sample_hash).orderBy("_draw").limit(size)
    )
    shares_df = (
        _parse_values(
            unpivot_columns(_cast_to_trimmed_strings(sample_df.drop("_draw")))
        )
        .groupBy("column_name")
        .agg(
            F.count("*").alias("sample_rows"),
            (F.count_if("is_number") / F.count("*")).alias("number_share"),
            (F.count("date") / F.count("*")).alias("date_share"),
        )
    )
    return _join_column_metadata(df, shares_df).select(
        "column_name",
        or_else("sample_rows", 0).alias("sample_rows"),
        "number_share",
        "date_share",
        _infer_role(F.col("number_share"), F.col("date_share")).alias("role"),
    )


def infer_business_key(
    profile: Sequence[Row], column_order: Sequence[str]
) -> list[str]:
    """Pick the best categorical column and the first date column, or else the top two categoricals.

    Categorical columns are ranked by how close their uniqueness ratio is to
    `KEY_UNIQUENESS_TARGET`. Return an empty list if there is no such pair.
    """
    candidates = sorted(
        (abs((row.unique_ratio or 0) - KEY_UNIQUENESS_TARGET), row.column_name)
        for row in profile
        if row.role == "categorical"
    )
    categorical_cols = [name for _, name in candidates]
    date_cols = [row.column_name for row in profile if row.role == "date_like"]
    key = (
        [*categorical_cols[:1], min(date_cols, key=column_order.index)]
        if date_cols
        else categorical_cols[:2]
    )
    return key if len(key) == 2 else []


def trust_score(df: DataFrame) -> DataFrame:
    """Return one row scoring a table on null cells, duplicate rows and duplicate business keys."""
    business_key = infer_business_key(profile_columns(df).collect(), df.columns)
    columns = list(map(quoted, df.columns))
    nulls_per_row = sum(F.col(name).isNull().cast("int") for name in columns)
    key_stats_df = (
        _cast_to_trimmed_strings(df)
        .groupBy(*columns)
        .agg(F.count("*").alias("_copies"))
        .groupBy(F.struct(*map(quoted, business_key or df.columns)).alias("_key"))
        .agg(
            F.sum("_copies").alias("rows"),
            F.sum(F.col("_copies") * nulls_per_row).alias("blanks"),
            F.count("*").alias("distinct_rows"),
        )
    )
    totals_df = key_stats_df.agg(
        F.sum("rows").alias("total_rows"),
        F.sum("blanks").alias("null_cells"),
        F.sum(F.col("rows") - F.col("distinct_rows")).alias("duplicate_rows"),
        F.lit(",".join(business_key) or None).cast("string").alias("business_key"),
        sum_if(F.lit(bool(business_key)), F.col("rows") - 1).alias("duplicate_keys"),
    ).fillna(0)
    weighted_defects = (
        NULL_WEIGHT * F.col("null_cells") / len(columns)
        + ROW_WEIGHT * F.col("duplicate_rows")
        + KEY_WEIGHT * F.col("duplicate_keys")
    )
    penalty = or_else(F.try_divide(weighted_defects, "total_rows"), 0.0)
    return totals_df.withColumn(
        "trust_score", F.greatest(100 * (1 - penalty), F.lit(0.0))
    )


def numeric_summary(df: DataFrame) -> DataFrame:
    """Return summary statistics, exact percentiles and an outlier count per numeric column.

    Only finite values are included.
    """
    numeric_df = df.select(
        *[
            finite(F.col(quoted(field.name)).cast("double")).alias(field.name)
            for field in df.schema
            if isinstance(field.dataType, NumericType)
        ]
    )
    counts_df = value_counts(unpivot_columns(numeric_df), ["column_name"], "value")
    percentiles_df = exact_percentiles(counts_df, ["column_name"], PERCENTILES)

    # Subtract the median to avoid catastrophic cancellation in the sums of squares.
    offset = F.col("value") - F.col("p50")
    n = F.sum("copies")
    mean_offset = F.sum(offset * F.col("copies")) / n
    variance = F.try_divide(
        F.sum(offset * offset * F.col("copies")) - n * mean_offset * mean_offset, n - 1
    )
    stats_df = (
        counts_df.join(F.broadcast(percentiles_df), "column_name")
        .groupBy("column_name", *PERCENTILES)
        .agg(
            n.alias("n"),
            (F.col("p50") + mean_offset).alias("mean_value"),
            F.sqrt(variance).alias("std_value"),
            F.min("value").alias("min_value"),
            F.max("value").alias("max_value"),
            sum_if(~F.col("value").between(*outlier_fences()), "copies").alias(
                "outliers"
            ),
        )
    )
    return _join_column_metadata(numeric_df, stats_df).select(
        "column_name",
        or_else("n", 0).alias("n"),
        "mean_value",
        "std_value",
        "min_value",
        *PERCENTILES,
        "max_value",
        or_else("outliers", 0).alias("outliers"),
    )

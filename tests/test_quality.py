import hashlib
import json
import re
from bisect import bisect_left, bisect_right
from collections import defaultdict
from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from cupel.plans.monitoring import checks, queries
from cupel.quality import fingerprint, profile
from cupel.sources.raw import read_raw
from tests.helpers import assert_rows


def test_profile_columns_handles_arbitrary_schema(spark):
    df = spark.createDataFrame(
        [
            (n, f"0{n}/01/2024" if n else "x", " 1.5 " if n else "", ["a"], None)
            for n in range(5)
        ],
        "id int, `the.day` string, amount string, tags array<string>, value string",
    )
    assert_rows(
        profile.profile_columns(df).drop("null_rate", "unique_ratio", "min_date"),
        [
            ("id", "numeric", True, 0, 5, None, 0, None),
            ("the.day", "date_like", False, 0, 5, None, 1, date(2024, 4, 1)),
            ("amount", "numeric", False, 1, 1, None, 0, None),
            ("tags", "categorical", False, 0, 1, 1.0, None, None),
            ("value", "categorical", False, 5, 0, None, None, None),
        ],
    )


def test_trust_score_without_date_or_key_columns(spark):
    df = spark.createDataFrame(
        [("a", "x", 1), ("a ", "x", 1), ("a", "x", 2), ("b", None, 3)],
        "p string, q string, n int",
    )
    assert_rows(
        profile.trust_score(df),
        [(4, 1, 1, "q,p", 2, 100 * (1 - 0.05 - 0.0625 - 0.075))],
    )
    assert_rows(
        profile.trust_score(df.drop("q")), [(4, 0, 1, None, 0, 100 * (1 - 0.0625))]
    )


def test_numeric_summary_handles_large_near_constant_and_nan_values(spark):
    values = [1e9 + offset for offset in (0, 1, 2, 3, 100)]
    df = spark.createDataFrame(
        [(value, 7 if value < 1e9 + 50 else 9, float("nan")) for value in values],
        "large double, flat int, missing double",
    )
    assert_rows(
        profile.numeric_summary(df).select(
            "column_name", "n", "std_value", "p50", "outliers"
        ),
        [
            ("large", 5, 1941.7**0.5, 1e9 + 2, 1),
            ("flat", 5, 0.8**0.5, 7.0, 0),
            ("missing", 0, None, None, 0),
        ],
    )


def test_sampled_profile_is_deterministic_and_approximates_full_profile(
    spark, source_dir
):
    sampled_df = queries.profile_sampled_roles(spark, source_dir)
    assert_rows(sampled_df, queries.profile_sampled_roles(spark, source_dir))
    raw_df = read_raw(spark, source_dir, "ventas_raw").drop("ingested_at")
    full_profile = {
        row.column_name: row
        for row in profile.infer_roles_from_sample(
            raw_df, size=raw_df.count()
        ).collect()
    }
    prices = raw_df.select("precio").toPandas().precio.fillna("")
    assert (
        full_profile["precio"].number_share
        == prices.str.fullmatch(r" *-?\d+(\.\d+)? *").mean()
    )
    for row in sampled_df.collect():
        exact = full_profile[row.column_name]
        assert (row.sample_rows, row.role) == (2000, exact.role)
        assert row[2:4] == pytest.approx(exact[2:4], abs=0.05)


def test_approximate_aggregates_are_within_error_bounds(spark, source_dir):
    rows_by_network = defaultdict(list)
    for row in read_raw(spark, source_dir, "station_snapshots").collect():
        rows_by_network[row.network_id].append(row)
    estimates = queries.profile_approximate_networks(spark, source_dir).collect()
    assert len(estimates) == len(rows_by_network)
    for estimate in estimates:
        rows = rows_by_network[estimate.network_id]
        assert estimate.readings == len(rows)
        for actual, column in [
            (estimate.stations, "station_id"),
            (estimate.snapshots, "ingested_at"),
        ]:
            assert actual == pytest.approx(
                len({row[column] for row in rows}), rel=0.05, abs=2
            )
        raw_counts = [
            str(json.loads(row.station_payload)["free_bikes"]) for row in rows
        ]
        bike_counts = sorted(
            int(text) for text in raw_counts if re.fullmatch(r"-?\d+", text)
        )
        for actual, quantile in zip(estimate[4:], (0.05, 0.5, 0.95)):
            rank = quantile * len(bike_counts)
            tolerance = 0.01 * len(bike_counts) + 1
            assert (
                bisect_left(bike_counts, actual) + 1 - tolerance
                <= rank
                <= bisect_right(bike_counts, actual) + tolerance
            )


def test_reference_time_and_thresholds_are_configurable(spark, small_dir):
    raw_dfs = [
        read_raw(spark, small_dir, name) for name in ("ventas_raw", "clientes_raw")
    ]
    report_df = checks.score_sales_quality(
        *raw_dfs, datetime(2025, 6, 1), {"uniqueness": 50}
    )
    checks_df = report_df.where("check_name IN ('uniqueness', 'freshness')")
    assert_rows(
        checks_df.drop("score"),
        [("uniqueness", 50.0, "PASS"), ("freshness", 24.0, "WARN")],
    )


@pytest.mark.parametrize("lines_per_task", [fingerprint.LINES_PER_TASK, 1400])
def test_fingerprints_handle_skewed_group_with_duplicates(spark, lines_per_task):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    groups = {
        "hot": [(str(n), "é") for n in range(3000)] + [("copy", None)] * 9000,
        "odd": [("", " a|b\n"), ("😀", "x"), ("ﬁ", "x")],
        None: [(None, None)],
    }
    df = session.createDataFrame(
        [(name, *row) for name, rows in groups.items() for row in rows],
        "g string, a string, b string",
    )
    expected = []
    for name, rows in groups.items():
        text = "\n".join(["a,b", *sorted(f"{a}|{b}" for a, b in rows)])
        expected.append(
            (name, len(rows), hashlib.sha256(text.encode()).hexdigest()[:8].upper())
        )
    assert_rows(fingerprint.fingerprints(df, "g", ["a", "b"], lines_per_task), expected)


def test_checksums_ignore_row_order_but_not_duplicates(spark):
    df = spark.range(50).withColumn("g", F.lit(1))

    def compute_checksum(input_df):
        return fingerprint.compute_checksums(input_df, "g", ["id"]).first().checksum

    assert compute_checksum(df) == compute_checksum(
        df.repartition(3).orderBy(F.desc("id"))
    )
    assert compute_checksum(df) != compute_checksum(
        df.union(df.limit(1)).union(df.limit(1))
    )


def test_checksums_avoid_delimiter_and_null_collisions(spark):
    pairs = [
        ("a|b", "c"),
        ("a", "b|c"),
        (None, "x"),
        ("None", "x"),
        ("-", "x"),
        ("x", None),
    ]
    rows = [(group_id, *pair) for group_id, pair in enumerate(pairs)]
    df = spark.createDataFrame(rows, "g int, a string, b string")
    assert (
        fingerprint.compute_checksums(df, "g", ["a", "b"])
        .select("checksum")
        .distinct()
        .count()
        == 6
    )


def test_sample_is_independent_of_input_splits(spark, medium_dir, tmp_path):
    raw_df = read_raw(spark, medium_dir, "ventas_raw")
    raw_df.repartition(6).write.parquet(f"{tmp_path}/ventas_raw.parquet")
    single_split_spark = spark.newSession()
    single_split_spark.conf.set("spark.sql.files.minPartitionNum", "1")
    role_dfs = [
        queries.profile_sampled_roles(session, str(tmp_path))
        for session in (spark, single_split_spark)
    ]
    assert_rows(*role_dfs)

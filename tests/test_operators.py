"""Test the operators against brute-force reference implementations on data with a skewed key."""

import random
from fractions import Fraction
from itertools import groupby, pairwise

import numpy as np
import pytest
from pyspark.sql import functions as F

from cupel.operators import history, ordered, percentiles, ranking, reshape
from cupel.operators.asof import asof_join
from cupel.operators.dimensions import (
    aggregate_first_last_seen,
    build_surrogate_dimension,
)
from cupel.operators.spatial import points_in_polygons
from tests.helpers import assert_rows


@pytest.fixture(scope="module")
def spark(spark):
    """Return a session with AQE partition coalescing disabled so keys span range boundaries."""
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    return session


@pytest.fixture(scope="module")
def log():
    """Return `(key, time, value)` rows in time order per key, including null keys and values."""
    rng = random.Random(3)
    rows_per_key = {"hot": 300, "warm": 40, "single": 1, None: 25}
    return [
        (key, time, rng.choice([None, None, 1, 2, 3]))
        for key, row_count in rows_per_key.items()
        for time in sorted(rng.sample(range(1000), row_count))
    ]


@pytest.fixture(scope="module")
def frame(spark, log):
    shuffled = random.Random(4).sample(log, len(log))
    return spark.createDataFrame(shuffled, "key string, time int, value int")


def group_log_by_key(log):
    return [list(rows) for _, rows in groupby(log, lambda row: row[0])]


def test_range_partitioning_splits_hot_key(frame):
    partitioned_df = ordered.assign_ranges(frame, ["key", "time"])
    range_sizes = [
        row[1] for row in partitioned_df.groupBy(ordered.RANGE_COLUMN).count().collect()
    ]
    assert max(range_sizes) < frame.count() / 4


@pytest.mark.parametrize("by_range", [True, False])
def test_ordered_scans_cross_partition_boundaries(frame, log, by_range):
    df = ordered.assign_ranges(frame, ["key", "time"]) if by_range else frame
    scanned_df = ordered.scan_in_order(
        df,
        ["key"],
        ["time"],
        ordered.RANGE_COLUMN if by_range else F.floor(F.col("time") / 7),
        last=ordered.last_before("value"),
        greatest=ordered.max_before("value"),
        total=ordered.sum_before("value"),
        following=ordered.next_value("time"),
    )
    expected = []
    for group in group_log_by_key(log):
        for index, row in enumerate(group):
            prior_values = [value for _, _, value in group[:index] if value is not None]
            next_time = group[index + 1][1] if index + 1 < len(group) else None
            expected.append(
                (
                    *row,
                    prior_values[-1] if prior_values else None,
                    max(prior_values, default=None),
                    sum(prior_values),
                    next_time,
                )
            )
    assert_rows(scanned_df.drop(ordered.RANGE_COLUMN), expected)


def test_row_numbers_are_consecutive_and_ordered(frame, log):
    numbered_df = ranking.with_row_number(frame, [F.desc("time"), "key"], "n")
    sorted_rows = sorted(log, key=lambda row: (-row[1], row[0] or ""))
    assert_rows(numbered_df, [(*row, n) for n, row in enumerate(sorted_rows, start=1)])


def test_surrogate_keys_follow_code_point_order(spark):
    names_df = spark.createDataFrame(
        [("é",), ("z",), (None,), ("Z",), ("z",), ("😀",), ("ﬁ",)], ["name"]
    )
    expected = enumerate(["Z", "z", "é", "ﬁ", "😀"], start=1)
    assert_rows(build_surrogate_dimension(names_df, "name", "id"), expected)


def test_ranking_selects_latest_top_n_and_max_rows(frame, log):
    assert_rows(
        ranking.latest_per_key(frame, ["key"], "time"),
        [group[-1] for group in group_log_by_key(log)],
    )
    top_rows = [
        (*row, n)
        for group in group_log_by_key(log)
        for n, row in enumerate(group[:3], start=1)
    ]
    assert_rows(ranking.top_per_group(frame, ["key"], ["time"], 3), top_rows)
    assert_rows(
        ranking.rows_at_max(frame, "value"), [row for row in log if row[2] == 3]
    )


def test_percentiles_are_exact(spark):
    rng = random.Random(5)
    groups = {
        "spread": [rng.lognormvariate(0, 3) for _ in range(700)],
        "mostly zero": [0.0] * 500 + [rng.uniform(-5, 5) for _ in range(101)],
        "pair": [1.0, 2.0],
        None: [4.0],
    }
    rows = [
        (name, value) for name, values in groups.items() for value in [*values, None]
    ]
    counts_df = percentiles.value_counts(
        spark.createDataFrame(rows, "g string, x double"), ["g"], "x"
    )
    quantiles = {"least": 0.0, "p01": 0.01, "p50": 0.5, "p95": 0.95, "greatest": 1.0}
    expected = [
        (g, *np.quantile(x, list(quantiles.values())).tolist())
        for g, x in groups.items()
    ]
    assert_rows(percentiles.exact_percentiles(counts_df, ["g"], quantiles), expected)


def test_asof_join_matches_latest_state_at_or_before_event(spark, frame, log):
    rng = random.Random(6)
    keys = ["hot"] * 5 + ["warm", "single", "unknown", None]
    events = [(rng.choice(keys), rng.randrange(-5, 1005)) for _ in range(400)]
    events += [("hot", None), *[log[7][:2]] * 50]

    def get_state_as_of(key, event_time):
        is_joinable = key is not None and event_time is not None
        states = [
            row[1:]
            for row in log
            if is_joinable and row[0] == key and row[1] <= event_time
        ]
        return states[-1] if states else (None, None)

    joined_df = asof_join(
        spark.createDataFrame(events, "key string, at int"),
        frame,
        "at",
        "time",
        ["key"],
    )
    assert_rows(joined_df, [(*event, *get_state_as_of(*event)) for event in events])


def test_scd2_creates_new_version_only_on_change(frame, log):
    expected = []
    for group in group_log_by_key(log):
        change_rows = [next(run) for _, run in groupby(group, lambda row: row[2])]
        end_times = [row[1] for row in change_rows[1:]] + [None]
        for version, ((key, start, value), end) in enumerate(
            zip(change_rows, end_times), start=1
        ):
            expected.append((key, version, value, start, end, end is None))
    assert_rows(history.build_scd2_history(frame, ["key"], "time", ["value"]), expected)


def test_current_records_include_previous_value_and_change_time(frame, log):
    expected = []
    for group in group_log_by_key(log):
        changes = [(old[2], new[1]) for old, new in pairwise(group) if old[2] != new[2]]
        expected.append((*group[-1], *(changes[-1] if changes else (None, None))))
    assert_rows(
        history.get_current_records(frame, ["key"], "time", ["value"]), expected
    )


def test_first_last_seen_merges_partial_aggregates(frame, log):
    def aggregate(batch_df):
        return aggregate_first_last_seen(batch_df, ["key"], "first", "time")

    df = frame.withColumn("first", F.col("time"))
    merged_df = aggregate(
        aggregate(df.filter("time % 3 = 0")).unionByName(
            aggregate(df.filter("time % 3 > 0"))
        )
    )
    assert_rows(
        merged_df,
        [
            (group[0][0], group[-1][2], group[0][1], group[-1][1])
            for group in group_log_by_key(log)
        ],
    )


def test_explode_parallel_arrays_pads_or_truncates(spark):
    df = spark.createDataFrame(
        [(1, ["a", "b"], [1]), (2, ["c"], [2, 3]), (3, ["d"], None), (4, None, [4])],
        "id int, names array<string>, sizes array<int>",
    )
    arrays = {"name": F.col("names"), "size": F.col("sizes")}
    truncated = [(1, 0, "a", 1), (2, 0, "c", 2)]
    assert_rows(
        reshape.explode_parallel_arrays(df, ["id"], arrays, shortest=True), truncated
    )
    padded = [*truncated, (1, 1, "b", None), (3, 0, "d", None)]
    assert_rows(reshape.explode_parallel_arrays(df, ["id"], arrays), padded)


def test_cleans_columns_by_data_type(spark):
    df = spark.createDataFrame(
        [(" k ", " ", float("nan"), 1, ["é"])],
        "id string, `a.b` string, x double, n int, tags array<string>",
    )
    assert_rows(
        reshape.cast_columns_to_string(reshape.clean_by_type(df, ["id"])),
        [(" k ", None, None, "1", '["é"]')],
    )


def _reference_point_in_polygon(ring, x, y) -> bool:
    """Check containment by winding number in exact arithmetic; boundary points count as outside."""
    x, y, winding = Fraction(x), Fraction(y), 0
    for (x1, y1), (x2, y2) in pairwise([tuple(map(Fraction, point)) for point in ring]):
        cross_product = (x2 - x1) * (y - y1) - (x - x1) * (y2 - y1)
        if (
            cross_product == 0
            and min(x1, x2) <= x <= max(x1, x2)
            and min(y1, y2) <= y <= max(y1, y2)
        ):
            return False
        winding += (y1 <= y < y2 and cross_product > 0) - (
            y2 <= y < y1 and cross_product < 0
        )
    return winding != 0


def test_points_in_polygons_of_very_different_sizes(spark):
    vertices = {
        "notched": [(0, 0), (4, 0), (4, 4), (2, 1), (0, 4)],
        "overlapping, clockwise": [(-1, -1), (-1, 2), (2, 2), (2, -1)],
        "tiny": [(0.999, 0.499), (1.001, 0.499), (1, 0.501)],
        "vast": [(-5000, 3), (5000, 3), (0, 9000)],
        "flat": [(0, 1), (3, 1), (1, 1)],
    }
    rings = {
        name: [(float(x), float(y)) for x, y in [*ring, ring[0]]]
        for name, ring in vertices.items()
    }
    points = [(x / 2, y / 2) for x in range(-4, 11) for y in range(-4, 11)] + [
        (1e300, -1e300)
    ]
    result_df = points_in_polygons(
        spark.createDataFrame([*points, (None, 1.0)], "x double, y double"),
        spark.createDataFrame(
            rings.items(), "name string, ring array<struct<x double, y double>>"
        ),
        "x",
        "y",
    )
    expected = [
        (*p, name)
        for p in points
        for name, ring in rings.items()
        if _reference_point_in_polygon(ring, *p)
    ]
    assert {row[2] for row in expected} == set(rings) - {"flat"}
    assert_rows(result_df, expected)

import random
import re
from collections import defaultdict
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from cupel.llm import queries, sql
from cupel.llm.exact_dedup import (
    drop_exact_duplicates,
    find_heavy_hitters,
    mark_exact_duplicates,
    misra_gries,
    text_digest,
)
from tests.helpers import assert_matches_sql, assert_rows
from tests.llm.rows import (
    assert_columns_preserved,
    documents,
    get_physical_plan,
    with_conflicting_columns,
)


def group_duplicates(rows):
    groups = defaultdict(list)
    for doc_id, text in sorted(rows, key=lambda row: (row[0] is None, row[0])):
        groups[re.sub("[ \t-\r]+", " ", text or "")].append((doc_id, text))
    return groups


@pytest.fixture(scope="module")
def skewed_rows():
    rng = random.Random(1)
    texts = ["Not found", "Not \r\n found", *(f"text {i}" for i in range(400))]
    sampled_texts = rng.choices(texts, [100, 100, *[1] * 400], k=900)
    edge_cases = [
        None,
        "",
        " ",
        "\t\n",
        "a b",
        "a\x0bb",
        "a\xa0b",
        " a b",
        "A b",
        "long " * 300_000,
    ]
    rows = list(enumerate(sampled_texts + edge_cases + edge_cases[-1:], -20))
    return [
        *rows,
        rows[0],
        rows[1],
        (None, "Not found"),
        (None, "only unnamed"),
        (5, "same id"),
    ]


@pytest.mark.parametrize("heavy_share", [1e-4, 0.1, 1])
def test_deduplication_is_independent_of_heavy_hitter_threshold(
    spark, skewed_rows, heavy_share
):
    df = documents(spark, skewed_rows)
    groups = group_duplicates(skewed_rows)
    expected_marked_rows = [
        (
            doc_id,
            group[0][0],
            len(group),
            doc_id == group[0][0],
            sha256(text.encode()).digest(),
        )
        for text, group in groups.items()
        for doc_id, _ in group
    ]
    assert_rows(
        mark_exact_duplicates(df, heavy_share=heavy_share), expected_marked_rows
    )
    deduplicated_df = drop_exact_duplicates(df, heavy_share=heavy_share)
    assert_rows(deduplicated_df, [group[0] for group in groups.values()])


def test_misra_gries_finds_heavy_hitters_with_bounded_counters(spark):
    value = (
        F.when(F.col("id") % 3 == 0, -1)
        .when(F.col("id") > 75_000, -2)
        .otherwise(F.col("id"))
    )
    candidates = [
        row.item
        for row in misra_gries(spark.range(0, 100_000, 1, 70), value, 64).collect()
    ]
    assert {-1, -2} <= set(candidates) and len(candidates) <= 64


def test_find_heavy_hitters_returns_only_groups_above_threshold(spark, skewed_rows):
    df = documents(spark, skewed_rows)
    digests_df = df.select("doc_id", text_digest("text")).toDF("id", "digest")
    hot_key_rows = group_duplicates(skewed_rows)["Not found"]
    assert_rows(
        find_heavy_hitters(digests_df, 0.1),
        [(sha256(b"Not found").digest(), hot_key_rows[0][0], len(hot_key_rows))],
    )


def test_plan_deduplicates_heavy_hitters_before_shuffle_without_python_udfs(
    spark, skewed_rows
):
    plan = get_physical_plan(drop_exact_duplicates(documents(spark, skewed_rows[:50])))
    assert plan.count("Exchange hashpartitioning") == 1
    assert plan.index("Exchange hashpartitioning") < plan.index("BroadcastHashJoin")
    assert not re.search("Python|Arrow|Pandas", plan)


def test_handles_empty_input_and_conflicting_columns(spark):
    assert mark_exact_duplicates(documents(spark, [])).collect() == []
    assert drop_exact_duplicates(documents(spark, [])).collect() == []
    df = with_conflicting_columns(documents(spark, [(2, "a"), (1, "a")]))
    deduplicated_df = drop_exact_duplicates(df)
    assert_columns_preserved(deduplicated_df)
    assert deduplicated_df.columns == df.columns
    assert_rows(mark_exact_duplicates(df).select("doc_id", "keep_id"), [(1, 1), (2, 1)])


def test_query_matches_reference_sql(spark, source_dir):
    marked_df = queries.exact_duplicates(spark, source_dir)
    assert_matches_sql(marked_df, sql.EXACT_DUPLICATES, source_dir)

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from cupel.llm import queries, sql
from cupel.llm.mixing import assign_cyclic_weights, mix, plan_mix, with_copy_counts
from cupel.sources.literals import create_literal_df
from tests.helpers import assert_matches_sql, assert_rows
from tests.llm.rows import assert_columns_preserved, with_conflicting_columns

DOC_SIZES_SCHEMA = "doc_id long, source string, words long"
TEXTS_SCHEMA = "doc_id long, source string, text string"


def compute_targets(spark, sizes, weights, **options):
    docs_df = create_literal_df(
        spark, [(i, *item) for i, item in enumerate(sizes.items())], DOC_SIZES_SCHEMA
    )
    plan = plan_mix(docs_df, weights, size="words", **options)
    return dict(plan.sources.select("source", "target").collect())


def test_redistributes_excess_until_no_source_exceeds_cap(spark):
    # Capping "tiny" pushes "small" over its own cap; the other two split the remainder 2:1.
    sizes = {"tiny": 10, "small": 90, "large": 600, None: 300}
    weights = {"tiny": 5, "small": 2, "large": 2, None: 1}
    expected = {"tiny": 30, "small": 270, "large": 700 * 2 / 3, None: 700 / 3}
    assert compute_targets(spark, sizes, weights) == pytest.approx(expected)


def test_infeasible_budget_and_zero_target_sources(spark):
    sizes = {"a": 10, "unweighted": 100, "negative": 5, "empty": 0, "unsized": None}
    weights = {"a": 1, "negative": -1, "empty": 1, "unsized": 1, "absent": 9}
    targets = compute_targets(spark, sizes, weights, max_epochs=2.5)
    assert targets == {
        "a": 25,
        "unweighted": 0,
        "negative": 0,
        "empty": 0,
        "unsized": 0,
    }


def test_weights_cycle_by_code_point_with_null_last(spark):
    sources_df = create_literal_df(
        spark, [(s,) for s in ["b", None, "B", "é", "a", "b"]], "source string"
    )
    expected = [("B", 5.0), ("a", 2.0), ("b", 1.0), ("é", 5.0), (None, 2.0)]
    assert_rows(assign_cyclic_weights(sources_df, (5, 2, 1)), expected)


def test_mix_meets_targets_within_half_a_document_and_is_deterministic(spark):
    rng = random.Random(1)
    sources = rng.choices(["hot", "a", "b", None], [10, 4, 1, 3], k=1500)
    rows = [(i, source, rng.randrange(200)) for i, source in enumerate(sources)]
    docs_df = create_literal_df(spark, rows, DOC_SIZES_SCHEMA)
    weights = {"hot": 1, "a": 2, "b": 5, None: 1}
    plan = plan_mix(docs_df, weights, size="words")
    allocations = with_copy_counts(docs_df, plan).collect()

    sampled_words = Counter()
    for row in allocations:
        sampled_words[row.source, row.target] += row.copies * row.words
        assert 0 <= row.copies - row.target // row.source_size <= 1 and row.copies <= 3
    assert all(
        abs(words - target) <= 100 for (_, target), words in sampled_words.items()
    )
    expected = [row[:3] for row in allocations for _ in range(row.copies)]
    assert_rows(mix(docs_df, plan), expected)

    repartitioned_df = docs_df.repartition(7).sortWithinPartitions("words")
    assert_rows(
        mix(repartitioned_df, plan_mix(repartitioned_df, weights, size="words")),
        expected,
    )
    reseeded_df = mix(docs_df, plan_mix(docs_df, weights, size="words", seed=1))
    assert Counter(map(tuple, reseeded_df.collect())) != Counter(expected)


def test_edge_case_rows_and_conflicting_columns(spark):
    rows = [
        (1, "a", None),
        (2, "a", ""),
        (3, "a", "x\ty"),
        (3, "a", "x\ty"),
        (None, "a", "z"),
    ]
    docs_df = with_conflicting_columns(
        create_literal_df(spark, [*rows, (4, None, "w " * 500_000)], TEXTS_SCHEMA)
    )
    plan = plan_mix(docs_df, assign_cyclic_weights(docs_df, (1,)))
    assert_rows(
        plan.sources.select("source", "source_size"), [("a", 5), (None, 500_000)]
    )
    mixed_df = mix(docs_df, plan)
    assert mixed_df.columns == docs_df.columns
    assert_rows(mixed_df.select("doc_id"), [(4,), *[row[:1] for row in rows * 3]])
    assert_columns_preserved(with_copy_counts(docs_df, plan))


def test_empty_input(spark):
    empty_df = create_literal_df(spark, [], TEXTS_SCHEMA)
    assert (
        mix(
            empty_df, plan_mix(empty_df, assign_cyclic_weights(empty_df, (5, 2, 1)))
        ).collect()
        == []
    )


def test_query_targets_match_sql_and_are_met_within_tolerance(spark, source_dir):
    mixed_df = queries.source_mix(spark, source_dir)
    assert_matches_sql(
        mixed_df.select(*mixed_df.columns[:4]), sql.SOURCE_TARGETS, source_dir
    )
    stats_df = mixed_df.groupBy("source", "target").agg(
        F.sum("taken"), F.max("size"), F.max("copies")
    )
    for _, target, sampled_size, max_doc_size, max_copies in stats_df.collect():
        assert abs(sampled_size - target) <= max_doc_size / 2 and max_copies <= 3

import random
from itertools import product

import numpy as np
import pytest
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from cupel.llm import queries
from cupel.llm.components import connected_components
from cupel.llm.simhash import drop_near_duplicates, group_near_duplicates, pigeonhole
from cupel.llm.simhash.fingerprints import fingerprint
from cupel.llm.simhash.search import find_hamming_edges, plan_search
from cupel.sources.literals import create_literal_df
from tests.helpers import assert_rows
from tests.llm.rows import (
    assert_columns_preserved,
    documents,
    generate_text,
    read_source_rows,
    with_conflicting_columns,
)


def slow_fingerprint(text):
    words = (text or "").encode().lower().split()
    starts = range(max(len(words) - 3, 1) if words else 0)
    hashes = [
        xxh64_intdigest(b" ".join(words[start : start + 4]), 42) for start in starts
    ]
    hashes = np.array(hashes, np.uint64)
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def brute_force_pairs(values, max_distance):
    """Return all index pairs within Hamming distance `max_distance` by exhaustive comparison."""
    bits = np.array([value % 2**64 for value in values], np.uint64)
    return np.argwhere(np.bitwise_count(bits[:, None] ^ bits) <= max_distance).tolist()


def reference_connected_components(nodes, edges):
    parent = {node: node for node in nodes}

    def find_root(node):
        while parent[node] != node:
            node = parent[node]
        return node

    for edge in edges:
        low, high = sorted(map(find_root, edge))
        parent[high] = low
    return {node: find_root(node) for node in nodes}


@pytest.fixture(scope="module")
def crowded_prints():
    """Skewed fingerprints: chains of 1-6 bit flips, a dense cluster, and many sharing 32 bits."""
    rng = random.Random(1)

    def flip_random_bits(value, num_bits):
        return value ^ sum(1 << bit for bit in rng.sample(range(64), num_bits))

    values = [
        0,
        2**64 - 1,
        *(flip_random_bits(2**63, rng.randrange(8)) for _ in range(400)),
    ]
    values += [rng.getrandbits(32) for _ in range(400)]
    for _ in range(100):
        values.append(rng.getrandbits(64))
        for _ in range(5):
            values.append(flip_random_bits(values[-1], rng.randint(1, 6)))
    return np.unique(np.array(values, np.uint64).view(np.int64)).tolist()


def make_fingerprint_df(spark, values):
    return create_literal_df(spark, [(value,) for value in values], "fingerprint long")


@pytest.mark.parametrize(
    ("max_distance", "options"),
    [
        *[(distance, {}) for distance in (0, 4, 6)],
        (4, {"parts": 2, "tile_rows": 1000}),
        (4, {"parts": 3, "tile_rows": 200}),
    ],
)
def test_hamming_edges_give_same_components_as_brute_force(
    spark, crowded_prints, max_distance, options
):
    edges = find_hamming_edges(
        make_fingerprint_df(spark, crowded_prints), max_distance, **options
    ).collect()
    pairs = np.take(
        crowded_prints, brute_force_pairs(crowded_prints, max_distance)
    ).tolist()
    assert reference_connected_components(
        crowded_prints, edges
    ) == reference_connected_components(crowded_prints, pairs)


def test_dense_cluster_yields_spanning_forest_instead_of_all_pairs(spark):
    values = [mask for mask, _ in pigeonhole.iter_flip_masks(tuple(range(64)), 2)]
    assert (
        len(values)
        <= find_hamming_edges(make_fingerprint_df(spark, values), 4).count()
        < 10 * len(values)
    )


def test_search_plan_skips_skewed_part_for_hot_fingerprints(spark):
    rng = random.Random(2)
    # Sixteen evenly spaced bits are either all set or all clear in most fingerprints.
    correlated_bits = tuple(range(0, 64, 4))
    mask = pigeonhole.bits_to_mask(correlated_bits)
    noise = [rng.getrandbits(63) for _ in range(6000)]
    skewed = [
        value | mask if i % 2 else value & ~mask for i, value in enumerate(noise[:5000])
    ]
    plan = plan_search(make_fingerprint_df(spark, skewed + noise[5000:]), 4, parts=4)

    assert sorted(bit for part in plan.parts for bit in part) == list(range(64))
    assert tuple(sorted(plan.parts[0])) == correlated_bits
    thresholds = plan.thresholds(np.array(skewed))
    assert (thresholds[0] == -1).all() and (thresholds.sum(axis=0) == 4 - 4 + 1).all()
    assert (plan.thresholds(np.array(noise[5000:]))[0] >= 0).mean() > 0.9


def test_threshold_allocation_minimizes_cost_for_required_sum():
    costs = np.random.default_rng(3).random((3, 6, 50)).cumsum(axis=1)
    actual = pigeonhole.allocate_thresholds(costs) + 1
    allocations = [units for units in product(range(6), repeat=3) if sum(units) == 5]
    for row in range(50):
        assert tuple(actual[:, row]) == min(
            allocations, key=lambda u: costs[range(3), u, row].sum()
        )


@pytest.mark.parametrize("links_per_forest", [1, 10**6])
def test_connected_components_of_paths_stars_and_loops(
    spark, settings, links_per_forest
):
    settings({"spark.sql.execution.arrow.maxRecordsPerBatch": "40"})
    path = [(node, node + 1) for node in range(300)]
    star = [(2000, leaf) for leaf in range(1000, 1400)]
    edges = [*path, *star, (-1, -2), (-2, -1), (-1, -2)]
    edges_df = create_literal_df(
        spark, [*edges, (9000, 9000), (None, 1)], "a long, b long"
    )
    actual = dict(connected_components(edges_df, links_per_forest).collect())
    expected = reference_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    assert {node: expected[component] for node, component in actual.items()} == expected
    assert len(set(actual.values())) == 3


@pytest.mark.parametrize(
    "text",
    [
        "",
        " \n",
        "One",
        "É  b\tC",
        "a b c d",
        "a b c d e",
        "x\xa0y z",
        "a b " * 70_000 + "c d e",
    ],
    ids=len,
)
def test_fingerprint_is_bitwise_majority_of_shingle_hashes(text):
    assert fingerprint(text, 4) % 2**64 == slow_fingerprint(text)


def test_single_shingle_fingerprint_matches_spark_xxhash64(spark):
    (spark_hash,) = spark.range(1).select(F.xxhash64(F.lit("two words"))).first()
    assert fingerprint(" Two\nwords", 4) == spark_hash


def test_handles_nulls_duplicate_ids_and_conflicting_columns(spark):
    text, other_text = (generate_text(random.Random(seed), 4000) for seed in (4, 5))
    rows = [(7, text), (3, f"{text} more"), (3, f"{text} more"), (None, text.upper())]
    rows += [(7, other_text), (9, None), (8, " "), (None, "alone")]
    df = with_conflicting_columns(documents(spark, rows))
    expected_groups = [
        (7, 3),
        (3, 3),
        (3, 3),
        (None, 3),
        (7, 7),
        (9, 8),
        (8, 8),
        (None, None),
    ]
    assert_rows(group_near_duplicates(df).drop("fingerprint"), expected_groups)

    deduplicated_df = drop_near_duplicates(df)
    assert deduplicated_df.columns == df.columns
    assert_columns_preserved(deduplicated_df)
    assert_rows(
        deduplicated_df.select("doc_id", "text"), [rows[1], rows[4], rows[6], rows[7]]
    )


def test_empty_table(spark):
    assert group_near_duplicates(documents(spark, [])).collect() == []
    assert drop_near_duplicates(documents(spark, [])).collect() == []


def test_query_matches_brute_force(spark, source_dir):
    ids, texts = zip(*read_source_rows(source_dir, "documents", "doc_id", "text"))
    fingerprints = list(map(slow_fingerprint, texts))
    components = reference_connected_components(
        ids, [(ids[a], ids[b]) for a, b in brute_force_pairs(fingerprints, 4)]
    )
    expected = [
        (doc_id, f"{value:016x}", components[doc_id])
        for doc_id, value in zip(ids, fingerprints)
    ]
    assert_rows(queries.near_duplicates(spark, source_dir), expected)

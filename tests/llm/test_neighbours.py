import numpy as np
import pytest
from pyspark.sql import functions as F

from cupel.llm import queries
from cupel.llm.neighbours import build_index, exact_search, graph, recall, search
from cupel.sources.literals import create_literal_df
from tests.helpers import assert_rows
from tests.llm.rows import read_source_rows, with_conflicting_columns

VECTORS_SCHEMA = "vec_id long, embedding array<double>"


def brute_force_knn(vectors: dict, query_ids, k):
    ids = np.array(list(vectors))
    matrix = np.array(list(vectors.values()), float)
    for query_id in query_ids:
        scores = (matrix * np.array(vectors[query_id], float)).sum(axis=1)
        top_k = [i for i in np.lexsort((ids, -scores))[: k + 1] if ids[i] != query_id][
            :k
        ]
        for rank, idx in enumerate(top_k, 1):
            yield query_id, rank, int(ids[idx]), float(scores[idx])


def compute_recall(retrieved, ground_truth):
    ground_truth = {(row[0], row[2]) for row in ground_truth}
    return len({(row[0], row[2]) for row in retrieved} & ground_truth) / len(
        ground_truth
    )


def make_edge_case_vectors(distribution):
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(3000, 48))
    if distribution == "unequal lengths":
        vectors *= np.exp(rng.normal(size=(3000, 1)) / 2)
    if distribution == "a third alike":
        vectors[::3] = vectors[0] + vectors[::3] / 20
    if distribution == "a third equal":
        vectors[::3] = vectors[0]
    return dict(enumerate(vectors.tolist()))


@pytest.mark.parametrize("shape", ["unequal lengths", "a third alike", "a third equal"])
def test_recall_against_brute_force(spark, shape):
    vectors = make_edge_case_vectors(shape)
    vectors_df = create_literal_df(spark, vectors.items(), VECTORS_SCHEMA)
    index_df = build_index(vectors_df, shard_rows=1500)
    queries_df = vectors_df.filter("vec_id % 20 = 0")
    expected = list(brute_force_knn(vectors, range(0, 3000, 20), 10))

    assert sorted(
        row[0] for row in index_df.select(F.explode("ids")).collect()
    ) == list(vectors)
    exact_df = exact_search(index_df, queries_df, 10)
    approx_df = search(index_df, queries_df, 10, queries_per_block=60)
    assert_rows(exact_df, expected)
    assert (
        recall(approx_df, exact_df)
        == compute_recall(approx_df.collect(), expected)
        >= 0.95
    )


@pytest.mark.parametrize(
    ("noise", "least_scale"), [(1e-3, 1), (0, 0.1)], ids=["tight", "parallel"]
)
def test_search_finds_largest_norm_vectors_in_cluster(noise, least_scale):
    rng = np.random.default_rng(3)
    vectors = rng.normal(size=(2400, 32))
    vectors[::3] = (
        vectors[0] * rng.uniform(least_scale, 1, (800, 1)) + vectors[::3] * noise
    )
    query_vectors = vectors[:90:3]
    vectors = vectors[graph.insertion_order(vectors)]
    edges = graph.build_graph(vectors, graph.GraphSettings())
    approx_ids, _ = graph.beam_search(
        graph.scale_vectors(vectors), edges, graph.scale_vectors(query_vectors), 128
    )
    exact_ids = np.argsort(-query_vectors @ vectors.T, axis=1)[:, :20]
    assert np.mean(list(map(np.isin, exact_ids, approx_ids))) >= 0.95


def test_pruning_keeps_one_edge_per_direction_and_more_with_higher_alpha():
    angles = np.radians([0, 10, 12, 40, -30])
    points = np.column_stack([np.cos(angles), np.sin(angles)])

    def select_neighbours(alpha):
        settings = graph.GraphSettings(degree=4, alpha=alpha)
        neighbours = graph.robust_prune(
            points, np.array([0]), np.array([[3, 2, 1, 4, -1]]), settings
        )
        return neighbours[0].tolist()

    assert select_neighbours(1.0) == [1, 4, -1, -1]
    assert select_neighbours(1.5) == [1, 4, 3, -1]


def test_graph_has_bounded_degree_and_search_expands_few_nodes():
    vectors = np.random.default_rng(2).normal(size=(2000, 8))
    edges = graph.build_graph(vectors, graph.GraphSettings(degree=12))
    assert edges.shape == (2000, 18) and set(edges.ravel()) == set(range(-1, 2000))
    assert not (edges == np.arange(2000)[:, None]).any()
    _, expanded = graph.beam_search(
        graph.scale_vectors(vectors), edges, graph.scale_vectors(vectors[:50]), 16
    )
    assert (expanded >= 0).sum(axis=1).max() < 100


def test_edge_case_rows_ties_and_conflicting_columns(spark):
    rows = [
        (1, [1.0, 0.0]),
        (1, [1.0, 0.0]),
        (4, [2.0, 1.0]),
        (2, [2.0, -1.0]),
        (3, [2.0, 1.0]),
    ]
    rows += [
        (5, [-1e150, 0.0]),
        (6, [1.0, 1.0, 1.0]),
        (7, [0.0, 0.0, 1e-150]),
        (None, [9.0, 9.0]),
    ]
    invalid = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, float("nan")],
        [1.0, -float("inf")],
    ]
    vectors_df = with_conflicting_columns(
        create_literal_df(spark, [*rows, *enumerate(invalid, 10)], VECTORS_SCHEMA)
    )
    index_df = build_index(vectors_df, shard_rows=4)
    queries_df = vectors_df.filter("vec_id NOT BETWEEN 2 AND 6")

    expected = [(1, 1, 2, 2.0), (1, 2, 3, 2.0), (1, 3, 4, 2.0), (1, 4, 5, -1e150)]
    expected.append((7, 1, 6, 1e-150))
    assert_rows(search(index_df, queries_df, 20), expected)
    assert_rows(
        search(index_df, vectors_df.filter("vec_id = 3"), 1, exclude_own_id=False),
        [(3, 1, 3, 5.0)],
    )


def test_empty_inputs(spark):
    empty_df = create_literal_df(spark, [], VECTORS_SCHEMA)
    one_row_df = create_literal_df(spark, [(1, [1.0])], VECTORS_SCHEMA)
    assert search(build_index(empty_df), one_row_df, 5).collect() == []
    assert search(build_index(one_row_df), empty_df, 5).collect() == []
    assert search(build_index(one_row_df), one_row_df, 5).collect() == []


def test_query_returns_nearest_neighbours_with_exact_scores(spark, source_dir):
    rows = read_source_rows(source_dir, "embeddings", "vec_id", "embedding")
    vectors = {vec_id: vector for vec_id, vector in rows if vector}
    expected = list(brute_force_knn(vectors, [i for i in vectors if i % 20 == 0], 20))
    actual = queries.nearest_neighbours(spark, source_dir).collect()
    assert sorted(row[:2] for row in actual) == sorted(row[:2] for row in expected)
    assert compute_recall(actual, expected) >= 0.95
    for row in actual:
        assert row.score == pytest.approx(
            np.dot(vectors[row.query_id], vectors[row.vec_id]), 1e-12
        )

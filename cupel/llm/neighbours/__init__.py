"""Approximate nearest neighbour search by inner product over a sharded graph index.

`build_index` hash-partitions vectors by id into shards of bounded size, so clusters and duplicate
vectors cause no skew, and builds a robust-pruned graph per shard (see `graph`). `search` replicates
queries to every shard in bounded blocks, runs a beam search, rescores the candidates in double
precision, and merges the per-shard results. `exact_search` and `recall` evaluate search quality.

Rows are ignored if the id is null, or if the vector is null, empty, all zeros, or has a null or
non-finite component. A query is only compared with vectors of the same dimensionality.
"""

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from cupel.llm.neighbours.graph import (
    SEARCH_BATCH_SIZE,
    GraphSettings,
    beam_search,
    build_graph,
    insertion_order,
    scale_vectors,
)
from cupel.llm.workers import ship_package
from cupel.operators.ranking import top_per_group
from cupel.scratch import stage

SHARD_ROWS = 8192
QUERIES_PER_BLOCK = 16384
SEARCH_BEAM_WIDTH = 128

# One row per node. Rows with equal vectors share a node, which lists their ids in ascending order.
INDEX_SCHEMA = """
    shard int, dimensions int, node int, ids array<long>, vector array<double>,
    neighbours array<int>"""
_RESULT_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
)

# (shard vectors, shard edges, query vectors, candidate count) -> candidate nodes for each query.
SearchFunction = Callable[[np.ndarray, np.ndarray, np.ndarray, int], np.ndarray]


def _filter_valid_vectors(
    df: DataFrame, id_column: str, vector_column: str
) -> DataFrame:
    df = df.select(
        F.col(id_column).cast("long").alias("id"),
        F.col(vector_column).cast("array<double>").alias("vector"),
    )
    is_finite = F.forall("vector", lambda component: F.abs(component) < math.inf)
    is_non_zero = F.exists("vector", lambda component: component != 0)
    valid_df = df.filter(F.col("id").isNotNull() & is_finite & is_non_zero)
    return valid_df.withColumn("dimensions", F.size("vector"))


def _assign_groups(
    df: DataFrame, group_column: str, group_size: int
) -> tuple[DataFrame, int]:
    """Hash rows by id into groups of about `group_size`; return the result and the group count."""
    n_groups = max(1, math.ceil(df.count() / group_size))
    return (
        df.withColumn(
            group_column, F.pmod(F.xxhash64("id"), F.lit(n_groups)).cast("int")
        ),
        n_groups,
    )


def _to_matrix(lists: pa.ChunkedArray) -> np.ndarray:
    return lists.combine_chunks().flatten().to_numpy().reshape(len(lists), -1)


def _to_list_array(matrix: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(
        np.arange(len(matrix) + 1) * matrix.shape[1], matrix.ravel()
    )


def _deduplicate_vectors(table: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the distinct vectors, the sorted distinct ids, and each id's vector index.

    An id with multiple vectors maps to the lexicographically smallest one.
    """
    vectors, vector_indices = np.unique(
        _to_matrix(table["vector"]), axis=0, return_inverse=True
    )
    order = np.argsort(vector_indices, kind="stable")
    ids, first_indices = np.unique(table["id"].to_numpy()[order], return_index=True)
    return vectors, ids, vector_indices[order[first_indices]]


def build_index(
    vectors: DataFrame,
    *,
    settings: GraphSettings = GraphSettings(),
    shard_rows: int = SHARD_ROWS,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
) -> DataFrame:
    """Index all valid vectors, deduplicated by id, and return the index as a regular DataFrame.

    The index is kept only for the lifetime of the application unless written to storage. Larger
    shards make searches cheaper but need a wider beam for the same recall.
    """
    ship_package(vectors.sparkSession)

    def build_shard(key: tuple, table: pa.Table) -> pa.Table:
        distinct_vectors, ids, vector_indices = _deduplicate_vectors(table)
        order = insertion_order(distinct_vectors)
        node_indices = np.argsort(order)[vector_indices]
        offsets = np.concatenate([[0], np.bincount(node_indices).cumsum()])
        columns = {
            "shard": pa.repeat(key[0], len(order)),
            "dimensions": pa.repeat(key[1], len(order)),
            "node": np.arange(len(order), dtype=np.int32),
            "ids": pa.ListArray.from_arrays(
                offsets, ids[np.argsort(node_indices, kind="stable")]
            ),
            "vector": _to_list_array(distinct_vectors[order]),
            "neighbours": _to_list_array(
                build_graph(distinct_vectors[order], settings)
            ),
        }
        return pa.table(columns)

    sharded_df, n_shards = _assign_groups(
        _filter_valid_vectors(vectors, id_column, vector_column), "shard", shard_rows
    )
    by_shard = sharded_df.repartitionById(n_shards, "shard").groupBy(
        "shard", "dimensions"
    )
    return stage(by_shard.applyInArrow(build_shard, INDEX_SCHEMA))


def _search_shard(
    nodes: pa.Table,
    queries: pa.Table,
    search_fn: SearchFunction,
    k: int,
    exclude_own_id: bool,
) -> Iterator[pa.RecordBatch]:
    nodes = nodes.sort_by("node")
    vectors = _to_matrix(nodes["vector"])
    edges = _to_matrix(nodes["neighbours"])
    # Ties are broken by ascending id, so only a node's first ids can be in the top k.
    leading_ids = pc.list_slice(nodes["ids"].combine_chunks(), 0, k + 1)
    distinct_queries, query_ids, vector_indices = _deduplicate_vectors(queries)

    for start in range(0, len(query_ids), SEARCH_BATCH_SIZE):
        batch_query_ids = query_ids[start : start + SEARCH_BATCH_SIZE]
        query_vectors = distinct_queries[
            vector_indices[start : start + SEARCH_BATCH_SIZE]
        ]
        candidates = search_fn(vectors, edges, query_vectors, k + 1)
        node_scores = np.stack(
            [(vectors[column] * query_vectors).sum(axis=1) for column in candidates.T],
            axis=1,
        )

        id_lists = leading_ids.take(candidates.ravel())
        parent_indices = id_lists.value_parent_indices().to_numpy()
        ids = id_lists.flatten().to_numpy()
        query_indices = parent_indices // candidates.shape[1]
        scores = node_scores.take(parent_indices)
        order = np.lexsort((ids, -scores, query_indices))
        if exclude_own_id:
            order = order[ids[order] != batch_query_ids[query_indices[order]]]
        order = order[
            np.arange(len(order))
            - np.searchsorted(query_indices[order], query_indices[order])
            < k
        ]
        yield pa.record_batch(
            [batch_query_ids[query_indices[order]], ids[order], scores[order]],
            _RESULT_SCHEMA,
        )


def _search(
    index: DataFrame,
    queries: DataFrame,
    search_fn: SearchFunction,
    k: int,
    exclude_own_id: bool,
    block_size: int,
) -> DataFrame:
    """Search each (query block, shard) pair in its own task and keep the top `k` per query."""
    if k < 1:
        raise ValueError("at least one neighbour must be asked for")
    ship_package(index.sparkSession)
    n_shards = (index.agg(F.max("shard")).first()[0] or 0) + 1
    queries, n_blocks = _assign_groups(queries, "block", block_size)

    def group_by_task(
        df: DataFrame, replica_column: str, n_replicas: int
    ) -> GroupedData:
        replicated_df = df.withColumn(
            replica_column, F.explode(F.sequence(F.lit(0), F.lit(n_replicas - 1)))
        )
        tasks_df = replicated_df.withColumn(
            "task", F.col("block") * n_shards + F.col("shard")
        )
        return tasks_df.repartitionById(n_blocks * n_shards, "task").groupBy(
            "task", "dimensions"
        )

    def search_block(nodes: pa.Table, query_block: pa.Table) -> pa.Table:
        if not (nodes.num_rows and query_block.num_rows):
            return _RESULT_SCHEMA.empty_table()
        return pa.Table.from_batches(
            _search_shard(nodes, query_block, search_fn, k, exclude_own_id)
        )

    cogrouped = group_by_task(index, "block", n_blocks).cogroup(
        group_by_task(queries, "shard", n_shards)
    )
    candidates_df = cogrouped.applyInArrow(
        search_block, "query_id long, vec_id long, score double"
    )
    top_k_df = top_per_group(
        candidates_df, ["query_id"], [F.desc("score"), "vec_id"], k, "rank"
    )
    return top_k_df.select("query_id", "rank", "vec_id", "score")


def search(
    index: DataFrame,
    queries: DataFrame,
    k: int,
    *,
    beam: int = SEARCH_BEAM_WIDTH,
    exclude_own_id: bool = True,
    queries_per_block: int = QUERIES_PER_BLOCK,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
) -> DataFrame:
    """Return the `k` approximate nearest neighbours of each query, or all if there are fewer.

    Output columns are `query_id`, `rank` (1-based), `vec_id` and `score` (the exact inner product).
    Ties are broken by ascending id, and queries are deduplicated by id. A wider `beam` improves
    recall but is slower; the search is exact in shards no larger than the beam. An empty index or
    query set returns no rows, and other columns are ignored.
    """

    def find_candidates(
        vectors: np.ndarray, edges: np.ndarray, query_vectors: np.ndarray, count: int
    ) -> np.ndarray:
        return beam_search(
            scale_vectors(vectors),
            edges,
            scale_vectors(query_vectors, axis=1),
            max(beam, count),
        )[0]

    queries = _filter_valid_vectors(queries, id_column, vector_column)
    return _search(
        index, queries, find_candidates, k, exclude_own_id, queries_per_block
    )


def exact_search(
    index: DataFrame,
    queries: DataFrame,
    k: int,
    *,
    exclude_own_id: bool = True,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
) -> DataFrame:
    """Return the exact top `k` by brute force, with the same blocking and schema as `search`."""

    def find_candidates(
        vectors: np.ndarray, _: np.ndarray, query_vectors: np.ndarray, count: int
    ) -> np.ndarray:
        return np.argsort(-query_vectors @ vectors.T, axis=1)[
            :, : max(SEARCH_BEAM_WIDTH, count)
        ]

    queries = _filter_valid_vectors(queries, id_column, vector_column)
    return _search(
        index, queries, find_candidates, k, exclude_own_id, QUERIES_PER_BLOCK
    )


def recall(approximate_df: DataFrame, exact_df: DataFrame) -> float:
    """Return the fraction of exact neighbours that were retrieved, or 1 if `exact_df` is empty."""
    hits_df = approximate_df.select("query_id", "vec_id", F.lit(1).alias("hit"))
    joined_df = exact_df.join(hits_df, ["query_id", "vec_id"], "left")
    n_matched, n_expected = joined_df.agg(F.count("hit"), F.count("*")).first()
    return n_matched / n_expected if n_expected else 1.0

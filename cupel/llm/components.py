"""Distributed connected components for graphs of any size and topology.

Uses iterative graph contraction (Bögeholz, Brand and Todor, 2020): each node is relabelled with
the lowest-ranked node in its neighbourhood, and self-loops are dropped. Before each iteration,
each task contracts its local edges to star graphs, which shortens paths without an extra shuffle.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cupel.llm.workers import rebatch, ship_package
from cupel.scratch import stage

EDGE_SCHEMA = "a long, b long"
EDGES_PER_FOREST = 1_000_000


class UnionFind:
    """Union-find over one task's sorted, distinct `nodes`, addressed by array index."""

    def __init__(self, nodes: np.ndarray):
        self.nodes = nodes
        self.roots = np.arange(len(nodes))

    def join(self, left: np.ndarray, right: np.ndarray) -> None:
        roots = self.roots
        while (disjoint := roots[left] != roots[right]).any():
            left = roots[left[disjoint]]
            right = roots[right[disjoint]]
            np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
            while not np.array_equal(grandparents := roots[roots], roots):
                roots[:] = grandparents

    def stars(self) -> pa.RecordBatch:
        """Return one edge from each non-root node to its root, the smallest node in its set."""
        non_root = self.roots != np.arange(len(self.nodes))
        return pa.record_batch(
            {"a": self.nodes[non_root], "b": self.nodes[self.roots[non_root]]}
        )


def _contract_to_stars(edges_df: DataFrame, edges_per_forest: int) -> DataFrame:
    """Materialise a graph with the same components, shorter paths and no self-loops."""

    def contract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in rebatch(batches, edges_per_forest):
            endpoints = np.concatenate([batch["a"].to_numpy(), batch["b"].to_numpy()])
            nodes, indices = np.unique(endpoints, return_inverse=True)
            union_find = UnionFind(nodes)
            union_find.join(*np.split(indices, 2))
            yield union_find.stars()

    return stage(
        edges_df.filter(F.col("a") != F.col("b"))
        .distinct()
        .mapInArrow(contract_partition, EDGE_SCHEMA)
    )


def _select_leaders(edges_df: DataFrame, iteration: int) -> DataFrame:
    """Assign each `node` a `leader`: the lowest-ranked among itself and its neighbours.

    Even iterations rank by node id, which collapses a star of any size in one step. Odd iterations
    rank by a reseeded hash, which shrinks any graph by a constant fraction in expectation.
    """
    neighbours_df = edges_df.selectExpr(
        "stack(4, a, a, a, b, b, a, b, b) AS (node, neighbour)"
    )
    rank = (
        F.xxhash64(F.lit(iteration), "neighbour")
        if iteration % 2
        else F.col("neighbour")
    )
    return stage(
        neighbours_df.groupBy("node").agg(F.min_by("neighbour", rank).alias("leader"))
    )


def _relabel_nodes(df: DataFrame, column: str, leaders_df: DataFrame) -> DataFrame:
    """Replace the nodes in `column` with their leaders. Relies on AQE to handle join key skew."""
    joined_df = df.join(leaders_df.toDF(column, "new_name"), column, "left")
    return joined_df.withColumn(column, F.coalesce("new_name", column)).select(
        *df.columns
    )


def connected_components(
    edges_df: DataFrame, edges_per_forest: int = EDGES_PER_FOREST
) -> DataFrame:
    """Map each `node` in the edge list (`a`, `b`) to a `component`, identified by a member node.

    The chosen member may differ between runs. Self-loops and edges with a null endpoint are
    ignored. Every step is checkpointed to shared storage, so losing an executor recomputes at
    most one step.
    """
    ship_package(edges_df.sparkSession)
    edges_df = _contract_to_stars(edges_df.select("a", "b"), edges_per_forest)
    leader_history = []
    while not edges_df.isEmpty():
        leader_history.append(
            leaders_df := _select_leaders(edges_df, len(leader_history))
        )
        edges_df = _contract_to_stars(
            _relabel_nodes(_relabel_nodes(edges_df, "a", leaders_df), "b", leaders_df),
            edges_per_forest,
        )

    components_df = leader_history.pop() if leader_history else edges_df
    for leaders_df in reversed(leader_history):
        components_df = _relabel_nodes(leaders_df, "leader", components_df)
    return components_df.toDF("node", "component")

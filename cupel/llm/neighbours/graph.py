"""Batched build and search of one shard's robust-pruned graph (Vamana; Subramanya et al., 2019).

Edges are stored as a matrix with one adjacency list per row, padded with -1. Points are inserted in
batches of increasing size: a greedy search of the current graph finds candidate neighbours, robust
pruning selects a diverse subset, and reverse edges are added, re-pruning any node that overflows.

The inner product is not a distance metric, so edges connect vectors of similar direction and norm,
while searches rank by the inner product itself. Searches start from the largest-norm vectors, which
most often score highest.
"""

from dataclasses import dataclass

import numpy as np

NO_NODE = -1
# Number of queries searched together in a batch; each expands several nodes per step.
SEARCH_BATCH_SIZE = 256
EXPANDED_PER_STEP = 4
# Number of vectors gathered and multiplied at a time, sized to fit in the CPU cache.
INNER_PRODUCT_BATCH_SIZE = 512


@dataclass(frozen=True)
class GraphSettings:
    # Maximum out-degree after pruning. Reverse edges may add 50% more before a node is re-pruned.
    degree: int = 32
    # Beam width used to find candidate neighbours for a new point.
    build_beam: int = 64
    # An edge is redundant if a selected neighbour is closer to its target by this factor.
    alpha: float = 1.2


def scale_vectors(vectors: np.ndarray, axis: int | None = None) -> np.ndarray:
    """Return the vectors as float32, scaled so that products neither overflow nor underflow."""
    return (vectors / np.abs(vectors).max(axis=axis, keepdims=True)).astype(np.float32)


def _top_k_indices(scores: np.ndarray, k: int) -> np.ndarray:
    """Return the column indices of each row's `k` highest scores, in arbitrary order."""
    k = min(k, scores.shape[1])
    return np.argpartition(-scores, k - 1, axis=1)[:, :k]


def _group_positions_by_row(rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct `rows` and a matrix of the positions where each occurs, padded with -1."""
    order = np.argsort(rows, kind="stable")
    distinct_rows, group_starts, group_indices = np.unique(
        rows[order], return_index=True, return_inverse=True
    )
    column_indices = np.arange(len(order)) - group_starts[group_indices]
    positions = np.full((len(distinct_rows), column_indices.max() + 1), NO_NODE)
    positions[group_indices, column_indices] = order
    return distinct_rows, positions


def _visit_neighbours(
    edges: np.ndarray, expanded: np.ndarray, visited: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Mark the neighbours of `expanded` nodes as visited; return the new (query, node) pairs."""
    newly_visited = []
    visited_flat = visited.reshape(-1)
    for nodes in expanded.T:
        query_indices = np.flatnonzero(nodes != NO_NODE)
        neighbours = edges[nodes[query_indices]]
        flat_indices = query_indices[:, None] * visited.shape[1] + neighbours
        newly_visited.append(
            flat_indices[(neighbours != NO_NODE) & ~visited_flat.take(flat_indices)]
        )
        visited_flat[newly_visited[-1]] = True
    return np.divmod(np.concatenate(newly_visited), visited.shape[1])


def _inner_products(
    points: np.ndarray,
    nodes: np.ndarray,
    queries: np.ndarray,
    query_indices: np.ndarray,
) -> np.ndarray:
    """Compute the inner product of each (node, query) pair in `nodes` and `query_indices`."""
    products = np.empty(len(nodes), np.float32)
    for start in range(0, len(nodes), INNER_PRODUCT_BATCH_SIZE):
        batch = slice(start, start + INNER_PRODUCT_BATCH_SIZE)
        products[batch] = np.vecdot(
            points.take(nodes[batch], 0), queries.take(query_indices[batch], 0)
        )
    return products


def beam_search(
    points: np.ndarray, edges: np.ndarray, queries: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the top `width` nodes found by inner product, and all expanded nodes, for each query.

    The beam is initialized with the first `width` nodes, because a search from a single entry point
    could get stuck in a dense cluster. A search ends once every node in its beam has been expanded.
    """
    rows = np.arange(len(queries))[:, None]
    width = min(width, len(points))
    beam = np.tile(np.arange(width), (len(queries), 1))
    scores = queries @ points[:width].T
    unexpanded = np.ones(beam.shape, bool)
    visited = np.zeros((len(queries), len(points)), bool)
    visited[:, :width] = True

    expanded = []
    while unexpanded.any():
        to_expand = _top_k_indices(
            np.where(unexpanded, scores, -np.inf), EXPANDED_PER_STEP
        )
        expanded.append(
            np.where(unexpanded[rows, to_expand], beam[rows, to_expand], NO_NODE)
        )
        unexpanded[rows, to_expand] = False

        query_indices, candidates = _visit_neighbours(edges, expanded[-1], visited)
        candidate_scores = _inner_products(points, candidates, queries, query_indices)
        accepted = np.flatnonzero(candidate_scores > scores.min(axis=1)[query_indices])
        if len(accepted):
            updated_rows, positions = _group_positions_by_row(query_indices[accepted])
            candidate_scores = np.where(
                positions == NO_NODE, -np.inf, candidate_scores[accepted][positions]
            )
            top_indices = _top_k_indices(
                np.hstack([scores[updated_rows], candidate_scores]), width
            )
            updates = (
                candidates[accepted][positions],
                candidate_scores,
                positions != NO_NODE,
            )
            for state, update in zip((beam, scores, unexpanded), updates):
                state[updated_rows] = np.take_along_axis(
                    np.hstack([state[updated_rows], update]), top_indices, 1
                )
    return beam, np.hstack(expanded)


def robust_prune(
    points: np.ndarray,
    nodes: np.ndarray,
    candidates: np.ndarray,
    settings: GraphSettings,
) -> np.ndarray:
    """Select each node's neighbours from its row of `candidates`, nearest first.

    A candidate is skipped if it is closer to a selected neighbour than to the node. A second pass
    relaxes this condition by `alpha` and fills the remaining slots, so edges within a dense cluster
    cannot displace the few long-range edges that lead out of it.
    """
    rows = np.arange(len(nodes))
    deltas = points.take(candidates, axis=0)
    deltas -= points[nodes, None]
    sq_dists = np.vecdot(deltas, deltas)
    order = rows[:, None], np.argsort(sq_dists, axis=1)
    candidates = candidates[order]
    deltas = deltas[order]
    sq_dists = sq_dists[order]
    cross_terms = deltas @ (-2 * deltas).mT

    # Each candidate's squared distance to the nearest selected neighbour; negative once excluded.
    min_sq_dists = np.where(candidates == NO_NODE, -1, np.inf).astype(points.dtype)
    selected = np.full((len(nodes), settings.degree), NO_NODE, np.int32)
    degrees = np.zeros(len(nodes), np.intp)
    for relaxation in (1.0, settings.alpha**2):
        prune_thresholds = sq_dists / relaxation
        active_rows = rows
        while len(active_rows):
            eligible = min_sq_dists[active_rows] > prune_thresholds[active_rows]
            can_add_edge = eligible.any(axis=1) & (
                degrees[active_rows] < settings.degree
            )
            active_rows = active_rows[can_add_edge]
            nearest = eligible.argmax(axis=1)[can_add_edge]
            pair_sq_dists = cross_terms[active_rows, nearest] + sq_dists[active_rows]
            pair_sq_dists += sq_dists[active_rows, nearest, None]
            min_sq_dists[active_rows] = np.minimum(
                min_sq_dists[active_rows], pair_sq_dists
            )
            min_sq_dists[active_rows, nearest] = -1
            selected[active_rows, degrees[active_rows]] = candidates[
                active_rows, nearest
            ]
            degrees[active_rows] += 1
    return selected


def _deduplicate_nodes(nodes: np.ndarray) -> np.ndarray:
    """Deduplicate the nodes in each row and move the padding to the end."""
    nodes = np.sort(nodes, axis=1)
    nodes[:, 1:][nodes[:, 1:] == nodes[:, :-1]] = NO_NODE
    return -np.sort(-nodes, axis=1)


def _trim_padding(nodes: np.ndarray) -> np.ndarray:
    """Drop columns that contain only padding."""
    return nodes[:, (nodes != NO_NODE).any(axis=0)]


def _add_reverse_edges(
    points: np.ndarray,
    edges: np.ndarray,
    new_nodes: np.ndarray,
    settings: GraphSettings,
) -> None:
    """Add edges back to `new_nodes` from their neighbours, pruning adjacency lists that overflow."""
    positions, slots = np.nonzero(edges[new_nodes] != NO_NODE)
    targets, edge_indices = _group_positions_by_row(edges[new_nodes[positions], slots])
    incoming = np.where(
        edge_indices == NO_NODE, NO_NODE, new_nodes[positions][edge_indices]
    )

    merged = _deduplicate_nodes(np.hstack([edges[targets], incoming]))
    edges[targets] = merged[:, : edges.shape[1]]
    degrees = (merged != NO_NODE).sum(axis=1)
    overflowing = np.argsort(degrees, kind="stable")[
        np.count_nonzero(degrees <= edges.shape[1]) :
    ]
    for start in range(0, len(overflowing), SEARCH_BATCH_SIZE):
        batch = overflowing[start : start + SEARCH_BATCH_SIZE]
        edges[targets[batch]] = NO_NODE
        pruned = robust_prune(
            points, targets[batch], _trim_padding(merged[batch]), settings
        )
        edges[targets[batch], : settings.degree] = pruned


def _reconnect_orphan_nodes(edges: np.ndarray) -> None:
    """Add an edge to each node left with in-degree 0 by pruning, from a neighbour with a free slot."""
    for orphan in np.setdiff1d(np.arange(1, len(edges)), edges):
        neighbours = edges[orphan][edges[orphan] != NO_NODE]
        for neighbour, slot in np.argwhere(edges[neighbours] == NO_NODE)[:1]:
            edges[neighbours[neighbour], slot] = orphan


def insertion_order(vectors: np.ndarray) -> np.ndarray:
    """Return vector indices sorted by descending norm, with ties broken by a seeded shuffle."""
    shuffled = np.random.default_rng(0).permutation(len(vectors))
    return shuffled[
        np.argsort(
            -np.linalg.norm(scale_vectors(vectors), axis=1)[shuffled], kind="stable"
        )
    ]


def _to_log_polar(vectors: np.ndarray) -> np.ndarray:
    """Return each vector's unit direction followed by its median-centred log norm."""
    directions = scale_vectors(vectors, axis=1)
    norms = np.linalg.norm(directions, axis=1, keepdims=True)
    log_norms = np.log(np.abs(vectors).max(axis=1, keepdims=True)) + np.log(norms)
    return np.hstack(
        [directions / norms, log_norms - np.median(log_norms)], dtype=np.float32
    )


def build_graph(vectors: np.ndarray, settings: GraphSettings) -> np.ndarray:
    """Build the edge matrix for distinct, non-zero vectors already sorted by `insertion_order`."""
    points = _to_log_polar(vectors)
    # Add a coordinate to both points and queries so the nearest point has the largest inner product.
    targets = np.hstack([points, (points**2).sum(axis=1, keepdims=True) / -2])
    queries = np.hstack([points, np.ones((len(points), 1), np.float32)])
    edges = np.full((len(points), settings.degree * 3 // 2), NO_NODE, np.int32)
    n_inserted = 1
    while n_inserted < len(points):
        batch_size = min(
            max(1, n_inserted // 4), SEARCH_BATCH_SIZE, len(points) - n_inserted
        )
        new_nodes = np.arange(n_inserted, n_inserted + batch_size)
        _, expanded = beam_search(
            targets[:n_inserted], edges, queries[new_nodes], settings.build_beam
        )
        # The search cannot reach points in this batch, and equal-norm clusters are inserted together.
        batch_neighbours = new_nodes[
            _top_k_indices(
                queries[new_nodes] @ targets[new_nodes].T, settings.degree // 2 + 1
            )
        ]
        batch_neighbours[batch_neighbours == new_nodes[:, None]] = NO_NODE
        candidates = _trim_padding(
            _deduplicate_nodes(np.hstack([expanded, batch_neighbours]))
        )
        edges[new_nodes, : settings.degree] = robust_prune(
            points, new_nodes, candidates, settings
        )
        _add_reverse_edges(points, edges, new_nodes, settings)
        n_inserted += batch_size
    _reconnect_orphan_nodes(edges)
    return edges

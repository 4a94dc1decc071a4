"""Distributed Hamming distance search over fingerprints: route, probe and verify.

Each part's index is partitioned into cells by a subset of the part's bits. A fingerprint is stored
in one cell per part and sent as a probe to every cell within its threshold; the remaining
signature bits are enumerated inside the cell. Oversized cells are split into tiles of bounded
size. Each tile verifies only candidates that it has not yet connected and emits a spanning forest,
which avoids comparing or writing every pair in a dense group.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cupel.functions.columns import or_else
from cupel.llm.components import EDGE_SCHEMA, UnionFind
from cupel.llm.simhash import pigeonhole
from cupel.llm.simhash.pigeonhole import (
    BITS,
    Bits,
    SearchPlan,
    iter_flip_masks,
    bits_to_mask,
)
from cupel.llm.workers import chunk_ranges_by_size, ship_package
from cupel.scratch import stage

# Approximate limit per tile, applied separately to stored fingerprints and to probes.
TILE_ROWS = 1 << 17
# A typical cell is smaller than a tile by this factor, leaving room for probes from its neighbours.
CELLS_PER_TILE = 8
CANDIDATE_BATCH_SIZE = 1 << 20

# Sentinel radius that marks a message as a stored fingerprint rather than a probe.
STORED_MARKER = -1
_MESSAGE_SCHEMA = "part int, cell long, fingerprint long, radius int"
_CELL_KEYS = ["part", "cell"]


def _count_bit_cooccurrences(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    cooccurrences = np.zeros((BITS, BITS))
    for batch in batches:
        bits = (batch["fingerprint"].to_numpy()[:, None] >> np.arange(BITS) & 1).astype(
            float
        )
        cooccurrences += bits.T @ bits
    yield pa.record_batch({"bit": np.arange(BITS), "counts": cooccurrences.tolist()})


def plan_search(
    fingerprints: DataFrame, max_distance: int, parts: int | None = None
) -> SearchPlan:
    """Build a search plan from statistics over all staged fingerprints.

    The driver collects only about 12,000 numbers, however large the input is.
    """
    num_fingerprints = fingerprints.count()
    cooccurrences = np.zeros((BITS, BITS))
    partial_counts = fingerprints.mapInArrow(
        _count_bit_cooccurrences, "bit long, counts array<double>"
    )
    total_counts = (
        partial_counts.select("bit", F.posexplode("counts"))
        .groupBy("bit", "pos")
        .sum("col")
    )
    for bit, other_bit, pair_count in total_counts.collect():
        cooccurrences[bit, other_bit] = pair_count
    parts = parts or pigeonhole.best_part_count(num_fingerprints, max_distance)
    groups = pigeonhole.group_bits(cooccurrences, num_fingerprints, parts)

    fields = [field for part in groups for field in pigeonhole.split_into_fields(part)]
    masked = F.array(
        *(F.col("fingerprint").bitwiseAND(bits_to_mask(field)) for field in fields)
    )
    value_counts = (
        fingerprints.select(F.posexplode(masked))
        .groupBy("pos", "col")
        .count()
        .toArrow()
    )
    field_ids, values, counts = (column.to_numpy() for column in value_counts.columns)
    shares = {}
    for field_id, field in enumerate(fields):
        in_field = field_ids == field_id
        bins = pigeonhole.extract_bits(values[in_field], field)
        histogram = np.bincount(bins, counts[in_field], minlength=2 ** len(field))
        shares[field] = pigeonhole.shares_by_distance(histogram, max_distance)
    return SearchPlan(groups, shares, num_fingerprints, max_distance)


def _split_part_bits(part: Bits, cell_bits: int) -> tuple[Bits, Bits]:
    """Split a part into the bits matched within a cell and the (least correlated) cell key bits."""
    num_inner_bits = max(0, len(part) - cell_bits)
    return part[:num_inner_bits], part[num_inner_bits:]


def _route_fingerprints(
    plan: SearchPlan, cell_bits: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        fingerprints = batch["fingerprint"].to_numpy()
        for part_id, thresholds in enumerate(plan.thresholds(fingerprints)):
            _, outer_bits = _split_part_bits(plan.parts[part_id], cell_bits)
            cell_keys = fingerprints & bits_to_mask(outer_bits)
            messages = [
                (cell_keys, fingerprints, np.full(len(fingerprints), STORED_MARKER))
            ]
            for flip_mask, flip_count in iter_flip_masks(
                outer_bits, thresholds.max(initial=0)
            ):
                in_range = thresholds >= flip_count
                messages.append(
                    (
                        cell_keys[in_range] ^ flip_mask,
                        fingerprints[in_range],
                        thresholds[in_range] - flip_count,
                    )
                )
            cell, fingerprint, radius = map(np.concatenate, zip(*messages))
            columns = [
                np.full(len(cell), part_id, np.int32),
                cell,
                fingerprint,
                np.int32(radius),
            ]
            yield pa.record_batch(columns, [*_CELL_KEYS, "fingerprint", "radius"])


def _split_into_tiles(messages: DataFrame, tile_rows: int) -> DataFrame:
    """Salt oversized cells into tiles, pairing every stored slice with every probe slice."""
    is_stored = F.col("radius") == STORED_MARKER
    slice_counts = messages.groupBy(*_CELL_KEYS).agg(
        F.ceil(F.count_if(is_stored) / tile_rows).alias("stored_slices"),
        F.ceil(F.count_if(~is_stored) / tile_rows).alias("probe_slices"),
    )
    oversized_cells = stage(
        slice_counts.filter(F.greatest("stored_slices", "probe_slices") > 1)
    )

    def salt_or_replicate(should_salt: Column, count_column: str) -> Column:
        num_slices = F.greatest(or_else(count_column, 1), F.lit(1))
        salt = F.array(F.pmod(F.xxhash64("fingerprint"), num_slices))
        return F.explode(
            F.when(should_salt, salt).otherwise(F.sequence(F.lit(0), num_slices - 1))
        )

    return (
        messages.join(oversized_cells, _CELL_KEYS, "left")
        .withColumn("stored_slice", salt_or_replicate(is_stored, "stored_slices"))
        .withColumn("probe_slice", salt_or_replicate(~is_stored, "probe_slices"))
        .drop("stored_slices", "probe_slices")
    )


def _generate_candidate_pairs(
    forest: UnionFind,
    index: np.ndarray,
    index_keys: np.ndarray,
    probes: np.ndarray,
    probe_keys: np.ndarray,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield bounded batches of (probe, `index` node) pairs with matching keys.

    `index_keys` must be sorted ascending. Before each batch, every bucket is sorted by union-find
    root so that a probe can skip the nodes it is already connected to.
    """
    bucket_starts = np.searchsorted(index_keys, probe_keys)
    bucket_ends = np.searchsorted(index_keys, probe_keys, side="right")
    pending = np.flatnonzero(bucket_starts < bucket_ends)
    bucket_offsets = np.searchsorted(index_keys, index_keys) * len(forest.nodes)
    while len(pending):
        sort_keys = bucket_offsets + forest.roots[index]
        order = np.argsort(sort_keys, kind="stable")
        index, sort_keys = index[order], sort_keys[order]
        skip_keys = (
            bucket_starts[pending] * len(forest.nodes) + forest.roots[probes[pending]]
        )
        starts = np.column_stack(
            [
                bucket_starts[pending],
                np.searchsorted(sort_keys, skip_keys, side="right"),
            ]
        )
        sizes = (
            np.column_stack(
                [np.searchsorted(sort_keys, skip_keys), bucket_ends[pending]]
            )
            - starts
        )

        _, batch_end = next(
            chunk_ranges_by_size(sizes.sum(axis=1), CANDIDATE_BATCH_SIZE)
        )
        counts = sizes[:batch_end].ravel()
        offsets = np.repeat(
            starts[:batch_end].ravel() - (np.cumsum(counts) - counts), counts
        )
        batch_probes = np.repeat(
            probes[pending[:batch_end]], sizes[:batch_end].sum(axis=1)
        )
        yield batch_probes, index[offsets + np.arange(len(offsets))]
        pending = pending[batch_end:]


def _search_tile(tile: pa.Table, inner_bits: Bits, max_distance: int) -> pa.RecordBatch:
    nodes, positions = np.unique(tile["fingerprint"].to_numpy(), return_inverse=True)
    signatures = nodes & bits_to_mask(inner_bits)
    order = np.argsort(signatures[positions])
    positions = positions[order]
    radius = tile["radius"].to_numpy()[order]
    index = positions[radius == STORED_MARKER]
    forest = UnionFind(nodes)
    for flip_mask, flip_count in iter_flip_masks(inner_bits, radius.max()):
        probes = positions[radius >= flip_count]
        probe_keys = signatures[probes] ^ flip_mask
        for left, right in _generate_candidate_pairs(
            forest, index, signatures[index], probes, probe_keys
        ):
            is_match = (
                np.bitwise_count((nodes[left] ^ nodes[right]).view(np.uint64))
                <= max_distance
            )
            forest.join(left[is_match], right[is_match])
    return forest.stars()


def find_hamming_edges(
    fingerprints: DataFrame,
    max_distance: int,
    *,
    parts: int | None = None,
    tile_rows: int = TILE_ROWS,
) -> DataFrame:
    """Return edges (`a`, `b`) with the same connected components as all pairs within `max_distance`.

    `fingerprints` must be staged and unique on `fingerprint`. By default, the number of `parts` is
    derived from the number of fingerprints. Larger tiles shuffle fewer probes.
    """
    if not 0 <= max_distance < BITS:
        raise ValueError(f"the distance must lie between 0 and {BITS - 1}")
    ship_package(fingerprints.sparkSession)
    fingerprints = fingerprints.select("fingerprint")
    plan = plan_search(fingerprints, max_distance, parts)
    cell_bits = (plan.fingerprints * CELLS_PER_TILE // tile_rows).bit_length()
    inner_bits_by_part = [_split_part_bits(part, cell_bits)[0] for part in plan.parts]

    def search(key: tuple, tile: pa.Table) -> pa.Table:
        return pa.table(
            _search_tile(tile, inner_bits_by_part[key[0].as_py()], max_distance)
        )

    tiles = _split_into_tiles(
        fingerprints.mapInArrow(
            partial(_route_fingerprints, plan, cell_bits), _MESSAGE_SCHEMA
        ),
        tile_rows,
    )
    return tiles.groupBy(*_CELL_KEYS, "stored_slice", "probe_slice").applyInArrow(
        search, EDGE_SCHEMA
    )

"""Hamming search planning based on the generalised pigeonhole principle (Qin et al., 2018).

Split the 64 bits into m parts and give part i a threshold t_i >= -1. If the thresholds sum to
d - m + 1, any two fingerprints within distance d differ by at most t_i bits in some part i. The
planner makes two choices that affect the search cost but never the result: how to partition the
bits, and how to allocate the thresholds across parts for each fingerprint.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import combinations
from math import comb

import numpy as np

BITS = 64
# Approximate cost of one signature lookup, relative to verifying one candidate.
PROBE_COST = 4
# Maximum bits per field. Each part is split into fields, with one histogram per field.
FIELD_BITS = 11

Bits = tuple[int, ...]


def bits_to_mask(bits: Sequence[int]) -> int:
    """Convert bit positions to a signed 64-bit mask."""
    return np.uint64(sum(1 << bit for bit in bits)).view(np.int64).item()


def iter_flip_masks(bits: Bits, radius: int) -> Iterator[tuple[int, int]]:
    """Yield (mask, bit count) for every combination of at most `radius` of the given bits."""
    for flip_count in range(radius + 1):
        yield from (
            (bits_to_mask(subset), flip_count)
            for subset in combinations(bits, flip_count)
        )


def extract_bits(fingerprints: np.ndarray, bits: Bits) -> np.ndarray:
    """Pack the selected bits of each fingerprint into a compact integer."""
    return sum(
        (fingerprints >> bit & 1) << position for position, bit in enumerate(bits)
    )


def _hamming_ball_size(num_bits: int, radius: int) -> int:
    return sum(comb(num_bits, flip_count) for flip_count in range(radius + 1))


def _even_split(total: int, num_parts: int) -> list[int]:
    return [(total + part) // num_parts for part in range(num_parts)]


def best_part_count(num_fingerprints: int, max_distance: int) -> int:
    """Return the lowest-cost part count for uniform fingerprints; larger inputs use fewer parts."""

    def estimate_cost(num_parts: int) -> float:
        allocations = zip(
            _even_split(BITS, num_parts),
            _even_split(max_distance - num_parts + 1, num_parts),
        )
        return sum(
            _hamming_ball_size(width, radius)
            * (PROBE_COST + num_fingerprints / 2**width)
            for width, radius in allocations
        )

    return min(range(1, max_distance + 2), key=estimate_cost)


def group_bits(
    cooccurrences: np.ndarray, num_fingerprints: int, num_parts: int
) -> list[Bits]:
    """Group correlated bits into the same part, using pairwise bit co-occurrence counts.

    This confines skew to a few parts, which fingerprints in hot buckets can avoid through their
    threshold allocation.
    """
    joint_probs = cooccurrences / max(num_fingerprints, 1)
    covariance = joint_probs - np.outer(joint_probs.diagonal(), joint_probs.diagonal())
    stddev = np.sqrt(covariance.diagonal().clip(1e-12))
    affinity = np.abs(covariance) / np.outer(stddev, stddev)
    np.fill_diagonal(affinity, 0)

    unassigned, groups = list(range(BITS)), []
    for size in _even_split(BITS, num_parts):
        group = [
            unassigned.pop(
                affinity[np.ix_(unassigned, unassigned)].max(axis=1).argmax()
            )
        ]
        while len(group) < size:
            group.append(
                unassigned.pop(affinity[np.ix_(unassigned, group)].sum(axis=1).argmax())
            )
        groups.append(tuple(group))
    return groups


def split_into_fields(part: Bits) -> list[Bits]:
    return [
        tuple(field.tolist())
        for field in np.array_split(part, -(-len(part) // FIELD_BITS))
    ]


def shares_by_distance(histogram: np.ndarray, max_distance: int) -> np.ndarray:
    """For each field value, return the fraction of fingerprints at Hamming distance 0, 1, ..."""
    values = np.arange(len(histogram))
    shares = np.zeros((len(histogram), max_distance + 1))
    shares[:, 0] = histogram / max(histogram.sum(), 1)
    for bit in range(len(histogram).bit_length() - 1):
        shares[:, 1:] += shares[values ^ (1 << bit), :-1]
    return shares


def allocate_thresholds(costs: np.ndarray) -> np.ndarray:
    """Find the minimum-cost thresholds for each fingerprint by dynamic programming over the parts.

    `costs[i, t + 1, f]` is the cost of threshold t for fingerprint f in part i, for t from -1 to
    the distance d. Thresholds start at -1 and share a budget of d + 1 units. The result is indexed
    by part, then by fingerprint.
    """
    num_parts, num_choices, num_fingerprints = costs.shape
    min_costs, best_units = costs[0], []
    for part in range(1, num_parts):
        totals = [
            min_costs[budget::-1] + costs[part, : budget + 1]
            for budget in range(num_choices)
        ]
        best_units.append(np.stack([total.argmin(axis=0) for total in totals]))
        min_costs = np.stack([total.min(axis=0) for total in totals])

    units = np.empty((num_parts, num_fingerprints), np.int64)
    units[0] = num_choices - 1
    for part in range(num_parts - 1, 0, -1):
        units[part] = best_units[part - 1][units[0], np.arange(num_fingerprints)]
        units[0] -= units[part]
    return units - 1


@dataclass(frozen=True)
class SearchPlan:
    """The bit partitioning and the statistics used to estimate candidate counts in each part."""

    parts: list[Bits]
    shares: dict[Bits, np.ndarray]
    fingerprints: int
    max_distance: int

    def candidates(self, fingerprints: np.ndarray, part: Bits) -> np.ndarray:
        """Estimate the candidate count for each threshold from 0, assuming independent fields."""
        counts = np.zeros((self.max_distance + 1, len(fingerprints)))
        counts[0] = self.fingerprints
        for field in split_into_fields(part):
            share = self.shares[field][extract_bits(fingerprints, field)].T
            convolved = [
                (counts[distance::-1] * share[: distance + 1]).sum(0)
                for distance in range(len(share))
            ]
            counts = np.stack(convolved)
        return counts.cumsum(axis=0)

    def thresholds(self, fingerprints: np.ndarray) -> np.ndarray:
        """Return each part's threshold for each fingerprint; -1 means the part is not probed."""
        costs = np.zeros((len(self.parts), self.max_distance + 2, len(fingerprints)))
        for cost, part in zip(costs, self.parts):
            probe_counts = [
                [float(_hamming_ball_size(len(part), radius))]
                for radius in range(self.max_distance + 1)
            ]
            cost[1:] = PROBE_COST * np.array(probe_counts) + self.candidates(
                fingerprints, part
            )
        return allocate_thresholds(costs)

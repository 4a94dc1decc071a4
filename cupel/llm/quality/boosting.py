"""Fit an additive model by cyclic gradient boosting (Lou, Caruana, Gehrke and Hooker, 2013).

Features are boosted round-robin: each step fits a shallow tree to the current residuals on one
feature's bins and adds it, scaled by the learning rate, to that feature's table. All feature pairs
are then ranked by their gain on the residuals, and the top pairs are boosted on coarser bins.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import combinations, pairwise, product

import numpy as np

from cupel.llm.quality.additive import AdditiveModel, Term, logistic

# A range of bins on each axis of a lookup table.
Leaf = tuple[slice, ...]


@dataclass(frozen=True)
class BoostingSettings:
    cycles: int = 100
    learning_rate: float = 0.1
    bins: int = 64
    leaves: int = 3
    pairs: int = 8
    pair_bins: int = 16
    # L2 regularisation; shrinks the values of leaves with few examples.
    ridge: float = 1.0
    # Minimum deviance reduction to split a leaf. Boosting stops early when no split exceeds it.
    min_gain: float = 2.0


def _edges(values: np.ndarray, bins: int) -> np.ndarray:
    """Return bin edges near quantiles and in the widest gaps, at midpoints of observed values."""
    distinct, counts = np.unique(values.astype(float), return_counts=True)
    ranks = np.linspace(0, len(values), bins - bins // 8)[1:-1]
    quantile_indices = np.searchsorted(counts.cumsum(), ranks)
    gap_indices = np.argsort(-np.diff(distinct), kind="stable")[: bins // 8]
    split_indices = np.union1d(quantile_indices, gap_indices)
    split_indices = split_indices[split_indices < len(distinct) - 1]
    return (distinct[split_indices] + distinct[split_indices + 1]) / 2


class _Booster:
    """Tracks the log-odds of the training examples and applies boosting updates."""

    def __init__(
        self, labels: np.ndarray, intercept: float, settings: BoostingSettings
    ):
        self._labels = labels
        self._settings = settings
        self._set_log_odds(np.full(len(labels), intercept))

    def _set_log_odds(self, log_odds: np.ndarray) -> None:
        self._log_odds, probabilities = log_odds, logistic(log_odds)
        self._derivatives = (
            self._labels - probabilities,
            probabilities * (1 - probabilities),
        )

    def _sums(self, term: Term, cells: np.ndarray) -> np.ndarray:
        """Build a histogram of residual and Hessian sums per cell, stacked on the last axis."""
        sums = [
            np.bincount(cells, derivative, term.table.size)
            for derivative in self._derivatives
        ]
        return np.stack(sums, axis=-1).reshape(*term.table.shape, 2)

    def _explained(self, sums: np.ndarray) -> np.ndarray:
        """Return the deviance reduction when a leaf with these sums takes its optimal value."""
        return sums[..., 0] ** 2 / (sums[..., 1] + self._settings.ridge)

    def _best_cut(
        self, histogram: np.ndarray, start: int, end: int
    ) -> tuple[float, int]:
        left_sums = histogram[start:end].cumsum(axis=0)
        gains = self._explained(left_sums) + self._explained(left_sums[-1] - left_sums)
        return gains.max() - gains[-1], start + int(gains.argmax()) + 1

    def _intervals(self, histogram: np.ndarray) -> list[Leaf]:
        """Grow a single-feature tree best-first and return its leaves."""
        splits = [0, len(histogram)]
        while len(splits) <= self._settings.leaves:
            gain, split = max(
                self._best_cut(histogram, *leaf) for leaf in pairwise(splits)
            )
            if gain <= self._settings.min_gain:
                break
            splits = sorted([*splits, split])
        return [(slice(*leaf),) for leaf in pairwise(splits)]

    def _best_cross(self, histogram: np.ndarray) -> tuple[float, list[int]]:
        """Return the gain and positions of the best pair of splits, one on each axis.

        The splits are chosen jointly, since a pure interaction has no gain from either alone.
        """
        top_left = histogram.cumsum(axis=0).cumsum(axis=1)
        top = top_left[:, -1:]
        left = top_left[-1:]
        total = top_left[-1, -1]
        quadrants = (
            top_left,
            top - top_left,
            left - top_left,
            total - top - left + top_left,
        )
        gains = sum(map(self._explained, quadrants)) - self._explained(total)
        return gains.max(), [
            index + 1 for index in np.unravel_index(gains.argmax(), gains.shape)
        ]

    def _quadrants(self, histogram: np.ndarray) -> list[Leaf]:
        """Return the four leaves of a two-feature tree, or none if the gain is too small."""
        gain, splits = self._best_cross(histogram)
        if gain <= self._settings.min_gain:
            return []
        return list(product(*((slice(split), slice(split, None)) for split in splits)))

    def _step(self, term: Term, cells: np.ndarray) -> bool:
        """Add one scaled tree to the term's table. Return False if no split exceeds `min_gain`."""
        histogram = self._sums(term, cells)
        leaves = (
            self._intervals(histogram)
            if len(term.features) == 1
            else self._quadrants(histogram)
        )
        if len(leaves) < 2:
            return False
        tree = np.empty_like(term.table)
        for leaf in leaves:
            residual, hessian = histogram[leaf].reshape(-1, 2).sum(axis=0)
            tree[leaf] = residual / (hessian + self._settings.ridge)
        tree *= self._settings.learning_rate
        term.table += tree
        self._set_log_odds(self._log_odds + tree.take(cells))
        return True

    def boost(self, terms: list[Term], feature_matrix: np.ndarray) -> None:
        term_cells = [(term, term.cells(feature_matrix)) for term in terms]
        for _ in range(self._settings.cycles):
            if not sum(self._step(term, cells) for term, cells in term_cells):
                return

    def interaction(self, pair: Term, feature_matrix: np.ndarray) -> float:
        """Return a pair's interaction strength: the gain of one tree on the current residuals."""
        return self._best_cross(self._sums(pair, pair.cells(feature_matrix)))[0]


def fit_additive_model(
    feature_names: Sequence[str],
    feature_matrix: np.ndarray,
    labels: np.ndarray,
    settings: BoostingSettings,
) -> AdditiveModel:
    """Fit a model to one row of `feature_matrix` per 0/1 label. Training is deterministic."""

    def initialise_terms(n_features: int, bins: int) -> list[Term]:
        edges = [_edges(column, bins) for column in feature_matrix.T]
        return [
            Term(
                group,
                [edges[i] for i in group],
                np.zeros([len(edges[i]) + 1 for i in group]),
            )
            for group in combinations(range(len(edges)), n_features)
        ]

    intercept = float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)))
    booster = _Booster(labels, intercept, settings)
    main_effects = initialise_terms(1, settings.bins)
    booster.boost(main_effects, feature_matrix)

    pairs = initialise_terms(2, settings.pair_bins)
    pairs = sorted(pairs, key=lambda pair: -booster.interaction(pair, feature_matrix))[
        : settings.pairs
    ]
    booster.boost(pairs, feature_matrix)
    terms = [term for term in main_effects + pairs if term.table.any()]
    return AdditiveModel(list(feature_names), intercept, terms)

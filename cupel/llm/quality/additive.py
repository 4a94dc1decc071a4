"""A generalised additive model: log-odds are a sum of binned main effects and pairwise terms."""

import json
from dataclasses import asdict, dataclass

import numpy as np


def logistic(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(log_odds / 2)


@dataclass
class Term:
    """A log-odds lookup table with one axis per feature. Bins include their lower edge."""

    features: tuple[int, ...]
    edges: list[np.ndarray]
    table: np.ndarray

    def cells(self, feature_matrix: np.ndarray) -> np.ndarray:
        """Return each row's index into the flattened lookup table."""
        bin_indices = [
            np.searchsorted(edges, feature_matrix[:, feature], side="right")
            for feature, edges in zip(self.features, self.edges)
        ]
        return np.ravel_multi_index(bin_indices, self.table.shape)


@dataclass
class AdditiveModel:
    feature_names: list[str]
    intercept: float
    terms: list[Term]

    def contributions(self, feature_matrix: np.ndarray) -> dict[str, np.ndarray]:
        """Return each term's log-odds contribution per row, which fully explains the scores."""
        return {
            self._name(term): term.table.take(term.cells(feature_matrix))
            for term in self.terms
        }

    def _name(self, term: Term) -> str:
        return " x ".join(self.feature_names[feature] for feature in term.features)

    def probability(self, feature_matrix: np.ndarray) -> np.ndarray:
        base_log_odds = np.full(len(feature_matrix), self.intercept)
        return logistic(sum(self.contributions(feature_matrix).values(), base_log_odds))

    def to_json(self) -> str:
        return json.dumps(asdict(self), default=np.ndarray.tolist)

    @classmethod
    def from_json(cls, text: str) -> "AdditiveModel":
        fields = json.loads(text)
        terms = [
            Term(
                tuple(term["features"]),
                [*map(np.array, term["edges"])],
                np.array(term["table"]),
            )
            for term in fields["terms"]
        ]
        return cls(fields["feature_names"], fields["intercept"], terms)

"""Evaluation metrics for binary classification."""

from typing import NamedTuple, Self

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


class ClassScores(NamedTuple):
    precision: float
    recall: float
    f1: float


class ConfusionMatrix(NamedTuple):
    """Confusion matrix with label 1 as the positive class. Zero-denominator metrics are 0."""

    tp: int
    fp: int
    fn: int
    tn: int

    @classmethod
    def of(cls, predictions: DataFrame) -> Self:
        actual = F.col("label") == 1
        predicted = F.col("prediction") == 1
        cells = (
            actual & predicted,
            ~actual & predicted,
            actual & ~predicted,
            ~actual & ~predicted,
        )
        return cls(*predictions.agg(*map(F.count_if, cells)).first())

    @property
    def correct(self) -> int:
        return self.tp + self.tn

    @property
    def accuracy(self) -> float:
        return _share(self.correct, sum(self))

    @property
    def per_class(self) -> dict[int, ClassScores]:
        def compute_scores(tp: int, fp: int, fn: int) -> ClassScores:
            return ClassScores(
                precision=_share(tp, tp + fp),
                recall=_share(tp, tp + fn),
                f1=_share(2 * tp, 2 * tp + fp + fn),
            )

        return {
            0: compute_scores(self.tn, self.fn, self.fp),
            1: compute_scores(self.tp, self.fp, self.fn),
        }

    @property
    def f1_macro(self) -> float:
        """The unweighted mean of per-class F1; MLlib's built-in F1 weights classes by support."""
        return sum(scores.f1 for scores in self.per_class.values()) / 2

    def accuracy_of_always(self, label: int) -> float:
        """Return the accuracy of a constant classifier that always predicts `label`."""
        return _share(self.tp + self.fn if label else self.fp + self.tn, sum(self))


def _share(numerator: int, denominator: int) -> float:
    return numerator / denominator if denominator else 0.0

"""Random and time-based train/test splits."""

import math
from collections.abc import Callable, Sequence
from datetime import date
from fractions import Fraction
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cupel.operators.ranking import with_row_number

SEED = 42


class Fold(NamedTuple):
    """A fold that trains on all days through `train_end` and tests on `test_start` to `test_end`."""

    fold: int
    train_end: date
    test_start: date
    test_end: date


def half_up(size: Fraction) -> int:
    return math.floor(size + Fraction(1, 2))


def holdout_split(
    df: DataFrame,
    key: str,
    test_fraction: Fraction,
    stratified: bool = False,
    rounding: Callable[[Fraction], int] = half_up,
    seed: int = SEED,
) -> DataFrame:
    """Add `split`, marking exactly `test_fraction` of rows as `test`, per 0/1 `label` if stratified.

    Rows are sampled in order of a seeded hash of their key, so the split does not depend on how
    the input is partitioned.
    """
    hashed = df.withColumns(
        {
            "_stratum": F.col("label") == 1 if stratified else F.lit(True),
            "_draw": F.xxhash64(F.lit(seed), key),
        }
    )
    numbered = with_row_number(hashed, ["_stratum", "_draw", key], "_turn")
    is_test = F.lit(False)
    for _, start, size in (
        numbered.groupBy("_stratum").agg(F.min("_turn"), F.count("*")).collect()
    ):
        is_test |= F.col("_turn").between(
            start, start + rounding(size * test_fraction) - 1
        )
    return numbered.select(
        *df.columns, F.when(is_test, "test").otherwise("train").alias("split")
    )


def expanding_window_folds(days: Sequence[date], max_folds: int = 3) -> list[Fold]:
    """Split the end of the sorted `days` into equal test windows, training on all earlier days.

    A single day is never split across folds. Fewer than two folds is not a meaningful validation,
    so an empty list is returned if the history is too short for two.
    """
    num_folds = min(max_folds, len(days) - 1)
    if num_folds < 2:
        return []
    test_size = len(days) // (num_folds + 1)
    test_starts = range(len(days) - num_folds * test_size, len(days), test_size)
    return [
        Fold(fold_number, days[start - 1], days[start], days[start + test_size - 1])
        for fold_number, start in enumerate(test_starts, start=1)
    ]

"""Metadata for a stored n-gram model, including its table locations and discounts."""

import json
from collections.abc import Sequence
from dataclasses import asdict, dataclass
from enum import IntEnum

from pyspark.sql import SparkSession

from cupel.llm.language_model.tables import ShardedTable
from cupel.paths import StoragePath

DESCRIPTION_FILE = "model.json"
# Used when the corpus is too small or too repetitive to estimate discounts from.
FALLBACK_DISCOUNTS = [0.5, 1.0, 1.5]


class NgramField(IntEnum):
    """Indices of an n-gram's statistics. The highest order stores only `COUNT`, as a raw count."""

    # Below the highest order, this is the Kneser-Ney continuation count (distinct preceding words).
    COUNT = 0
    # Context statistics over the n-gram's one-word extensions: the sum of their counts, that sum
    # minus the number of extensions, the number with a count of 2, and the number above 2.
    TOTAL = 1
    SURPLUS = 2
    TWICE = 3
    OFTEN = 4


def estimate_discounts(count_freqs: Sequence[int]) -> list[float]:
    """Estimate discounts for counts 1, 2 and 3+ from the numbers of n-grams seen 1 to 4 times."""
    if not all(count_freqs):
        return FALLBACK_DISCOUNTS
    scale = count_freqs[0] / (count_freqs[0] + 2 * count_freqs[1])
    discounts = [
        k - (k + 1) * scale * count_freqs[k] / count_freqs[k - 1] for k in (1, 2, 3)
    ]
    return discounts if min(discounts) > 0 else FALLBACK_DISCOUNTS


@dataclass(frozen=True)
class NgramModel:
    # Each word's id and occurrence count.
    vocabulary: ShardedTable
    # One statistics table and three discounts per n-gram order, starting with unigrams.
    orders: list[ShardedTable]
    discounts: list[list[float]]
    # Statistics of the empty context, used for unigram probabilities.
    empty_context: list[int]
    # Total and distinct token counts in the training corpus, including the end-of-text token.
    tokens: int
    distinct_tokens: int
    stored_bytes: int

    @property
    def tables(self) -> list[ShardedTable]:
        return [self.vocabulary, *self.orders]

    def save(self, spark: SparkSession, model_dir: str) -> None:
        """Write the metadata file. The model cannot be loaded until this file exists."""
        StoragePath(spark, f"{model_dir}/{DESCRIPTION_FILE}").write_text(
            json.dumps(asdict(self))
        )

    @classmethod
    def load(cls, spark: SparkSession, model_dir: str) -> "NgramModel":
        """Load the model that `train_model` wrote to `model_dir`."""
        metadata = json.loads(
            StoragePath(spark, f"{model_dir}/{DESCRIPTION_FILE}").read_text()
        )
        metadata["vocabulary"] = ShardedTable(**metadata["vocabulary"])
        metadata["orders"] = [ShardedTable(**table) for table in metadata["orders"]]
        return cls(**metadata)

"""An interpolated modified Kneser-Ney n-gram model (Chen and Goodman, 1998) for perplexity scoring.

`training` counts every n-gram of a corpus in Spark, without pruning, and `routing` shuffles the
counts to their shards. `tables` writes them to shared storage as sorted hash arrays. In `scoring`,
workers memory-map those arrays to keep the model off-heap: the whole model if it fits on one
machine, otherwise one shard per worker (`excerpts`).
"""

from cupel.llm.language_model.model import NgramModel
from cupel.llm.language_model.scoring import score_texts
from cupel.llm.language_model.training import train_model

__all__ = ["NgramModel", "score_texts", "train_model"]

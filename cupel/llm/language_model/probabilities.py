"""Compute the probabilities of one task's texts from the stored n-gram counts."""

from collections.abc import Sequence
from typing import Protocol

import numpy as np
import pyarrow as pa

from cupel.llm.language_model.model import NgramField, NgramModel
from cupel.llm.language_model.words import START_ID, TokenizedTexts, tokenize_batch
from cupel.llm.workers import CHUNK_BYTES

SCORES_SCHEMA = """
    n_tokens long, n_known long, log10_probability double, perplexity double,
    unigram_log10_probability double"""

# Additive smoothing constant for the unigram baseline; also applied to the unknown word.
BASELINE_PSEUDO_COUNT = 0.1


class CountTable(Protocol):
    """Lookup interface for a full model table or the subset needed by a batch of texts."""

    def find(self, key_fields: Sequence[np.ndarray]) -> np.ndarray: ...


def ngram_keys(
    tokens: TokenizedTexts, word_ids: np.ndarray, order: int
) -> list[list[np.ndarray]]:
    """Build lookup keys for each order: the distinct words, then the n-grams at each position.

    Each order's last key consists only of start tokens and is the context of a text's first word.
    """
    start_id = np.uint64(START_ID)
    history = [np.append(field, start_id) for field in tokens.history(word_ids, order)]
    return [
        [np.append(word_ids, start_id)],
        *(history[-length:] for length in range(2, order + 1)),
    ]


class Scorer:
    def __init__(self, model: NgramModel, vocabulary: CountTable, *orders: CountTable):
        self._model = model
        self._vocabulary = vocabulary
        self._orders = orders

    def _as_context(self, fields: np.ndarray, context_length: int) -> np.ndarray:
        """Return the total count and discount mass of each context of `context_length` words."""
        d1, d2, d3_plus = self._model.discounts[context_length]
        weights = np.array([[1, 0, 0, 0], [d1, -d1, d2 - d1, d3_plus - d1]])
        return weights @ fields[NgramField.TOTAL :]

    def _interpolate(
        self,
        order: int,
        count: np.ndarray,
        context: Sequence[np.ndarray],
        lower_prob: np.ndarray,
    ) -> np.ndarray:
        """Interpolate discounted counts with `lower_prob`; back off to it for unseen contexts."""
        total, discount_mass = context
        discounts = np.array([0.0, *self._model.discounts[order - 1]])
        discounted = count - discounts.take(count.astype(np.int64), mode="clip")
        return np.divide(
            discounted + discount_mass * lower_prob,
            total,
            out=lower_prob,
            where=total > 0,
        )

    def _probabilities(
        self, tokens: TokenizedTexts, word_ids: np.ndarray
    ) -> np.ndarray:
        """Return each token's probability given its history, interpolating from unigrams up."""
        model = self._model
        keys = ngram_keys(tokens, word_ids, len(self._orders))
        fields = self._orders[0].find(keys[0]).astype(float)
        uniform = np.full(len(word_ids), 1 / (model.distinct_tokens + 1))
        context = self._as_context(np.array(model.empty_context, float), 0)
        probability = self._interpolate(
            1, fields[NgramField.COUNT, :-1], context, uniform
        )[tokens.codes]

        for order in range(2, len(self._orders) + 1):
            positions = tokens.codes if order == 2 else slice(-1)
            context = [
                tokens.previous(values[positions], at_start=values[-1])
                for values in self._as_context(fields, order - 1)
            ]
            fields = self._orders[order - 1].find(keys[order - 1]).astype(float)
            probability = self._interpolate(
                order, fields[NgramField.COUNT, :-1], context, probability
            )
        return probability

    def _score_slice(self, tokens: TokenizedTexts) -> pa.StructArray:
        model = self._model
        word_ids, word_counts = self._vocabulary.find([tokens.hashes])
        n_tokens = np.diff(tokens.starts, append=len(tokens.codes)).astype(np.int64)
        log10_probability = tokens.sum_by_text(
            np.log10(self._probabilities(tokens, word_ids))
        )
        smoothed_total = model.tokens + BASELINE_PSEUDO_COUNT * (
            model.distinct_tokens + 1
        )
        baseline = np.log10((word_counts + BASELINE_PSEUDO_COUNT) / smoothed_total)
        scores = {
            "n_tokens": n_tokens,
            "n_known": tokens.sum_by_text(
                (word_counts > 0).astype(np.int64)[tokens.codes]
            ),
            "log10_probability": log10_probability,
            "perplexity": 10 ** (-log10_probability / n_tokens),
            "unigram_log10_probability": tokens.sum_by_text(baseline[tokens.codes]),
        }
        return pa.record_batch(scores).to_struct_array()

    def score(self, texts: pa.Array) -> pa.StructArray:
        """Return one `SCORES_SCHEMA` struct per text. Requires at least one text."""
        return pa.concat_arrays(
            list(map(self._score_slice, tokenize_batch(texts, CHUNK_BYTES)))
        )

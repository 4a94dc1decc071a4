"""Tokenization: lowercase ASCII letters, split on whitespace and append one end token."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

from cupel.llm.workers import chunk_text_ranges

# Ids below FIRST_WORD_ID are reserved: 0 is out-of-vocabulary; START_ID only appears as context.
START_ID, FIRST_WORD_ID = 1, 2


class TokenizedTexts(NamedTuple):
    """The concatenated tokens of a batch of texts, dictionary-encoded as indices into `hashes`."""

    hashes: np.ndarray
    codes: np.ndarray
    # Offset of each text's first token. Every text has at least its end token.
    starts: np.ndarray

    def history(self, ids: np.ndarray, length: int) -> list[np.ndarray]:
        """Map tokens to `ids` and return the n-gram of `length` ids ending at each position."""
        ngram_ids = [ids[self.codes]]
        while len(ngram_ids) < length:
            ngram_ids.insert(0, self.previous(ngram_ids[0], START_ID))
        return ngram_ids

    def previous(self, values: np.ndarray, at_start: object) -> np.ndarray:
        """Lag `values` by one position, filling the start of each text with `at_start`."""
        shifted = np.roll(values, 1)
        shifted[self.starts] = at_start
        return shifted

    def sum_by_text(self, values: np.ndarray) -> np.ndarray:
        return np.add.reduceat(values, self.starts)


def tokenize_batch(texts: pa.Array, chunk_bytes: int) -> Iterator[TokenizedTexts]:
    """Tokenize a batch in chunks, without splitting a text across chunks.

    The end token is the empty string, which cannot occur as a word. Appending a space before
    splitting produces exactly one per text.
    """
    for start, end in chunk_text_ranges(texts, chunk_bytes):
        lowercased = pc.ascii_lower(texts[start:end].cast(pa.string()))
        terminated = pc.ascii_ltrim_whitespace(
            pc.binary_join_element_wise(lowercased, "", " ")
        )
        tokens = pc.ascii_split_whitespace(terminated)
        encoded = tokens.flatten().cast(pa.binary()).dictionary_encode()
        distinct_tokens = encoded.dictionary.to_numpy(zero_copy_only=False)
        yield TokenizedTexts(
            np.fromiter(
                map(xxh3_64_intdigest, distinct_tokens), np.uint64, len(distinct_tokens)
            ),
            encoded.indices.to_numpy().astype(np.int64),
            tokens.offsets.to_numpy()[:-1],
        )

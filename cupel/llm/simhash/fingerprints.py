"""SimHash fingerprints (Charikar, 2002) computed over word shingles."""

from functools import partial
from itertools import islice, repeat

import numpy as np
from pyspark.sql import Column, DataFrame
from xxhash import xxh64_intdigest

from cupel.functions.columns import ColumnOrName
from cupel.llm.workers import apply_text_udf

# Matches the seed of Spark's built-in `xxhash64`.
SEED = 42
# Number of shingle hashes unpacked and counted per batch when processing a long text.
SHINGLES_PER_RUN = 65_535


def fingerprint(text: str, shingle_words: int) -> int:
    """Compute a 64-bit SimHash, setting each bit that is set in over half of the shingle hashes.

    Words are split on ASCII whitespace and only A-Z is lowercased. Each shingle is space-joined,
    hashed with XXH64 and counted once per occurrence. A text with too few words forms one shingle,
    and a text with no words returns 0. The result is signed to match Spark's long type.
    """
    words = text.encode().lower().split()
    shingles = zip(
        *(
            islice(words, offset, None)
            for offset in range(min(shingle_words, len(words)))
        )
    )
    hashes = np.fromiter(
        map(xxh64_intdigest, map(b" ".join, shingles), repeat(SEED)), np.uint64
    )
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), SHINGLES_PER_RUN):
        bits = np.unpackbits(hashes[start : start + SHINGLES_PER_RUN].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return np.packbits(2 * bit_counts > len(hashes)).view(np.int64).item()


def fingerprint_column(df: DataFrame, text: ColumnOrName, shingle_words: int) -> Column:
    if shingle_words < 1:
        raise ValueError("a shingle has at least one word")
    return apply_text_udf(
        df, partial(fingerprint, shingle_words=shingle_words), "long", text
    )

"""Text tokenization with a published byte-level BPE vocabulary."""

import base64
import os
import re
from dataclasses import dataclass, field
from functools import lru_cache
from itertools import pairwise
from pathlib import Path

import tiktoken
from pyspark.sql import DataFrame

from cupel.llm.workers import apply_text_udf

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"
DEFAULT_RANK_FILE = "byte_bpe_50k.tiktoken"

# Pre-tokenization pattern that GPT-2 style vocabularies apply before BPE merges.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# A million consecutive whitespace characters overflow the regex stack, so long runs are chunked.
MAX_WHITESPACE_RUN = 500_000
_WHITESPACE_RUN = re.compile(r"\s\s+")


def _parts(text: str) -> list[str]:
    runs = _WHITESPACE_RUN.finditer(text) if len(text) > MAX_WHITESPACE_RUN else ()
    split_offsets = [
        offset for run in runs for offset in range(*run.span(), MAX_WHITESPACE_RUN)[1:]
    ]
    return [text[start:end] for start, end in pairwise([0, *split_offsets, len(text)])]


@lru_cache(maxsize=2)
def _load_encoding(rank_file: bytes, pattern: str) -> tiktoken.Encoding:
    entries = map(bytes.split, rank_file.splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in entries}
    return tiktoken.Encoding(
        "ranks", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
    )


@dataclass(frozen=True)
class Tokenizer:
    """BPE tokenizer that ships its rank file contents with tasks, so executors need no copy."""

    rank_file: bytes = field(repr=False)
    pattern: str = SPLIT_PATTERN

    @classmethod
    def from_file(
        cls, path: str | Path | None = None, pattern: str = SPLIT_PATTERN
    ) -> "Tokenizer":
        """Load a `.tiktoken` file, defaulting to `DEFAULT_RANK_FILE` in `$TOKENIZER_DIR`."""
        path = path or Path(os.environ[TOKENIZER_DIR_ENV_VAR], DEFAULT_RANK_FILE)
        return cls(Path(path).read_bytes(), pattern)

    def encode(self, text: str) -> list[int]:
        """Return the token ids followed by an EOS token, the first id after the vocabulary."""
        encoding = _load_encoding(self.rank_file, self.pattern)
        ids = []
        for part in _parts(text):
            ids += encoding.encode_ordinary(part)
        ids.append(encoding.n_vocab)
        return ids

    def count(self, text: str) -> int:
        return len(self.encode(text))


def with_token_ids(
    df: DataFrame, tokenizer: Tokenizer, text_column: str = "text"
) -> DataFrame:
    """Add `token_ids`. A null or empty text produces only the EOS token."""
    ids = apply_text_udf(df, tokenizer.encode, "array<int>", text_column)
    return df.withColumn("token_ids", ids)


def with_token_count(
    df: DataFrame, tokenizer: Tokenizer, text_column: str = "text"
) -> DataFrame:
    """Add `n_tokens`, the length of `token_ids`, without transferring the ids to the JVM."""
    return df.withColumn(
        "n_tokens", apply_text_udf(df, tokenizer.count, "long", text_column)
    )

"""Language-agnostic text features that distinguish prose from spam, lists and noise."""

import unicodedata
from collections import Counter
from functools import cache
from operator import eq
from typing import NamedTuple

import numpy as np

SENTENCE_ENDS = '.?!…。؟।"”'
ORDINARY_PUNCTUATION = ".,;:'\"()-–—‘’“”«»。、"
SHORT_WORD, LONG_WORD = 3, 20

_LETTER, _UPPER, _DIGIT, _SPACE, _PUNCTUATION, _EMPHASIS, _SYMBOL = _CLASSES = range(7)
# Characters above the Basic Multilingual Plane (mostly emoji) are clipped to its last code point,
# which is classified as a symbol.
_BASIC_PLANE_SIZE = 0x10000


class Features(NamedTuple):
    """Text features. Shares are fractions of characters, words or lines, or 0 if there are none."""

    words: int
    mean_word_length: float
    short_word_share: float
    long_word_share: float
    distinct_word_share: float
    commonest_word_share: float
    doubled_word_share: float
    repeated_word_pair_share: float
    letter_share: float
    upper_case_share: float
    digit_share: float
    space_share: float
    punctuation_share: float
    emphasis_share: float
    symbol_share: float
    words_per_line: float
    finished_line_share: float
    repeated_line_share: float
    repeated_line_character_share: float


def _classify_character(character: str) -> int:
    if character.isspace():
        return _SPACE
    if character in "!?":
        return _EMPHASIS
    if character in ORDINARY_PUNCTUATION:
        return _PUNCTUATION
    if character.isupper():
        return _UPPER
    category = unicodedata.category(character)[0]
    return {"L": _LETTER, "M": _LETTER, "N": _DIGIT}.get(category, _SYMBOL)


@cache
def _character_classes() -> np.ndarray:
    return np.array(
        [_classify_character(chr(code)) for code in range(_BASIC_PLANE_SIZE)], np.uint8
    )


def measure(text: str) -> Features:
    codes = np.frombuffer(text.encode("utf-32-le"), np.uint32)
    class_counts = np.bincount(
        _character_classes().take(codes, mode="clip"), minlength=len(_CLASSES)
    )
    class_shares = (class_counts / max(len(text), 1)).tolist()

    words = text.split()
    n_words = max(len(words), 1)
    word_counts = Counter(words)
    word_lengths = np.fromiter(map(len, words), np.int64, len(words))
    next_words = words[1:]

    lines = list(filter(None, map(str.strip, text.splitlines())))
    n_lines = max(len(lines), 1)
    distinct_lines = set(lines)
    duplicate_line_chars = sum(map(len, lines)) - sum(map(len, distinct_lines))

    return Features(
        words=len(words),
        mean_word_length=float(word_lengths.sum()) / n_words,
        short_word_share=np.count_nonzero(word_lengths <= SHORT_WORD) / n_words,
        long_word_share=np.count_nonzero(word_lengths >= LONG_WORD) / n_words,
        distinct_word_share=len(word_counts) / n_words,
        commonest_word_share=max(word_counts.values(), default=0) / n_words,
        doubled_word_share=sum(map(eq, words, next_words)) / n_words,
        repeated_word_pair_share=(len(next_words) - len(set(zip(words, next_words))))
        / n_words,
        letter_share=class_shares[_LETTER] + class_shares[_UPPER],
        upper_case_share=class_shares[_UPPER],
        digit_share=class_shares[_DIGIT],
        space_share=class_shares[_SPACE],
        punctuation_share=class_shares[_PUNCTUATION],
        emphasis_share=class_shares[_EMPHASIS],
        symbol_share=class_shares[_SYMBOL],
        words_per_line=len(words) / n_lines,
        finished_line_share=sum(line[-1] in SENTENCE_ENDS for line in lines) / n_lines,
        repeated_line_share=(len(lines) - len(distinct_lines)) / n_lines,
        repeated_line_character_share=duplicate_line_chars / max(len(text), 1),
    )

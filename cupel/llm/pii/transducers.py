"""Text deobfuscation with offset mapping back to the original text.

A transducer takes a text and yields ordered, non-overlapping edits. `normalise` chains the
transducers and records each step's alignment, so output ranges can be mapped to source offsets.
"""

import html
import re
import unicodedata
from bisect import bisect_right
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import groupby, pairwise
from typing import NamedTuple

# Cyrillic letters, Greek letters and punctuation that are confusable with ASCII characters.
HOMOGLYPH_MAP = {
    **dict(zip("аеіјкорсѕухАВЕІЈКМНОРСЅТХ", "aeijkopcsyxABEIJKMHOPCSTX", strict=True)),
    **dict(zip("αικνορυΑΒΕΖΗΙΚΜΝΟΡΤΥΧ", "aikvopuABEZHIKMNOPTYX", strict=True)),
    **dict.fromkeys("‐‒–−", "-"),
    "。": ".",
}

# The digits from 0 to 9 in English, German, French and Spanish.
DIGIT_NAMES = (
    "zero one two three four five six seven eight nine",
    "null eins zwei drei vier fünf sechs sieben acht neun",
    "zéro un deux trois quatre cinq six sept huit neuf",
    "cero uno dos tres cuatro cinco seis siete ocho nueve",
)
DIGITS = {"oh": "0"} | {
    word: str(digit)
    for words in DIGIT_NAMES
    for digit, word in enumerate(words.split())
}
# These are usually ordinary words, so they count as digits only next to another number word.
AMBIGUOUS_DIGITS = frozenset({"oh", "un", "dos", "null"})
REPEAT_WORDS = {"double": 2, "triple": 3}
# English words for two-digit numbers: 10 to 19, and the tens from 20 to 90.
TEENS = "ten eleven twelve thirteen fourteen fifteen sixteen seventeen eighteen nineteen".split()
TENS = "twenty thirty forty fifty sixty seventy eighty ninety".split()
NUMBERS = {
    **DIGITS,
    **{word: str(10 + ones) for ones, word in enumerate(TEENS)},
    **{word: str(10 * tens) for tens, word in enumerate(TENS, 2)},
    "hundred": "00",
}

# Spelled-out forms of "@" and ".", and the top-level domains (TLDs) that make a domain plausible.
AT_WORDS = "at|arroba|arobase"
DOT_WORDS = "dot|punkt|punto"
COMMON_TLDS = (
    "com|org|net|edu|gov|info|biz|io|co|me|eu|us|uk|ca|au|de|fr|es|it|nl|ru|br|ar|mx"
)


class Edit(NamedTuple):
    """A range and its replacement. If their lengths are equal, characters align one-to-one."""

    start: int
    end: int
    replacement: str


def _alternation_pattern(words: Iterable[str]) -> str:
    """Build a regex alternation grouped by first letter, so each initial is tested only once."""
    by_letter = groupby(sorted(words), key=lambda word: word[0])
    return "|".join(
        f"{first}(?:{'|'.join(word[1:] for word in group)})"
        for first, group in by_letter
    )


def _bracketed_pattern(words: str) -> str:
    return rf" {{0,2}}[\[({{<] ?(?:{words}) ?[\])}}>] {{0,2}}"


_OBFUSCATED_DOT = (
    _bracketed_pattern(rf"{DOT_WORDS}|\.") + f"| (?:{DOT_WORDS}) |_(?:{DOT_WORDS})_"
)
_DOMAIN_LABEL = "[a-z0-9-]{1,63}+"
# Start each pattern with a lookahead for its first character, so it fails fast at most positions.
_BETWEEN_WORDS = r"(?=[ _\[({<])(?<=[a-z0-9])"

_ESCAPE = re.compile(
    r"&(?:#[0-9]{1,7}|#[xX][0-9a-fA-F]{1,6}|commat|period|plus|shy);|%40"
)
# Zero-width format characters and combining marks, such as a stroke overlay or a keycap.
_ZERO_WIDTH_CATEGORIES = frozenset({"Cf", "Mn", "Me"})
_SPACED_OUT = re.compile(r"(?<![\w@.+'’-])[\w+](?: [\w@.+-](?![\w@'’]|[.+-]\w)){6,}+")
_SPACED_SIGN = re.compile(r" [@.] \w ")
_SPACED_PARTS = re.compile(r"\b\w++(?: \. \w++){0,8}+ @ [\w-]++(?: \. [\w-]++){1,8}")
_HOMOGLYPH_CANDIDATE = re.compile(r"[^\x00-\x7f\xc0-\xff]")
_DOT = re.compile(rf"{_BETWEEN_WORDS}(?:{_OBFUSCATED_DOT})(?=[a-z0-9])", re.I | re.A)
_AT = re.compile(
    rf"{_BETWEEN_WORDS}(?:{_bracketed_pattern(f'{AT_WORDS}|@')}| @ |(?P<bare>[ _](?:{AT_WORDS})[ _]))"
    rf"(?=(?P<domain>{_DOMAIN_LABEL}(?:(?:\.|{_OBFUSCATED_DOT})(?P<ending>{_DOMAIN_LABEL})){{1,8}}))",
    re.I | re.A,
)
_COMMON_TLD = re.compile(COMMON_TLDS, re.I)
_MAILBOX_LIKE = re.compile(r"(?:[A-Za-z][0-9]+|[A-Za-z0-9][._][A-Za-z0-9]+)\Z")
_MAX_MAILBOX_LENGTH = 64

_NAME = rf"(?:({'|'.join(REPEAT_WORDS)}) )?({_alternation_pattern(NUMBERS)})(?![^\W\d])"
_NAMED_DIGIT = re.compile(_NAME)
_NAMED_DIGITS = re.compile(rf"(?<![^\W\d]){_NAME}(?:(?:, |[ -]){_NAME}){{0,1000}}")
_PLUS = re.compile(r"plus(?<![^\W\d]plus) ?(?=[0-9])")


@lru_cache(maxsize=1 << 16)
def _normalise_character(character: str) -> str:
    """Return "" for a zero-width character, else its ASCII equivalent or the character itself."""
    if unicodedata.category(character) in _ZERO_WIDTH_CATEGORIES:
        return ""
    if character.isdigit():
        return str(unicodedata.digit(character))
    nfkc_form = unicodedata.normalize("NFKC", character)
    mapped = HOMOGLYPH_MAP.get(nfkc_form, nfkc_form)
    return mapped if len(mapped) == 1 and mapped.isascii() else character


def _lowercase_preserving_length(text: str) -> str:
    """Lowercase without changing length; only the dotted capital I would otherwise expand."""
    return text.replace("İ", "i").lower()


def escapes(text: str) -> Iterator[Edit]:
    """Decode HTML character references and the URL-encoded "%40"."""
    if "&" in text or "%40" in text:
        for match in _ESCAPE.finditer(text):
            yield Edit(
                *match.span(), "@" if match[0] == "%40" else html.unescape(match[0])
            )


def homoglyphs(text: str) -> Iterator[Edit]:
    """Map full-width, styled and homoglyph characters to ASCII, and remove zero-width characters.

    Each segment between zero-width characters is one edit, even if it is all in another script.
    """
    if not _HOMOGLYPH_CANDIDATE.search(text):
        return
    replacements = {
        character: _normalise_character(character) for character in set(text)
    }
    table, cursor = str.maketrans(replacements), 0
    zero_width = [
        character for character, replacement in replacements.items() if not replacement
    ]
    for match in re.finditer("|".join([*zero_width, r"\Z"]), text):
        yield Edit(cursor, match.start(), text[cursor : match.start()].translate(table))
        yield Edit(*match.span(), "")
        cursor = match.end()


def spaced_characters(text: str) -> Iterator[Edit]:
    """Remove the spaces from a spaced-out address such as "j o @ e x . o r g"."""
    if _SPACED_SIGN.search(text):
        for run in _SPACED_OUT.finditer(text):
            yield from (
                Edit(index, index + 1, "")
                for index in range(run.start() + 1, run.end(), 2)
            )


def spaced_dots(text: str) -> Iterator[Edit]:
    """Remove spaces around dots in "jo . doe @ ex . org". Dots elsewhere count as sentence ends."""
    if " @ " in text:
        for address in _SPACED_PARTS.finditer(text):
            for dot in re.finditer(r" \. ", address[0]):
                yield Edit(
                    address.start() + dot.start(), address.start() + dot.end(), "."
                )


def at_signs(text: str) -> Iterator[Edit]:
    """Replace forms such as "[at]" with "@" when followed by a domain.

    To avoid false positives like "read more at example.org", a bare "at" requires a common TLD
    and either an obfuscated dot after it or a local part like "jo.doe" or "jo77" before it.
    """
    for match in _AT.finditer(text):
        if match["bare"]:
            prefix = text[max(0, match.start() - _MAX_MAILBOX_LENGTH) : match.start()]
            looks_like_email = _DOT.search(match["domain"]) or _MAILBOX_LIKE.search(
                prefix
            )
            if not (looks_like_email and _COMMON_TLD.fullmatch(match["ending"])):
                continue
        yield Edit(*match.span(), "@")


def dots(text: str) -> Iterator[Edit]:
    """Replace "dot", "[.]" and similar forms with "." between two words or numbers."""
    return (Edit(*match.span(), ".") for match in _DOT.finditer(text))


def _number_word_to_digits(word: str, next_word: str | None) -> str:
    """Convert a number word to digits, omitting zeros the next word fills, as in "forty-two"."""
    if word in TENS and DIGITS.get(next_word, "0") != "0":
        return NUMBERS[word][0]
    return "" if word == "hundred" and next_word in TEENS + TENS else NUMBERS[word]


def spelled_digits(text: str) -> Iterator[Edit]:
    """Convert number words to digits and remove the separators between them."""
    text = _lowercase_preserving_length(text)
    for run in _NAMED_DIGITS.finditer(text):
        if run[0] in AMBIGUOUS_DIGITS:
            continue
        cursor = run.start()
        for match, next_match in pairwise(
            [*_NAMED_DIGIT.finditer(text, *run.span()), None]
        ):
            if cursor < match.start():
                yield Edit(cursor, match.start(), "")
            digits = _number_word_to_digits(match[2], next_match and next_match[0])
            yield Edit(*match.span(), digits * REPEAT_WORDS.get(match[1], 1))
            cursor = match.end()


def plus_signs(text: str) -> Iterator[Edit]:
    """Replace "plus" before a digit with the "+" prefix of a phone number."""
    return (
        Edit(*match.span(), "+")
        for match in _PLUS.finditer(_lowercase_preserving_length(text))
    )


# Order matters: `at_signs` needs dots still obfuscated; `plus_signs` needs digits converted.
TRANSDUCERS = (
    escapes,
    homoglyphs,
    spaced_characters,
    spaced_dots,
    at_signs,
    dots,
    spelled_digits,
    plus_signs,
)


class Rewrite:
    """One transducer's output, aligned with its input."""

    def __init__(self, source: str, edits: Iterable[Edit]):
        self._edits = list(edits)
        self._starts = []
        parts, source_offset, output_offset = [], 0, 0
        for start, end, replacement in self._edits:
            self._starts.append(output_offset + start - source_offset)
            parts += [source[source_offset:start], replacement]
            source_offset = end
            output_offset = self._starts[-1] + len(replacement)
        self.text = "".join(parts) + source[source_offset:]

    def origin(self, position: int) -> tuple[int, int]:
        """Return the input range that produced the output character at `position`."""
        index = bisect_right(self._starts, position) - 1
        if index >= 0:
            edit = self._edits[index]
            offset = position - self._starts[index]
            if offset < len(edit.replacement) != edit.end - edit.start:
                return edit.start, edit.end
            position = edit.end + offset - len(edit.replacement)
        return position, position + 1


class NormalisedText(NamedTuple):
    text: str
    steps: list[Rewrite]

    def source_range(self, start: int, end: int) -> tuple[int, int]:
        """Map a non-empty normalised range to the smallest source range that produced it."""
        for step in reversed(self.steps):
            start = step.origin(start)[0]
            end = step.origin(end - 1)[1]
        return start, end


def normalise(text: str) -> NormalisedText:
    steps = []
    for transducer in TRANSDUCERS:
        steps.append(Rewrite(text, transducer(text)))
        text = steps[-1].text
    return NormalisedText(text, steps)

"""PII detection and redaction for email addresses, IP addresses, card numbers and phone numbers.

`identifiers` matches their plain formats. `transducers` reverses common obfuscations (escapes,
homoglyphs, spaced-out characters, spelled-out numbers, "at" and "dot") while tracking offsets, so
that matches in the normalised text can be redacted from the original.
"""

from pyspark.sql import DataFrame

from cupel.llm.pii.identifiers import KINDS, find_identifiers
from cupel.llm.pii.transducers import normalise
from cupel.llm.workers import apply_text_udf

SPANS_SCHEMA = (
    "array<struct<kind string, start int, end int, value string, disguised boolean>>"
)


def find_spans(text: str) -> list[tuple[str, int, int, str, bool]]:
    """Return the PII spans found in the original text and in its normalised form."""
    spans = {
        span: (text[span.start : span.end], False) for span in find_identifiers(text)
    }
    normalised = normalise(text)
    if normalised.text != text:
        for kind, start, end in find_identifiers(normalised.text):
            source_span = (kind, *normalised.source_range(start, end))
            spans.setdefault(source_span, (normalised.text[start:end], True))
    sorted_spans = sorted(spans, key=lambda span: (KINDS.index(span[0]), *span[1:]))
    return [(*span, *spans[span]) for span in sorted_spans]


def _redact_text(text: str) -> str:
    parts, cursor = [], 0
    for kind, start, end, _, _ in sorted(
        find_spans(text), key=lambda span: (span[1], -span[2])
    ):
        if start >= cursor:
            parts += [text[cursor:start], f"[{kind.upper()}]"]
        cursor = max(cursor, end)
    return "".join(parts) + text[cursor:]


def find_personal_data(documents: DataFrame, text_column: str = "text") -> DataFrame:
    """Add a `personal_data` column with the PII spans in each full text. Does not shuffle.

    Each span has a `kind`, `start` and exclusive `end` offsets in code points of the original text,
    a deobfuscated `value` and a `disguised` flag. Spans are sorted by kind in `KINDS` order, then
    by position. Normalisation only adds spans, so an obfuscated span may overlap a plain one.
    Null or empty text has no spans, duplicate rows get identical spans, and empty input returns no
    rows. An existing `personal_data` column is overwritten; all other columns are preserved.
    """
    spans = apply_text_udf(documents, find_spans, SPANS_SCHEMA, text_column)
    return documents.withColumn("personal_data", spans)


def redact_personal_data(documents: DataFrame, text_column: str = "text") -> DataFrame:
    """Replace each PII span with a placeholder such as "[EMAIL]". Null text becomes empty.

    Overlapping spans are merged and labelled with the kind of the span that starts first.
    """
    redacted = apply_text_udf(documents, _redact_text, "string", text_column)
    return documents.withColumn(text_column, redacted)

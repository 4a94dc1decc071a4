"""Tests for PII detection and redaction. All addresses and numbers are synthetic."""

import re
import time
from hashlib import sha256

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from cupel.llm import queries
from cupel.llm.pii import find_personal_data, find_spans, redact_personal_data
from cupel.llm.pii.transducers import Edit, Rewrite
from tests.helpers import assert_rows
from tests.llm.rows import (
    assert_columns_preserved,
    documents,
    read_source_rows,
    with_conflicting_columns,
)


def extract_digits(match):
    return [int(digit) for digit in re.findall("[0-9]", match)]


def passes_luhn(digits):
    weighted = (digit * (1 + i % 2) for i, digit in enumerate(reversed(digits)))
    return sum(value - 9 * (value > 9) for value in weighted) % 10 == 0


# Reference regex and validator for each PII type, not optimized for speed.
REFERENCE_DETECTORS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda match: True),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda match: max(map(int, match.split("."))) <= 255,
    ),
    "card": (
        r"[0-9]([ -]?[0-9])+",
        lambda match: 13 <= len(extract_digits(match)) <= 19
        and passes_luhn(extract_digits(match)),
    ),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda match: 9 <= len(extract_digits(match)) <= 15,
    ),
}


def find_reference_spans(text):
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_DETECTORS.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]


TEXT_FRAGMENTS = [
    *"a@.-+ (é😀01",
    "25",
    "300",
    "1.2",
    "b.c",
    "4111111111111111",
    "5550100",
    " at ",
    " two ",
]


@settings(deadline=None, max_examples=1500, database=None)
@given(st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=25).map("".join))
def test_unobfuscated_spans_match_reference_detectors(text):
    assert [
        span[:3] for span in find_spans(text) if not span[4]
    ] == find_reference_spans(text)


OBFUSCATION_CASES = {
    "jo [at] example [dot] org": ("email", "jo@example.org"),
    "jo(AT)example.org": ("email", "jo@example.org"),
    "jo dot doe at mail dot example dot com": ("email", "jo.doe@mail.example.com"),
    "jo77 at example.com": ("email", "jo77@example.com"),
    "jo @ example.com": ("email", "jo@example.com"),
    "ana arroba ejemplo punto es": ("email", "ana@ejemplo.es"),
    "ｊｏ＠ex\N{ZERO WIDTH SPACE}\N{CYRILLIC SMALL LETTER A}mple．com": (
        "email",
        "jo@example.com",
    ),
    "192[.]0[.]2[.]17": ("ip", "192.0.2.17"),
    "One Nine Two dot zero dot two dot 17": ("ip", "192.0.2.17"),
    "four one one one 1111 𝟙𝟙𝟙𝟙 ١١١١": ("card", "4111 1111 1111 1111"),
    "plus one, triple five, double five five-oh-one-oh-oh": ("phone", "+15555550100"),
    "&#106;o&#x40;example&period;org": ("email", "jo@example.org"),
    "jo%40example.org": ("email", "jo@example.org"),
    "j o @ e x a m p l e . o r g": ("email", "jo@example.org"),
    "1 9 2 . 0 . 2 . 1 7": ("ip", "192.0.2.17"),
    "jo . doe @ example . org": ("email", "jo.doe@example.org"),
    "j\N{COMBINING LOW LINE}o@exa\N{COMBINING LOW LINE}mple.org": (
        "email",
        "jo@example.org",
    ),
    "1\N{COMBINING ENCLOSING KEYCAP}❾②.0.2.17": ("ip", "192.0.2.17"),
    "one hundred ninety-two dot zero dot twenty dot seventeen": ("ip", "192.0.20.17"),
    "plus forty-four eight hundred fifty oh one twelve": ("phone", "+448500112"),
    "+49 drei null eins zwei drei vier fünf sechs": ("phone", "+49 30123456"),
}


@pytest.mark.parametrize("written", OBFUSCATION_CASES)
def test_obfuscated_pii_maps_to_original_offsets(written):
    prefix = "İ😀\N{SOFT HYPHEN} seven sisters wrote: "
    ((kind, start, end, value, is_obfuscated),) = find_spans(
        f"{prefix}{written}; the end"
    )
    assert (kind, value, is_obfuscated) == (*OBFUSCATION_CASES[written], True)
    assert (start, end) == (len(prefix), len(prefix) + len(written))


@pytest.mark.parametrize(
    "text",
    [
        "Read more at example.org or meet us at noon. On the dot please.",
        "Twenty-one of a hundred , or 40% , chose a b c d e f g . I think so & said it .",
        "We met at noon . It was late , about 10 . 20 . 30 . 40 .",
        "Look at the dot product of one and two, un peu.",
        "Someone phoned: version 1.2.3 has 4111111111111112 bytes, at 999.1.1.1",
    ],
)
def test_ordinary_prose_has_no_false_positives(text):
    assert find_spans(text) == []


def test_plain_span_inside_obfuscated_span_is_also_reported():
    assert [span[:3] for span in find_spans("jo dot doe@example.com")] == [
        ("email", 0, 22),
        ("email", 7, 22),
    ]


def test_rewrite_tracks_original_offsets():
    edits = [Edit(0, 1, ""), Edit(2, 4, ""), Edit(4, 6, "XYZ"), Edit(7, 8, "")]
    rewrite = Rewrite("ab--cdef", edits)
    assert rewrite.text == "bXYZe"
    assert list(map(rewrite.origin, range(5))) == [
        (1, 2),
        (4, 6),
        (4, 6),
        (4, 6),
        (6, 7),
    ]


@pytest.mark.parametrize(
    "piece", [*"a1 а", "a@", "1.", "+1(", "one ", "a dot ", "a at ", "a @ b . "]
)
def test_detects_pii_after_long_repeated_prefix_in_linear_time(piece):
    text = piece * 100_000 + "; jo@example.com"
    start_time = time.process_time()
    assert ("email", len(text) - 14, len(text), "jo@example.com", False) in find_spans(
        text
    )
    assert time.process_time() - start_time < 10


def test_edge_case_rows(spark):
    text = "😀 jo dot doe@example.com, +1 (555) 010-0199 and 10.0.0.1"
    docs_df = documents(spark, [(1, None), (2, ""), (None, text), (None, text)])
    span_counts_df = find_personal_data(docs_df).select(
        "doc_id", F.size("personal_data")
    )
    assert_rows(span_counts_df, [(1, 0), (2, 0), (None, 4), (None, 4)])
    redacted = "😀 [EMAIL], [PHONE] and [IP]"
    assert_rows(
        redact_personal_data(docs_df),
        [(1, ""), (2, ""), (None, redacted), (None, redacted)],
    )


def test_redaction_handles_invalid_utf8(spark):
    docs_df = spark.range(1).select(
        F.lit(b"\xff jo@example.com").cast("string").alias("text")
    )
    assert (
        redact_personal_data(docs_df).first().text
        == "\N{REPLACEMENT CHARACTER} [EMAIL]"
    )


def test_empty_input_and_conflicting_columns(spark):
    assert find_personal_data(documents(spark, [])).collect() == []
    assert_columns_preserved(
        find_personal_data(with_conflicting_columns(documents(spark, [(1, "x")])))
    )


def test_query_counts_and_hashes_unobfuscated_spans(spark, source_dir):
    expected = []
    for doc_id, text in read_source_rows(source_dir, "documents", "doc_id", "text"):
        spans = find_reference_spans(text or "")
        serialized = ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)
        counts = [
            sum(span[0] == kind for span in spans) for kind in REFERENCE_DETECTORS
        ]
        expected.append(
            (doc_id, *counts, sha256(serialized.encode()).hexdigest(), serialized, 0)
        )
    assert_rows(queries.personal_data(spark, source_dir), expected)

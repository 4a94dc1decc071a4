import json
import random
import re
from datetime import date, datetime
from decimal import Decimal
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from cupel.functions import aggregates, dates, labels, numbers, payloads, text
from cupel.sources.files import flatten_json_objects


@pytest.fixture
def check(spark):
    """Assert that a single-column function maps each input to its expected output."""

    def assert_cases(function, cases, data_type="string"):
        df = spark.createDataFrame([(value,) for value in cases], f"value {data_type}")
        results = [row[0] for row in df.select(function("value")).collect()]
        assert dict(zip(cases, results)) == cases

    return assert_cases


def test_title_case_starts_a_word_after_any_non_letter(check):
    rng = random.Random(1)
    texts = ["".join(rng.choices("aÑé  '-2\t\n$\\😀Ж", k=12)) for _ in range(200)]
    cases = {
        value: re.sub(r"[^\W\d_]+", lambda match: match[0].capitalize(), value)
        for value in texts
    }
    check(
        text.title_case,
        cases | {"PAÑO d'agua 2x1": "Paño D'Agua 2X1", "": "", None: None},
    )


def test_title_case_can_keep_digits_inside_words(check):
    check(lambda value: text.title_case(value, True), {"coin-X2GO 3D": "Coin-X2go 3d"})


def test_only_spaces_are_trimmed_and_collapsed(check):
    check(text.squeeze_spaces, {"  a   b ": "a b", "   ": None, "\ta\t\tb": "\ta\t\tb"})


def test_email_format_validation(check):
    # Synthetic addresses.
    valid = ["a@b.c", "a.b@c.d.e"]
    invalid = [
        "a@b",
        "@b.c",
        "a@@b.c",
        "a@b..c",
        "a@.b.c",
        "a@b.c.",
        "a b@c.d",
        "a@b.c@d.e",
        "",
    ]
    check(text.is_email, dict.fromkeys(valid, True) | dict.fromkeys(invalid, False))


def test_contains_text_matches_literally(check):
    check(
        lambda value: text.contains_text(value, " 5%. "),
        {"A5%.": True, "55a": False, None: False},
    )


def test_read_double_accepts_only_finite_decimal_numbers(check):
    valid = {" -1.5 ": -1.5, "3e-07": 3e-07, "+2.": 2.0, ".5": 0.5}
    invalid = [
        "NaN",
        "Infinity",
        "1e999",
        "1d",
        "0x1p3",
        "12,5",
        "",
        "n/a",
        "1\n",
        None,
    ]
    check(numbers.read_double, valid | dict.fromkeys(invalid))


def test_read_integer_rejects_fractions_and_overflow(check):
    check(
        numbers.read_integer,
        {"-7": -7, " 12 ": 12, "1.5": None, "3000000000": None, "": None},
    )


def test_parse_decimal_never_rounds(check):
    valid = {"-5.00": Decimal(-5), " 999999999.9999 ": Decimal("999999999.9999")}
    invalid = ["1.23456", "1234567890", "1.", ".5", "+1", "1e2", "12,50", "١٢"]
    check(
        lambda value: numbers.parse_decimal(value, 13, 4),
        valid | dict.fromkeys(invalid),
    )


def test_read_whole_number(check):
    check(
        numbers.read_whole_number, {"2.0": 2, " -3 ": -3, "1.5": None, "2.00000": None}
    )


def _round_half_away_from_zero(value: Fraction, scale: int) -> Decimal:
    unscaled = int(abs(value) * 10**scale + Fraction(1, 2))
    return Decimal(unscaled if value >= 0 else -unscaled).scaleb(-scale)


def test_rounded_quotient_avoids_double_rounding(spark):
    rng = random.Random(2)
    pairs = [
        (rng.randint(-(10**14), 10**14), rng.randint(10**3, 10**14)) for _ in range(300)
    ]
    # Exact midpoints, and a quotient just below a midpoint that double rounding would round up.
    pairs += [(1, 2 * 10**12), (-1, 2 * 10**12), (10**5, 2 * 10**17 + 1)]
    df = spark.createDataFrame(
        [[Decimal(operand).scaleb(-6) for operand in pair] for pair in pairs],
        "a decimal(18,6), b decimal(18,6)",
    )
    actual = [
        row[0]
        for row in df.select(numbers.rounded_quotient("a", "b", 24, 12)).collect()
    ]
    assert actual == [_round_half_away_from_zero(Fraction(*pair), 12) for pair in pairs]


def test_rounded_quotient_is_null_on_division_by_zero_or_overflow(check):
    cases = {
        Decimal(0): None,
        Decimal("0.01"): None,
        Decimal(8): Decimal("0.13"),
        None: None,
    }
    numerator = F.lit(Decimal(1))
    check(
        lambda value: numbers.rounded_quotient(numerator, value, 4, 2),
        cases,
        "decimal(9,2)",
    )


def test_rounded_ratio_of_counts(check):
    cases = {14: Decimal("0.9286"), 20000: Decimal("0.0007"), 0: None, None: None}
    check(lambda total: numbers.rounded_ratio(F.lit(13), total, 5, 4), cases, "int")


def test_mixed_date_formats_prefer_month_first(check):
    valid = {
        "2024-01-15": date(2024, 1, 15),
        "2024/02/29": date(2024, 2, 29),
        "02/03/2024": date(2024, 2, 3),
        "15/01/2024": date(2024, 1, 15),
    }
    invalid = [
        "2023-02-29",
        "31/31/2024",
        "2024-1-5",
        "2024-01-15T00",
        "0000-01-01",
        "2024",
        "",
    ]
    check(
        lambda value: dates.parse_date(value, dates.MIXED_DATE_FORMATS),
        valid | dict.fromkeys(invalid),
    )


def test_read_minute_requires_valid_timestamp_in_exact_format(check):
    invalid = [
        "2025-03-30T24:00",
        "2025-02-30T01:00",
        "2025-03-30 01:00",
        "2025-03-30T01:00:00",
    ]
    valid = {"2025-03-30T02:30": datetime(2025, 3, 30, 2, 30)}
    check(dates.read_minute, valid | dict.fromkeys(invalid))


@pytest.mark.parametrize("zone", ["UTC", "Europe/Madrid", "Asia/Kathmandu"])
def test_time_functions_are_independent_of_session_time_zone(spark, zone):
    session = spark.newSession()
    session.conf.set("spark.sql.session.timeZone", zone)
    # This time falls in Madrid's daylight saving gap.
    timestamp = dates.time_literal(datetime(2025, 3, 30, 2, 30, 5, 120000))
    cases = [
        (dates.start_of_hour(timestamp), datetime(2025, 3, 30, 2)),
        (dates.start_of_hour(timestamp, 3), datetime(2025, 3, 29, 23)),
        (dates.hour_key(timestamp), 2025033002),
        (dates.from_hour_key(F.lit(2025033002)), datetime(2025, 3, 30, 2)),
        (dates.format_to_minute(timestamp), "2025-03-30 02:30"),
        (dates.format_to_microsecond(timestamp), "2025-03-30T02:30:05.120000"),
        (
            dates.format_to_microsecond(dates.start_of_day(timestamp)),
            "2025-03-30T00:00:00.000000",
        ),
        (dates.date_of(dates.local_time(timestamp)), date(2025, 3, 29)),
        (
            dates.from_epoch_seconds(F.lit(9_999_999_999)),
            datetime(2286, 11, 20, 17, 46, 39),
        ),
        (dates.spanish_day_name(timestamp), "Domingo"),
        (dates.english_day_name(timestamp), "Sunday"),
    ]
    columns, expected = zip(*cases)
    assert tuple(session.range(1).select(*columns).first()) == expected


def test_band_upper_bounds_can_be_exclusive_or_inclusive(check):
    bounds = {"low": 2, "mid": 5}
    check(
        labels.Bands(bounds, "high").of,
        {1.99: "low", 2.0: "mid", None: "high"},
        "double",
    )
    check(
        labels.Bands(bounds, "high", inclusive=True).of,
        {2.0: "low", 5.1: "high"},
        "double",
    )


def test_is_valid_json_validates_entire_document(check):
    # Synthetic documents, deliberately malformed.
    malformed = [
        '{"a":1',
        '{"a":1} x',
        '{"a":1}]',
        '{"a":{"b":2,},"c":3}',
        "[1,tru]",
        "1,2",
        "",
        None,
    ]
    malformed += ['{"a":1},null] junk', '{"a":1},0]']
    valid = dict.fromkeys(['{"a":[1,{"b":null}]}', " [] \n", '"text"'], True)
    check(
        payloads.is_valid_json, valid | dict.fromkeys([*malformed, '{"a":NaN}'], False)
    )


def test_parse_json_rejects_truncated_documents_and_trailing_data(check):
    document = (
        '{"a":"x","n":-1.5e3,"o":{"list":[null,2],"flag":false},"skipped":{"on":true}}'
    )
    truncated = [document[:length] for length in range(len(document))]
    with_trailing_data = [
        document + suffix for suffix in ("}", "]", " x", "{}", ",null] junk")
    ]
    schema = "a string, n string, o struct<list array<string>, flag string>"
    check(
        lambda value: payloads.parse_json(value, schema).a,
        {document: "x"} | dict.fromkeys(truncated + with_trailing_data),
    )


def test_json_type_mismatch_nulls_only_affected_field(check):
    schema = "a struct<b string>, c array<string>"
    cases = {
        '{"a":"flat","c":[1,"2",null,{"x":3}]}': (None, ["1", "2", None, '{"x":3}'])
    }
    check(lambda value: payloads.parse_json_strict(value, schema), cases)


def test_flatten_json_objects_preserves_raw_values(check):
    note = '"x": 1'
    page = f'{{"list": [{{"note":{json.dumps(note)}, "at": {{"x" : 0.00050}}}}, 7]}}'
    cases = {
        page: [{"note": note, "at.x": "0.00050"}, {}],
        page[:-1]: [],
        "[]": [],
        None: [],
    }
    check(lambda value: flatten_json_objects(value, "list", "at"), cases)


def test_canonical_json_ignores_key_order_and_whitespace(check):
    canonical = '{"a":{"m":3e-07,"z":5.0},"b":"\\u00f3","c":5}'
    documents = ['{"c": 5, "b": "ó", "a": {"z": 5.00, "m": 0.0000003}}', canonical]
    check(
        payloads.canonical_json,
        dict.fromkeys(documents, canonical) | {"{": None, "[NaN]": None},
    )


def test_mean_just_below_midpoint_rounds_down(spark):
    share = (
        F.when(F.col("id") < 50_000, Decimal("0.0001"))
        .otherwise(0)
        .cast("decimal(5,4)")
    )
    assert (
        spark.range(100_001).agg(aggregates.rounded_mean(share, 5, 4)).first()[0] == 0
    )
    assert spark.range(100_000).agg(aggregates.rounded_mean(share, 5, 4)).first()[0] > 0


def test_aggregates(spark):
    df = spark.createDataFrame(
        [("b", 3, 0.1, True), ("a", 3, 0.1, None), (None, 9, 0.1, False)],
        "name string, n int, x double, flag boolean",
    )
    result_df = df.agg(
        aggregates.value_with_max_score("name", "n"),
        aggregates.sample_stddev("x"),
        aggregates.share_of("flag"),
        aggregates.sum_if(F.col("n") > 10, "n"),
    )
    assert tuple(result_df.first()) == ("a", 0.0, 0.5, 0)

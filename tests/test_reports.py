"""Tests for catalogue and event reports with nulls, NaN and ties."""

from datetime import date, datetime
from decimal import Decimal

import pytest

from cupel.functions.labels import Bands
from cupel.plans.catalog import reports
from cupel.plans.events.reports import daily_activity
from tests.helpers import assert_rows

NAN, INFINITY = float("nan"), float("inf")


@pytest.fixture(scope="module")
def products(spark):
    parts = [
        (1, "Red bolt", "A", 5.0),
        (2, "red nut", "A", 5.0),
        (3, "blue nut", "A", NAN),
        (4, None, None, -1.0),
        (5, "red gear", None, INFINITY),
        (6, "red cog", "B", 9.0),
    ]
    schema = "p_partkey bigint, p_name string, p_type string, p_retailprice double"
    return reports.select_products(spark.createDataFrame(parts, schema))


def test_category_share_denominator_includes_small_categories(products):
    assert_rows(
        reports.category_profile(products, more_than=1),
        [
            ("A", 3, Decimal(50), 5.0, 5.0, 5.0),
            (None, 2, Decimal("33.33"), -1.0, -1.0, -1.0),
        ],
    )


def test_top_products_includes_best_sellers_missing_from_catalogue(spark, products):
    rows = [(99, 4.0), (1, 4.0), (1, NAN), (2, None), (None, 50.0)]
    line_items_df = spark.createDataFrame(rows, "l_partkey bigint, l_quantity double")
    assert_rows(
        reports.top_products(products, line_items_df, dearest=1),
        [
            ("units", 1, "A", 1, 4.0),
            ("units", 99, None, 2, 4.0),
            ("price", 1, "A", 1, 5.0),
            ("price", 4, None, 1, -1.0),
            ("price", 6, "B", 1, 9.0),
        ],
    )


def test_search_products_combines_criteria(products):
    def search_ids(**criteria):
        return [
            row.product_id
            for row in reports.search_products(products, **criteria).collect()
        ]

    assert search_ids(text="RED") == [6, 1, 2, 5]
    assert search_ids(text="red", categories=["A", "C"]) == [1, 2]
    assert search_ids(prices=(-1, 5)) == [1, 2, 4]


def test_outliers_are_rejected_unless_inliers_are_constant(spark):
    values_by_type = {
        " Quake": [10.0, 20.0, 30.0, 50.0, 500.0, -1.0, NAN],
        " ": [5.0] * 4 + [900.0],
    }
    rows = [
        (datetime(2024, 1, 1, 9 - index % 2), 1, event_type, value)
        for event_type, values in values_by_type.items()
        for index, value in enumerate([*values, None])
    ]
    events_df = spark.createDataFrame(
        [*rows, (None, 2, "quake", 1e6)],
        "ts timestamp_ntz, user_id bigint, event_type string, value double",
    )
    assert_rows(
        daily_activity(events_df),
        [
            (date(2024, 1, 1), "quake", 8, 1, 8, 4, 1, 2, 1, 27.5, 50.0),
            (date(2024, 1, 1), "sin dato", 6, 1, 8, 1, 4, 0, 1, 184.0, 900.0),
        ],
    )


def test_price_band_counts_sum_to_category_totals(products):
    bands_df = reports.price_bands(products, Bands({"low": 9}, "high"))
    expected = [("A", "low", 2), ("A", "sin precio", 1), ("B", "high", 1)]
    expected += [(None, "low", 1), (None, "sin precio", 1)]
    assert_rows(bands_df.select("category", "band", "products"), expected)


@pytest.mark.parametrize(
    "floor, prefix, found",
    [
        (-2, None, [6, 1, 2, 4]),
        (5, None, [6]),
        (-2, "red", [6, 2]),
        (-2, "r_d%", []),
        (-2, "", [6, 1, 2]),
    ],
)
def test_search_uses_exclusive_price_floor_and_literal_prefix(
    products, floor, prefix, found
):
    matches_df = reports.rank_matching_products(products, floor, prefix)
    assert_rows(matches_df.select("position", "product_id"), enumerate(found, 1))

"""Check that `assert_rows`, which the other tests rely on, detects row and value mismatches."""

import pytest

from tests.helpers import assert_rows

ROWS = [(1, "a", 0.5), (1, "a", 0.5), (2, None, None)]


@pytest.fixture(scope="module")
def frame(spark):
    return spark.createDataFrame(ROWS, "id int, name string, share double")


def test_assert_rows_ignores_row_order_and_floating_point_noise(frame):
    assert_rows(frame, [(2, None, None), (1, "a", 0.5 + 1e-15), (1, "a", 0.5)])


@pytest.mark.parametrize(
    "other",
    [
        ROWS[1:],
        [*ROWS, ROWS[2]],
        [*ROWS[:2], (2, "", None)],
        [*ROWS[:2], (2, None, 0.0)],
        [(1, "a", 0.500001), *ROWS[1:]],
    ],
)
def test_assert_rows_fails_on_row_or_value_mismatch(frame, other):
    with pytest.raises(AssertionError):
        assert_rows(frame, other)

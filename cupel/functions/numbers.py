"""Numeric parsing, exact rounding and null-on-zero division."""

import math
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from cupel.functions.columns import ColumnOrName, as_column

# Validate before casting: Spark also accepts `1d`, `0x1p3` and `NaN`, and failed casts are slow.
NUMBER_PATTERN = r"^ *+[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d{1,3})? *\z"
INTEGER = r"^ *+-?\d{1,18} *\z"


def finite(value: ColumnOrName) -> Column:
    """Replace NaN and infinities with null. Apply before comparing: in Spark, NaN > 0 is true."""
    return F.when(F.abs(value) < math.inf, as_column(value))


def _cast_if_matches(
    text: ColumnOrName, pattern: str, data_type: str | DecimalType
) -> Column:
    text = as_column(text)
    return F.when(text.rlike(pattern), text.try_cast(data_type))


def read_double(text: ColumnOrName) -> Column:
    """Parse a finite double in decimal or scientific notation."""
    value = _cast_if_matches(text, NUMBER_PATTERN, "double")
    return F.nullif(F.nullif(value, F.lit(math.inf)), F.lit(-math.inf))


def read_integer(text: ColumnOrName, data_type: str = "int") -> Column:
    """Parse digits with an optional minus sign; null if the value overflows `data_type`."""
    return _cast_if_matches(text, INTEGER, data_type)


def parse_decimal(text: ColumnOrName, precision: int, scale: int) -> Column:
    """Parse a plain decimal only if it fits the type without rounding, as required for money."""
    fraction = rf"(?:\.\d{{1,{scale}}})?" if scale else ""
    pattern = rf"^ *+-?\d{{1,{max(precision - scale, 1)}}}{fraction} *\z"
    return _cast_if_matches(text, pattern, DecimalType(precision, scale))


def parse_rounded_decimal(text: ColumnOrName, precision: int, scale: int) -> Column:
    """Parse a number, rounding half up to `scale` decimal places."""
    return _cast_if_matches(text, NUMBER_PATTERN, DecimalType(precision, scale))


def read_whole_number(text: ColumnOrName) -> Column:
    """Parse an integer of up to nine digits, accepting spreadsheet-style values such as `2.0`."""
    return _cast_if_matches(text, r"^ *+-?\d{1,9}(?:\.0{1,4})? *\z", "double").cast(
        "int"
    )


def read_boolean(text: ColumnOrName) -> Column:
    """Parse `true`, `false` and their common variants (`t`, `yes`, `1`), ignoring case."""
    return as_column(text).try_cast("boolean")


def clamp(value: ColumnOrName, low: float, high: float) -> Column:
    value = as_column(value)
    return F.when(value < low, low).when(value > high, high).otherwise(value)


def percent(part: ColumnOrName, total: ColumnOrName) -> Column:
    """Return `part` as an unrounded percentage of `total`, or null if `total` is zero."""
    return F.try_divide(as_column(part) * 100.0, total)


def rounded_ratio(
    count: ColumnOrName, total: ColumnOrName, precision: int, scale: int
) -> Column:
    """Divide two non-negative counts and round half up, using fast 64-bit integer arithmetic."""
    count = as_column(count).cast("bigint")
    total = as_column(total).cast("bigint")
    unscaled = F.call_function(
        "div", count * (2 * 10**scale) + total, F.when(total > 0, total * 2)
    )
    return _unscaled_to_decimal(unscaled, precision, scale)


def rounded_quotient(
    dividend: ColumnOrName, divisor: ColumnOrName, precision: int, scale: int
) -> Column:
    """Divide a decimal by a positive number, rounding the exact quotient half away from zero.

    Spark's decimal division already rounds, so rounding again can be off by one in the last
    place. Subtracting the remainder first makes the division exact and avoids double rounding.
    Returns null on division by zero or overflow.
    """
    dividend = as_column(dividend)
    divisor = as_column(divisor)
    numerator = F.try_add(
        F.try_multiply(F.abs(dividend), F.lit(Decimal(2 * 10**scale))), divisor
    )
    unscaled = F.try_divide(numerator - F.try_mod(numerator, divisor * 2), divisor * 2)
    return _unscaled_to_decimal(
        unscaled * F.when(dividend < 0, -1).otherwise(1), precision, scale
    )


def _unscaled_to_decimal(unscaled: Column, precision: int, scale: int) -> Column:
    unit = F.lit(Decimal(1).scaleb(-scale))
    return (unscaled.try_cast(DecimalType(precision, 0)) * unit).cast(
        DecimalType(precision, scale)
    )

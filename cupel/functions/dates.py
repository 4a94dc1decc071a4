"""Parse, truncate and format dates and timestamps.

Timestamps are `timestamp_ntz` values in UTC. Nothing here depends on the session time zone.
"""

import re
from collections.abc import Sequence
from datetime import UTC, date, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

from cupel.functions.columns import ColumnOrName, as_column

EPOCH = datetime(1970, 1, 1)
ISO_DATE = "yyyy-MM-dd"
# Point-of-sale date formats, in the order they are tried. Ambiguous dates parse as month-first.
MIXED_DATE_FORMATS = (ISO_DATE, "yyyy/MM/dd", "MM/dd/yyyy", "dd/MM/yyyy")

LOCAL_ZONE = "America/Argentina/Buenos_Aires"
# Spanish day names, Monday to Sunday.
SPANISH_DAYS = (
    "Lunes",
    "Martes",
    "Miércoles",
    "Jueves",
    "Viernes",
    "Sábado",
    "Domingo",
)


def _matches_date_format(text: Column, fmt: str) -> Column:
    pattern = re.sub("[yMdHm]", r"\\d", re.escape(fmt).replace("yyyy", "(?!0000)yyyy"))
    return text.rlike(rf"^{pattern}\z")


def parse_date(text: ColumnOrName, formats: Sequence[str] = (ISO_DATE,)) -> Column:
    """Parse with the first numeric format that matches the whole string and gives a valid date."""
    text = as_column(text)

    def try_parse(fmt: str) -> Column:
        parsed = text.try_cast("date") if fmt == ISO_DATE else F.try_to_date(text, fmt)
        return F.when(_matches_date_format(text, fmt), parsed)

    return F.coalesce(*map(try_parse, formats))


def read_minute(text: ColumnOrName, separator: str = "T") -> Column:
    """Parse a `yyyy-MM-dd<separator>HH:mm` timestamp, returning null if it is invalid."""
    text = as_column(text)
    return F.when(
        _matches_date_format(text, f"{ISO_DATE}{separator}HH:mm"),
        text.try_cast("timestamp_ntz"),
    )


def date_literal(day: date) -> Column:
    return F.lit(day.isoformat()).cast("date")


def time_literal(timestamp: datetime | None) -> Column:
    """Return a `timestamp_ntz` literal in UTC. A naive `timestamp` is assumed to be UTC."""
    if timestamp is not None and timestamp.tzinfo is not None:
        timestamp = timestamp.astimezone(UTC).replace(tzinfo=None)
    return F.lit(timestamp and timestamp.isoformat()).cast("timestamp_ntz")


def from_epoch_seconds(seconds: ColumnOrName) -> Column:
    return F.timestamp_add("SECOND", seconds, time_literal(EPOCH))


def seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the exact elapsed seconds, including the fractional part.

    Avoids Spark's `timestamp_diff`, which would apply the session time zone.
    """
    return (
        (as_column(end) - as_column(start))
        .cast("interval second")
        .cast("decimal(24,6)")
    )


def date_of(timestamp: ColumnOrName) -> Column:
    return as_column(timestamp).cast("date")


def start_of_day(timestamp: ColumnOrName) -> Column:
    return date_of(timestamp).cast("timestamp_ntz")


def start_of_hour(timestamp: ColumnOrName, hours_back: int = 0) -> Column:
    return F.timestamp_add(
        "HOUR", F.hour(timestamp) - hours_back, start_of_day(timestamp)
    )


def format_to_minute(timestamp: ColumnOrName) -> Column:
    """Format a timestamp as `yyyy-MM-dd HH:mm`."""
    return as_column(timestamp).cast("string").substr(1, 16)


def format_to_microsecond(timestamp: ColumnOrName) -> Column:
    """Format a timestamp as `yyyy-MM-ddTHH:mm:ss.SSSSSS` so the strings sort chronologically."""
    text = F.translate(as_column(timestamp).cast("string"), " ", "T")
    return F.concat(text.substr(1, 19), F.lit("."), F.rpad(text.substr(21, 6), 6, "0"))


def local_time(timestamp: ColumnOrName, zone: str = LOCAL_ZONE) -> Column:
    return F.convert_timezone(F.lit("UTC"), F.lit(zone), timestamp)


def date_key(day: ColumnOrName) -> Column:
    """Convert a date to an integer key in yyyyMMdd format."""
    return F.year(day) * 10000 + F.month(day) * 100 + F.dayofmonth(day)


def hour_key(timestamp: ColumnOrName) -> Column:
    """Convert a timestamp to an integer key in yyyyMMddHH format."""
    return date_key(timestamp).cast("bigint") * 100 + F.hour(timestamp)


def from_hour_key(key: ColumnOrName) -> Column:
    return F.to_timestamp_ntz(
        F.lpad(as_column(key).cast("string"), 10, "0"), F.lit("yyyyMMddHH")
    )


def iso_weekday(day: ColumnOrName) -> Column:
    """Return the ISO weekday number (Monday = 1, Sunday = 7)."""
    return F.weekday(day) + 1


def is_weekend(day: ColumnOrName) -> Column:
    return iso_weekday(day) >= 6


def english_day_name(day: ColumnOrName) -> Column:
    return F.date_format(date_of(day), "EEEE")


def english_month_name(day: ColumnOrName) -> Column:
    return F.date_format(date_of(day), "MMMM")


def spanish_day_name(day: ColumnOrName) -> Column:
    return F.get(F.lit(list(SPANISH_DAYS)), F.weekday(day))

"""String cleaning and validation. Trimming removes spaces only, not tabs or line breaks."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from cupel.functions.columns import ColumnOrName, as_column, holds

EMAIL_PATTERN = r"^[^ @]++@[^ @.]++(?:\.[^ @.]++)++\z"


def trim_to_null(text: ColumnOrName) -> Column:
    return F.nullif(F.trim(text), F.lit(""))


def squeeze_spaces(text: ColumnOrName) -> Column:
    """Collapse consecutive spaces, trim, and convert blank strings to null."""
    return trim_to_null(F.regexp_replace(text, " {2,}", " "))


def title_case(text: ColumnOrName, digits_in_words: bool = False) -> Column:
    """Convert to title case, treating non-letters as word boundaries: `d'AGUA` becomes `D'Agua`.

    With `digits_in_words`, digits are not boundaries, so `x2go` becomes `X2go`, not `X2Go`.
    """
    # `initcap` only splits words on spaces, so insert a temporary space after each separator.
    separator = r"([^\p{L}\p{Nd}])" if digits_in_words else r"(\P{L})"
    padded = F.regexp_replace(text, separator, "$1 ")
    return F.regexp_replace(F.initcap(padded), separator + " ", "$1")


def is_email(text: ColumnOrName) -> Column:
    """Check for a non-empty local part, a single `@` and a dotted domain, with no spaces."""
    return as_column(text).rlike(EMAIL_PATTERN)


def contains_text(text: ColumnOrName, substring: str) -> Column:
    """Check for the trimmed literal `substring`, ignoring case. Null text never matches."""
    return holds(F.lower(text).contains(F.lower(F.trim(F.lit(substring)))))

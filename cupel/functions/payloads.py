"""JSON payload parsing and validation.

Payload schemas declare leaf fields as strings. Quoted and unquoted numbers then parse the same
way, and an invalid value becomes null without invalidating the enclosing array or object.
"""

import json

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType

from cupel.functions.columns import ColumnOrName, holds


def _parse(text: ColumnOrName, schema: str) -> Column:
    # `from_json` returns partial results for truncated input. Wrap the document in an array with a
    # trailing null: it is the second-to-last element only if it was properly terminated.
    wrapped = F.concat(F.lit("["), text, F.lit(",null]"))
    parsed = F.from_json(
        wrapped, ArrayType(DataType.fromDDL(schema)), {"allowSingleQuotes": "false"}
    )
    return F.try_element_at(parsed, F.lit(-2))


def is_valid_json(text: ColumnOrName) -> Column:
    """Check that the text is exactly one complete JSON value with no trailing content."""
    # Use the text's hash as a sentinel, since a text cannot feasibly contain its own hash. It is
    # the second array element only if the parser consumed the entire text as the first.
    sentinel = F.xxhash64(text).cast("string")
    wrapped = F.concat(F.lit("["), text, F.lit(","), sentinel, F.lit("]"))
    return holds(F.get_json_object(wrapped, "$[1]") == sentinel)


def parse_json(text: ColumnOrName, schema: str) -> Column:
    """Parse JSON in one pass, returning null if it is truncated or has trailing content.

    Fields that do not match the schema become null. Only input containing `]`, which could end
    the parse early, is validated in a second pass.
    """
    return F.when(
        ~F.contains(text, F.lit("]")) | is_valid_json(text), _parse(text, schema)
    )


def parse_json_strict(text: ColumnOrName, schema: str) -> Column:
    """Like `parse_json`, but always run the validation pass to catch mid-document errors."""
    return F.when(is_valid_json(text), _parse(text, schema))


def canonical_json(text: ColumnOrName) -> Column:
    """Canonicalise JSON with sorted keys, no whitespace, ASCII escapes and shortest-form floats.

    Two strings represent the same document if and only if their canonical forms are equal.
    Returns null for invalid JSON. Uses a Python UDF because Spark serialises `5.0` and `3e-07`
    differently, which would change every stored hash.
    """

    def reject_constant(constant: str) -> None:
        raise ValueError(f"{constant} is not JSON")

    def canonicalise(document: str | None) -> str | None:
        try:
            value = json.loads(document, parse_constant=reject_constant)
            return json.dumps(value, sort_keys=True, separators=(",", ":"))
        except (TypeError, ValueError, RecursionError):
            return None

    return F.udf(canonicalise, "string", useArrow=True)(text)

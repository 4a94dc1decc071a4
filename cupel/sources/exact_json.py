"""Parse JSON while preserving values as written, which Spark's parser does not do."""

import json
import re
from collections.abc import Iterator
from typing import Any

_SEPARATORS = re.compile(r"[\s,:]*")


class RawNumber(str):
    """A JSON number stored as its original text."""


def _reject_constant(constant: str) -> None:
    raise ValueError(f"{constant} is not JSON")


def make_decoder(**hooks: Any) -> json.JSONDecoder:
    return json.JSONDecoder(
        parse_int=RawNumber,
        parse_float=RawNumber,
        parse_constant=_reject_constant,
        **hooks,
    )


def _iter_children(
    text: str, open_offset: int, decoder: json.JSONDecoder
) -> Iterator[tuple[int, Any]]:
    """Yield `(offset, value)` for each element, or each key and value, of a valid array or object."""
    end = open_offset + 1
    while text[start := _SEPARATORS.match(text, end).end()] not in "]}":
        value, end = decoder.raw_decode(text, start)
        yield start, value


def iter_elements(text: str, listed_under: str) -> Iterator[Any]:
    """Validate the whole document, then lazily yield the elements of its array.

    The array is either the top-level value or the value of the key `listed_under`.
    """
    validator = make_decoder(object_pairs_hook=len)
    validator.decode(text)
    start = _SEPARATORS.match(text).end()
    if text[start] == "{":
        children = _iter_children(text, start, validator)
        start = {key: offset for (_, key), (offset, _) in zip(children, children)}.get(
            listed_under, start
        )
    if text[start] != "[":
        raise ValueError("expected a list of objects")
    return (element for _, element in _iter_children(text, start, make_decoder()))


def as_text(value: Any) -> str | None:
    """Return a scalar as written, or a nested value as compact JSON with minimal escaping."""
    if value is None:
        return None
    return _to_json(value) if isinstance(value, (bool, dict, list)) else str(value)


def _to_json(value: Any) -> str:
    if isinstance(value, dict):
        return (
            "{"
            + ",".join(f"{_to_json(key)}:{_to_json(value[key])}" for key in value)
            + "}"
        )
    if isinstance(value, list):
        return "[" + ",".join(map(_to_json, value)) + "]"
    if isinstance(value, RawNumber):
        return value
    return json.dumps(value, ensure_ascii=False, default=str)


def flatten_objects(
    text: str | None, listed_under: str, unfolded: str
) -> list[dict[str, str | None]]:
    """Return each element of the array at key `listed_under` as a dict of strings.

    The nested object at key `unfolded` is flattened into keys like "<unfolded>.<field>". Non-object
    elements become empty dicts, and invalid JSON returns an empty list.
    """

    def replace_lone_surrogates(value: str | None) -> str | None:
        return value and value.encode(errors="replace").decode()

    def flatten_element(element: Any) -> dict[str, str | None]:
        fields = dict(element) if isinstance(element, dict) else {}
        if isinstance(fields.get(unfolded), dict):
            fields |= {
                f"{unfolded}.{key}": value
                for key, value in fields.pop(unfolded).items()
            }
        return {
            replace_lone_surrogates(key): replace_lone_surrogates(as_text(fields[key]))
            for key in fields
        }

    try:
        document = make_decoder().decode(text or "")
        elements = document.get(listed_under) if isinstance(document, dict) else None
        return (
            list(map(flatten_element, elements)) if isinstance(elements, list) else []
        )
    except (ValueError, RecursionError):
        return []

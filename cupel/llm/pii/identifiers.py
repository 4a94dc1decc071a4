"""Patterns and validators for PII identifiers. Each search is linear in the length of the text.

For each kind, matches are leftmost and non-overlapping. A match that fails validation is dropped,
and its substrings are not retried.
"""

import re
import string
from collections.abc import Iterator
from typing import NamedTuple

KINDS = ("email", "ip", "card", "phone")

MAILBOX_CHARACTERS = string.ascii_letters + string.digits + "._%+-"
CARD_DIGITS = range(13, 20)
PHONE_DIGITS = range(9, 16)

_DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
# The lookbehind avoids retrying the match at every position in a long run of digits.
_IP = re.compile(r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_DIGIT = re.compile("[0-9]")


class Span(NamedTuple):
    kind: str
    start: int
    end: int


def _find_emails(text: str) -> Iterator[Span]:
    """Match each domain, then extend left over the local part, to avoid trying every word."""
    min_start = 0
    for domain in _DOMAIN.finditer(text):
        start = min_start + len(
            text[min_start : domain.start()].rstrip(MAILBOX_CHARACTERS)
        )
        if start < domain.start():
            yield Span("email", start, domain.end())
            min_start = domain.end()
        else:
            min_start = domain.start() + 1


def _is_ip(match: str) -> bool:
    octets = [octet.lstrip("0") for octet in match.split(".")]
    return all(len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets)


def _is_card(match: str) -> bool:
    """Validate a card number's digit count and Luhn checksum."""
    digits = match.replace(" ", "").replace("-", "")
    if len(digits) not in CARD_DIGITS:
        return False
    doubled_sum = sum(sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])
    return (doubled_sum + sum(map(int, digits[::-2]))) % 10 == 0


def _is_phone(match: str) -> bool:
    return sum(map(str.isdigit, match)) in PHONE_DIGITS


_NUMERIC_DETECTORS = {
    "ip": (_IP, _is_ip),
    "card": (_CARD, _is_card),
    "phone": (_PHONE, _is_phone),
}


def find_identifiers(text: str) -> Iterator[Span]:
    yield from _find_emails(text)
    if _DIGIT.search(text):
        for kind, (pattern, is_valid) in _NUMERIC_DETECTORS.items():
            matches = pattern.finditer(text)
            yield from (
                Span(kind, *match.span()) for match in matches if is_valid(match[0])
            )

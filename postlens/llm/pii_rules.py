"""High-confidence PII detection using regex patterns and validity checks.

Each kind is matched independently, leftmost first and without overlaps. A match that fails
validation is dropped without retrying its substrings. All scans are linear in the text length.
"""

import re
import string
from collections.abc import Iterator
from typing import NamedTuple

RULE_KINDS = ("email", "ip", "card", "phone")

_LOCAL_PART_CHARS = string.ascii_letters + string.digits + "._%+-"
_MAIL_DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_NON_DIGIT = re.compile(r"[^0-9]")


class Span(NamedTuple):
    """A half-open range [`start`, `end`) of code points in a text."""

    kind: str
    start: int
    end: int


def extract_digits(text: str) -> str:
    """Return only the ASCII digits in `text`."""
    return _NON_DIGIT.sub("", text)


def find_rule_spans(text: str) -> list[Span]:
    """Return the valid matches, ordered by kind (as in `RULE_KINDS`) and then by start offset."""
    spans = list(_find_emails(text))
    if any(digit in text for digit in string.digits):
        rules = (
            ("ip", _IP, _is_ip),
            ("card", _CARD, _is_card),
            ("phone", _PHONE, _is_phone),
        )
        for kind, pattern, is_valid in rules:
            spans += [
                Span(kind, *m.span()) for m in pattern.finditer(text) if is_valid(m[0])
            ]
    return spans


def _find_emails(text: str) -> Iterator[Span]:
    """Yield email spans by matching each domain, then scanning back over the local part.

    Matching the local part first would be quadratic in the word length.
    """
    min_start = 0
    for domain in _MAIL_DOMAIN.finditer(text):
        start = min_start + len(
            text[min_start : domain.start()].rstrip(_LOCAL_PART_CHARS)
        )
        if start < domain.start():
            yield Span("email", start, domain.end())
        min_start = domain.end() if start < domain.start() else domain.start()


def _is_ip(match: str) -> bool:
    octets = [octet.lstrip("0") for octet in match.split(".")]
    return all(len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets)


def _is_card(match: str) -> bool:
    digits = extract_digits(match)
    if not 13 <= len(digits) <= 19:
        return False
    luhn_terms = (
        int(digit) << (index % 2) for index, digit in enumerate(reversed(digits))
    )
    return sum(value // 10 + value % 10 for value in luhn_terms) % 10 == 0


def _is_phone(match: str) -> bool:
    return 9 <= len(extract_digits(match)) <= 15

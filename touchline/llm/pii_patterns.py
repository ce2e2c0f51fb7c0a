"""Detect fixed-format PII with regexes: email and IP addresses, card and phone numbers."""

from __future__ import annotations

import re

KINDS = ("email", "ip", "card", "phone")

# Only matches that capture group 1 count. Where the group is optional, the pattern also consumes
# non-matching runs instead of retrying from each character, which would take quadratic time.
_PATTERNS = {
    "email": re.compile(r"[A-Za-z0-9._%+-]+(@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+)?"),
    "ip": re.compile(r"[0-9][0-9]*((?:\.[0-9]+){3})?"),
    "card": re.compile(r"[0-9]((?:[ -]?[0-9])+)"),
    "phone": re.compile(r"\+([0-9][ ().0-9-]+[0-9])"),
}
_NOT_DIGIT = re.compile(r"[^0-9]")


def _passes_luhn(digits: str) -> bool:
    values = [int(digit) for digit in reversed(digits)]
    return (
        sum(values[0::2]) + sum(sum(divmod(2 * value, 10)) for value in values[1::2])
    ) % 10 == 0


def _is_valid(kind: str, candidate: str) -> bool:
    if kind == "email":
        return True
    if kind == "ip":
        octets = [octet.lstrip("0") for octet in candidate.split(".")]
        return all((len(octet), octet) <= (3, "255") for octet in octets)
    digits = _NOT_DIGIT.sub("", candidate)
    if kind == "card":
        return 16 <= len(digits) <= 19 and _passes_luhn(digits)
    return 8 <= len(digits) <= 15


def find_pattern_spans(text: str) -> list[tuple[str, int, int]]:
    """Return the kind, start and end of every valid match, ordered by kind and then by start.

    Each kind is matched independently, leftmost first and without overlaps. A match that fails
    validation is dropped, and its substrings are not retried.
    """
    has_digit = any(digit in text for digit in "0123456789")
    return [
        (kind, *match.span())
        for kind in KINDS
        if ("@" in text if kind == "email" else has_digit)
        for match in _PATTERNS[kind].finditer(text)
        if match[1] and _is_valid(kind, match[0])
    ]

"""Strict parsers for the feeds' string columns. Values not in the exact format become null.

Spark's casts are lenient: they trim whitespace and accept signs, exponents and one-digit months. Each
parser therefore validates with a regex first, so the cast only has to reject invalid values such as
30 February. Timestamps are `timestamp_ntz`, which keeps results independent of the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_DATE_PATTERN = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TIME_PATTERN = r"[0-9]{2}:[0-9]{2}:[0-9]{2}"
# More than 308 digits before the decimal point would overflow a double.
_DECIMAL_PATTERN = r"[0-9]{1,308}(?:\.[0-9]+)?"


def _null_unless_matches(text: Column, pattern: str) -> Column:
    return F.when(text.rlike(rf"\A{pattern}\z"), text)


def parse_kickoff(text: Column) -> Column:
    """Parse a `yyyy-MM-dd HH:mm:ss` timestamp."""
    return _null_unless_matches(text, f"{_DATE_PATTERN} {_TIME_PATTERN}").try_cast(
        "timestamp_ntz"
    )


def parse_day_or_time(text: Column) -> Column:
    """Parse `yyyy-MM-dd` or `yyyy-MM-dd HH:mm:ss`. The time defaults to midnight."""
    return _null_unless_matches(text, f"{_DATE_PATTERN}(?: {_TIME_PATTERN})?").try_cast(
        "timestamp_ntz"
    )


def parse_utc_time(text: Column) -> Column:
    """Parse `yyyy-MM-ddTHH:mm:ssZ` as UTC wall-clock time."""
    return (
        _null_unless_matches(text, f"{_DATE_PATTERN}T{_TIME_PATTERN}Z")
        .substr(1, 19)
        .try_cast("timestamp_ntz")
    )


def parse_id(text: Column) -> Column:
    """Parse 1 to 18 digits as a bigint."""
    return _null_unless_matches(text, "[0-9]{1,18}").cast("bigint")


def parse_goals(text: Column) -> Column:
    """Parse 1 to 9 digits as an int."""
    return _null_unless_matches(text, "[0-9]{1,9}").cast("int")


def parse_xg(text: Column) -> Column:
    """Parse an unsigned number with an optional fractional part as a double."""
    return _null_unless_matches(text, _DECIMAL_PATTERN).cast("double")


def parse_number(text: Column) -> Column:
    """Parse a number with an optional minus sign and fractional part as a double."""
    return _null_unless_matches(text, f"-?{_DECIMAL_PATTERN}").cast("double")


def parse_percent(text: Column) -> Column:
    """Parse a number with an optional trailing percent sign, e.g. `55%` as 55."""
    return F.replace(
        _null_unless_matches(text, f"-?{_DECIMAL_PATTERN}%?"), F.lit("%")
    ).cast("double")


def evaluate_once(expr: Column) -> Column:
    """Wrap an expensive expression so it is evaluated once per row, however it is used downstream.

    The optimizer inlines a projected expression into filters, once per reference. It does not
    inline the output of a generator such as `explode`.
    """
    return F.explode(F.array(expr))


def finite(number: Column) -> Column:
    """Replace NaN and infinities with null. NaN sorts highest, so `max` would otherwise return it."""
    return F.when(F.abs(number) < float("inf"), number)


def is_blank(text: Column) -> Column:
    """Return whether the string is null or empty."""
    return text.isNull() | (text == "")

"""Column expressions for season labels, dates and kick-off timestamps."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def season_from_year(year: Column) -> Column:
    """Return the label of the season starting in `year`, e.g. `2024-2025` for 2024."""
    return F.concat(
        year.cast("string"), F.lit("-"), (year.cast("bigint") + 1).cast("string")
    )


def season_from_dates(start_date: Column, end_date: Column) -> Column:
    """Build a season label from the years of two ISO date strings, or null if either is null."""
    return F.concat(start_date.substr(1, 4), F.lit("-"), end_date.substr(1, 4))


def season_start_year(season: Column) -> Column:
    """Extract the start year from a season label. This is the inverse of `season_from_year`."""
    return F.regexp_extract(season, r"\A-?[0-9]+", 0).try_cast("bigint")


def season_after(season: Column) -> Column:
    """Return the label of the following season."""
    return season_from_year(season_start_year(season) + 1)


def to_day(timestamp: Column) -> Column:
    """Cast a timestamp to a date."""
    return timestamp.cast("date")


def truncate_to_month(timestamp: Column) -> Column:
    """Truncate a timestamp or date to the first day of its month."""
    return F.trunc(to_day(timestamp), "month")


def to_epoch_month(date: Column) -> Column:
    """Convert a date to the number of months since January 1970."""
    return (F.year(date) - 1970) * 12 + F.month(date) - 1


def epoch_month_end(epoch_month: Column) -> Column:
    """Return the last day of an epoch month, as produced by `to_epoch_month`."""
    return F.last_day(F.add_months(F.lit("1970-01-01").cast("date"), epoch_month))


def to_epoch_micros(timestamp: Column) -> Column:
    """Convert a `timestamp_ntz` to microseconds since 1970, as a bigint with the same sort order."""
    return F.timestamp_diff(
        "MICROSECOND", F.lit("1970-01-01").cast("timestamp_ntz"), timestamp
    )


def format_time(timestamp: Column) -> Column:
    """Format a timestamp as `yyyy-MM-dd HH:mm:ss`.

    Uses a string cast because `date_format` converts through the session time zone, which shifts
    timestamps that fall in a daylight-saving gap.
    """
    return timestamp.cast("string").substr(1, 19)


def format_time_of_day(timestamp: Column) -> Column:
    """Format the time of day as `HH:mm:ss`."""
    return timestamp.cast("string").substr(12, 8)

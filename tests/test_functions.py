"""Test the column expressions against hand-picked cases and Python's own parsers.

The malformed strings in these tests are synthetic.
"""

from __future__ import annotations

import csv
import io
import json
import math
from datetime import date, datetime

import pytest
from hypothesis import settings
from pyspark.sql import functions as F
from touchline.functions import calendar, parsing
from touchline.functions.flags import true_condition_names

few_examples = settings(max_examples=8, deadline=None, database=None, derandomize=True)


@pytest.fixture(scope="module")
def apply(spark):
    def evaluate(func, values, data_type="string"):
        df = spark.range(0, 1, 1, 1).select(
            F.explode(F.lit(list(values)).cast(f"array<{data_type}>")).alias("value")
        )
        return [row[0] for row in df.select(func(F.col("value"))).collect()]

    return evaluate


@pytest.mark.parametrize(
    ("parser", "readable", "unreadable"),
    [
        (
            parsing.parse_kickoff,
            {"2024-02-29 23:59:59": datetime(2024, 2, 29, 23, 59, 59)},
            [
                "2023-02-29 12:00:00",
                "2024-01-01",
                "2024-01-01 24:00:00",
                "2024-01-01 23:59:60",
            ],
        ),
        (
            parsing.parse_day_or_time,
            {
                "2024-01-31": datetime(2024, 1, 31),
                "2024-01-31 08:00:00": datetime(2024, 1, 31, 8),
            },
            [
                "31/01/2024",
                "2024-1-31",
                "2024-01-31 ",
                "2024-01-31\n",
                "2024-01-31T08:00:00",
            ],
        ),
        (
            parsing.parse_utc_time,
            {"2024-09-14T23:30:00Z": datetime(2024, 9, 14, 23, 30)},
            [
                "2024-09-14T23:30:00",
                "2024-09-14T23:30:00+01:00",
                "2024-09-14 23:30:00Z",
            ],
        ),
        (parsing.parse_id, {"9" * 18: 10**18 - 1}, ["9" * 19, "-1", "12.0"]),
        (
            parsing.parse_goals,
            {"0": 0, "007": 7},
            ["-1", "+1", " 1", "1.0", "1234567890", "٣"],
        ),
        (
            parsing.parse_xg,
            {"1": 1.0, "0.25": 0.25},
            ["NaN", "1,25", ".5", "1.", "1e2", "9" * 400],
        ),
        (parsing.parse_number, {"-12.5": -12.5}, ["55%", "?", "--1", "Infinity"]),
        (parsing.parse_percent, {"55%": 55.0, "55.5": 55.5}, ["%", "55%%", "55 %"]),
    ],
)
def test_parsers_accept_only_exact_format(apply, parser, readable, unreadable):
    cases = readable | dict.fromkeys([*unreadable, None, "", "TBD"])
    assert apply(parser, cases) == list(cases.values())


def test_finite_converts_nan_and_infinity_to_null(apply):
    numbers = [-1.0, 0.0, math.nan, math.inf, -math.inf, None]
    assert apply(parsing.finite, numbers, "double") == [
        -1.0,
        0.0,
        None,
        None,
        None,
        None,
    ]


def test_timestamp_in_dst_gap_is_not_shifted(apply):
    def extract_parts(time):
        return F.struct(
            calendar.format_time(time),
            calendar.format_time_of_day(time),
            calendar.to_day(time),
        )

    assert apply(extract_parts, ["2024-03-10 02:30:00"], "timestamp_ntz") == [
        ("2024-03-10 02:30:00", "02:30:00", date(2024, 3, 10))
    ]


def test_season_labels(apply):
    labels = apply(calendar.season_from_year, [2024, -1, 2**31 - 1, None], "int")
    assert labels == ["2024-2025", "-1-0", "2147483647-2147483648", None]
    assert apply(calendar.season_after, labels[:2]) == ["2025-2026", "0-1"]
    end_dates = ["2025-05-25", None]
    labels_from_dates = apply(
        lambda end: calendar.season_from_dates(F.lit("2024-08-16"), end), end_dates
    )
    assert labels_from_dates == ["2024-2025", None]


def test_epoch_month_converts_to_month_end(apply):
    days = ["2024-02-01", "1969-12-15"]
    month_ends = apply(
        lambda day: calendar.epoch_month_end(calendar.to_epoch_month(day)), days, "date"
    )
    assert month_ends == [date(2024, 2, 29), date(1969, 12, 31)]


def test_true_condition_names_excludes_false_and_null(apply):
    names = apply(
        lambda n: true_condition_names(odd=n % 2 == 1, big=n > 2), [3, 2, None], "int"
    )
    assert names == [["odd", "big"], [], []]

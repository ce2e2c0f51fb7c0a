"""Test the generic operators against brute-force results, on both the default and hot-key paths."""

from __future__ import annotations

import itertools
import math
import random
import statistics
from datetime import datetime, timedelta

import pandas as pd
import pytest
from pyspark.sql import functions as F
from tests.comparing import assert_same_rows, collect_sorted_rows
from touchline.operators.asof import MAX_INLINE_PERIODS, asof_join
from touchline.operators.groups import (
    apply_to_group_batches,
    has_hot_key,
    split_by_group_size,
)
from touchline.operators.lookups import flag_matches, lookup, lookup_in_hot_table
from touchline.operators.ranking import top_k_mean_per_group, top_k_per_group


@pytest.fixture
def dice():
    return random.Random(1)


@pytest.fixture
def skewed(spark, dice):
    """Return a DataFrame with one hot key, a sizeable null-key group and a few small groups."""
    keys = ["hot"] * 70 + [None] * 20 + ["a", "b", "b", "c", "c", "c"]
    values = [None, -7.5, 0.0, 1.0, 1.0001, 1.0002, 3.0, 1e12]
    rows = [
        (key, position, dice.choice(values))
        for position, key in enumerate(dice.sample(keys, 96))
    ]
    return spark.createDataFrame(rows, "key string, place int, value double")


@pytest.mark.parametrize("max_inline_periods", [MAX_INLINE_PERIODS, 2])
def test_asof_join_matches_latest_started_period(spark, max_inline_periods):
    time_grid = [
        datetime(2024, 3, 9, 2, 30) + timedelta(hours=6 * step) for step in range(24)
    ]
    periods = [
        ("a", time_grid[4]),
        ("c", time_grid[5]),
        ("b", time_grid[5]),
        ("d", time_grid[17]),
        ("e", None),
    ]
    times = [*time_grid, time_grid[5], None]
    joined = asof_join(
        spark.createDataFrame([(time,) for time in times], "time timestamp_ntz"),
        spark.createDataFrame(periods, "name string, start timestamp_ntz"),
        "time",
        "start",
        "name",
        max_inline_periods,
    )

    def find_expected_period(time):
        candidates = [
            (start, name) for name, start in periods if time and start and start <= time
        ]
        return max(candidates, default=(None, None))[::-1]

    assert_same_rows(
        joined.collect(), [(time, *find_expected_period(time)) for time in times]
    )


@pytest.mark.parametrize("join", [lookup, lookup_in_hot_table])
def test_null_keys_match_only_on_null_safe_columns(spark, join):
    keys = [(1, "a"), (1, None), (None, "a"), (2, "a"), (2, "a")]
    df = spark.createDataFrame(keys, "day int, team string")
    lookup_df = spark.createDataFrame(
        [(1, "a", 10), (1, "a", 11), (1, None, 12), (None, "a", 13)],
        "day int, team string, n int",
    )
    assert_same_rows(
        join(df, lookup_df, ["day", "team"], nulls_match=["team"]).collect(),
        [
            (1, "a", 10),
            (1, "a", 11),
            (1, None, 12),
            (None, "a", None),
            *[(2, "a", None)] * 2,
        ],
    )


def test_flag_matches_does_not_duplicate_rows(spark):
    df = spark.createDataFrame([("a",), ("b",), (None,)], "name string")
    lookup_df = spark.createDataFrame([("a",), ("a",), (None,)], "other string")
    flagged = flag_matches(df, lookup_df, {"name": "other"}, "found")
    assert collect_sorted_rows(flagged) == [(None, False), ("a", True), ("b", False)]


def test_hot_key_detection_and_split_by_group_size(skewed):
    assert has_hot_key(skewed, ["key"], max_rows=69)
    assert not has_hot_key(skewed, ["key"], max_rows=70)
    assert not has_hot_key(skewed.limit(0), ["key"], max_rows=0)
    assert [df.count() for df in split_by_group_size(skewed, ["key"], 3)] == [6, 90]
    assert split_by_group_size(skewed, ["key"], 70)[1] is None


def test_group_batches_keep_groups_intact_and_keys_distinct(spark):
    names = ["a", "a\0b", "a\0c", "é", ""]
    df = spark.createDataFrame([(name,) for name in names * 3], "name string")

    def count_by_name(pdf: pd.DataFrame) -> pd.DataFrame:
        return pdf.groupby("name").size().reset_index(name="size")

    for row_count in (15, 10**6):
        counts = apply_to_group_batches(
            df, ["name"], row_count, count_by_name, "name string, size long"
        )
        assert collect_sorted_rows(counts) == [(name, 3) for name in sorted(names)]


def test_top_k_returns_at_most_k_rows_with_ties(skewed):
    top_k = top_k_per_group(skewed, ["key"], [F.desc("value")], 2, "rank")
    group_sizes = dict(top_k.groupBy("key").count().collect())
    assert group_sizes == {"hot": 2, None: 2, "a": 1, "b": 2, "c": 2}


def test_top_k_mean_is_null_only_if_top_k_contains_null(spark):
    groups = {
        "full": [1.0, 5.0, 3.0, None],
        "short": [4.0],
        "gap": [4.0, None],
        "none": [None],
    }
    rows = [(key, value) for key, values in groups.items() for value in values]
    df = spark.createDataFrame(rows, "key string, value double")
    means = dict(top_k_mean_per_group(df, ["key"], "value", 2, "mean").collect())
    assert means == {"full": 4.0, "short": 4.0, "gap": None, "none": None}

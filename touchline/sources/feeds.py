"""Parse each feed into the flat, typed schema that all jobs use for both table and file inputs."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchline.functions.calendar import to_day
from touchline.functions.parsing import (
    finite,
    parse_day_or_time,
    parse_goals,
    parse_kickoff,
    parse_xg,
)
from touchline.sources.schemas import MEASURE_COLUMNS, TEAM_COLUMNS


@dataclass(frozen=True)
class Feeds:
    """Parsed results, statistics and valuations, plus the fixture snapshots."""

    results: DataFrame
    stats: DataFrame
    valuations: DataFrame
    snapshots: DataFrame


def result_columns() -> list[Column]:
    """Return columns that parse kick-off, teams, goals and expected goals (xG) from a raw result."""
    return [
        parse_kickoff(F.col("datetime")).alias("game_datetime"),
        F.col("h.title").alias("home_team"),
        F.col("a.title").alias("away_team"),
        parse_goals(F.col("goals.h")).alias("home_team_goals"),
        parse_goals(F.col("goals.a")).alias("away_team_goals"),
        parse_xg(F.col("xg.h")).alias("home_team_xg"),
        parse_xg(F.col("xg.a")).alias("away_team_xg"),
    ]


def parse_results(raw_df: DataFrame) -> DataFrame:
    """Flatten and parse raw results. Malformed values become null, and no rows are dropped."""
    return raw_df.select(
        "match_id", "league", "season_year", *result_columns(), "fetched_at"
    )


def parse_stats(raw_df: DataFrame) -> DataFrame:
    """Parse raw statistics. Malformed dates and non-finite measures become null."""
    return raw_df.select(
        "league",
        to_day(parse_day_or_time(F.col("date"))).alias("game_date"),
        *TEAM_COLUMNS,
        *[finite(F.col(measure)).alias(measure) for measure in MEASURE_COLUMNS],
        "fetched_at",
    )


def parse_valuations(raw_df: DataFrame) -> DataFrame:
    """Parse raw valuations. Malformed dates and non-finite values become null."""
    return raw_df.select(
        "player_id",
        parse_day_or_time(F.col("date")).alias("valued_at"),
        finite(F.col("market_value_in_eur")).alias("market_value_in_eur"),
        "current_club_name",
        "fetched_at",
    )

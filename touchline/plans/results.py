"""Match results: clean the results feed and select the latest valid version of each match."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.config import league_seasons
from touchline.functions.calendar import format_time_of_day, to_day, season_from_year
from touchline.functions.flags import any_of, is_true, true_condition_names
from touchline.functions.parsing import is_blank
from touchline.operators.lookups import lookup
from touchline.operators.ranking import first_per_group
from touchline.reporting import log_metrics
from touchline.sinks import Target, scratch_target
from touchline.sources.schemas import SCORE_COLUMNS, TEAM_COLUMNS
from touchline.sources.tables import DataDir, Tables, open_tables, shared_input
from touchline.workspace import materialize, materialize_with_metrics

GAME_COLUMNS = ("season", "game_datetime", "game_date", "game_time", *TEAM_COLUMNS)
RESULT_COLUMNS = (*GAME_COLUMNS, *SCORE_COLUMNS)
MATCH_COLUMNS = (
    "match_id",
    "league",
    "season",
    "game_datetime",
    *TEAM_COLUMNS,
    *SCORE_COLUMNS,
)

LEAGUE_SEASON_KEY = ("league", "season")
TEAM_SEASON_KEY = (*LEAGUE_SEASON_KEY, "team")
# Each (home team, away team) pair occurs once per season.
PAIRING_KEY = ("season", *TEAM_COLUMNS)


def with_game_date_and_time(games: DataFrame) -> DataFrame:
    """Add `game_date` and `game_time` columns derived from `game_datetime`."""
    kickoff = F.col("game_datetime")
    return games.withColumns(
        {"game_date": to_day(kickoff), "game_time": format_time_of_day(kickoff)}
    )


def with_season(results: DataFrame) -> DataFrame:
    """Add a `season` label derived from the `season_year` the result was fetched for."""
    return results.withColumn("season", season_from_year(F.col("season_year")))


def filter_configured_results(results: DataFrame, leagues: DataFrame) -> DataFrame:
    """Filter to the configured league seasons and add season, date and time. Keeps all versions."""
    configured_results = lookup(
        results, league_seasons(leagues), ["league", "season_year"], "semi"
    )
    return with_game_date_and_time(with_season(configured_results))


def build_season_calendar(results: DataFrame, leagues: DataFrame) -> DataFrame:
    """Return the first and last kick-off of each configured season across all leagues."""
    return (
        filter_configured_results(results, leagues)
        .groupBy("season")
        .agg(
            F.min("game_datetime").alias("game_datetime_min"),
            F.max("game_datetime").alias("game_datetime_max"),
        )
    )


def get_latest_versions(results: DataFrame) -> DataFrame:
    """Deduplicate by `match_id`, keeping the most recently fetched row."""
    return first_per_group(results, ["match_id"], [F.desc("fetched_at")])


def _rejection_conditions() -> dict[str, Column]:
    return {
        "unreadable_kickoff": F.col("game_datetime").isNull(),
        "unreadable_goals": F.col("home_team_goals").isNull()
        | F.col("away_team_goals").isNull(),
        "missing_team": is_blank(F.col("home_team")) | is_blank(F.col("away_team")),
        "team_plays_itself": is_true(F.col("home_team") == F.col("away_team")),
    }


def is_valid_match() -> Column:
    """Check that a parsed result has a kick-off, both scores and two distinct, non-blank teams."""
    return ~any_of(_rejection_conditions().values())


def get_valid_matches(results: DataFrame) -> DataFrame:
    """Return the latest version of each match if it is valid, with no fallback to older versions."""
    return (
        with_season(get_latest_versions(results))
        .filter(is_valid_match())
        .select(*MATCH_COLUMNS)
    )


@shared_input()
def matches_of(tables: Tables) -> DataFrame:
    """Return the valid matches from the results table."""
    return get_valid_matches(tables.results)


def validate_results(results: DataFrame, target: Target) -> None:
    """Write valid matches to `valid_matches` and quarantine the rest with rejection reasons."""
    latest_matches = materialize(
        with_season(get_latest_versions(results)).select(*MATCH_COLUMNS)
    )
    reasons = F.array_join(true_condition_names(**_rejection_conditions()), ",")
    rejected = latest_matches.filter(~is_valid_match()).withColumn("reasons", reasons)
    log_metrics(
        "valid_matches",
        valid=target.write("valid_matches", latest_matches.filter(is_valid_match())),
        quarantined=target.write("valid_matches_quarantine", rejected),
    )


def clean_results(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Return the configured results as a flat table and log the number of unparseable values."""
    tables = open_tables(spark, data_dir)
    cleaned, null_counts = materialize_with_metrics(
        filter_configured_results(tables.results, tables.leagues).select(
            *RESULT_COLUMNS
        ),
        **{
            name: F.count_if(F.col(name).isNull())
            for name in ("game_datetime", *SCORE_COLUMNS)
        },
    )
    log_metrics(
        "clean_results", unreadable_cells=sum(null_counts.values()), **null_counts
    )
    return cleaned


def season_bounds(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Return the season calendar used to assign valuations to seasons."""
    tables = open_tables(spark, data_dir)
    return build_season_calendar(tables.results, tables.leagues)


def valid_matches(
    spark: SparkSession, data_dir: DataDir, *, target: Target | None = None
) -> DataFrame:
    """Validate the full results feed and return the persisted `valid_matches` table."""
    target = target or scratch_target(spark)
    validate_results(open_tables(spark, data_dir).results, target)
    return target.read("valid_matches")

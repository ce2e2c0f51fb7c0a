"""Match statistics: clean the stats feed and select the latest measures for each match."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.config import Config, apply_aliases
from touchline.functions.calendar import to_day
from touchline.operators.lookups import flag_matches, lookup
from touchline.reporting import log_metrics
from touchline.sources.schemas import MEASURE_COLUMNS, TEAM_COLUMNS
from touchline.sources.tables import DataDir, open_tables
from touchline.workspace import materialize, materialize_with_metrics

# The feeds have no common ID, so statistics are joined to matches on date and team names.
GAME_KEY = ("game_date", *TEAM_COLUMNS)


def filter_configured_stats(stats: DataFrame, config: Config) -> DataFrame:
    """Filter parsed stats to the configured leagues and map team names to the results feed's."""
    league_names = config.leagues.select("stats_league").distinct()
    configured_stats = lookup(stats, league_names, {"league": "stats_league"}, "semi")
    return apply_aliases(
        configured_stats, config.aliases, "stats", *TEAM_COLUMNS
    ).select(*GAME_KEY, *MEASURE_COLUMNS)


def expand_team_aliases(
    stats: DataFrame, aliases: DataFrame, games: DataFrame | None = None
) -> DataFrame:
    """Explode rows into raw and aliased team names, so a bad alias cannot break a valid join key.

    Each input row yields up to four rows. If `games` is given, it must include every game the rows
    may be joined to. A raw name with an alias is then kept only if it appears there, which is rare.
    """
    stats_aliases = aliases.filter(F.col("feed") == "stats")
    canonical_name = F.coalesce("team", "raw_name")
    name_variants = F.array_distinct(F.array(canonical_name, "raw_name"))
    if games is not None:
        game_teams = games.select(F.explode(F.array(*TEAM_COLUMNS)).alias("raw_name"))
        stats_aliases = materialize(
            flag_matches(stats_aliases, game_teams, ["raw_name"], "plays")
        )
        name_variants = F.when(F.col("plays"), name_variants).otherwise(
            F.array(canonical_name)
        )
    stats_aliases = stats_aliases.select("raw_name", name_variants.alias("_spellings"))
    for team_column in TEAM_COLUMNS:
        exploded_names = F.explode(F.coalesce("_spellings", F.array(team_column)))
        stats = (
            lookup(stats, stats_aliases, {team_column: "raw_name"})
            .withColumn(team_column, exploded_names)
            .drop("_spellings")
        )
    return stats


def get_latest_measures(stats: DataFrame) -> DataFrame:
    """Deduplicate to one row per game, taking the maximum of each measure in the latest fetch."""
    return stats.groupBy(*GAME_KEY).agg(
        F.max("fetched_at").alias("fetched_at"),
        *[
            F.max(F.struct("fetched_at", name))[name].alias(name)
            for name in MEASURE_COLUMNS
        ],
    )


def with_current_stats(
    matches: DataFrame,
    stats: DataFrame,
    aliases: DataFrame,
    results: DataFrame | None = None,
) -> DataFrame:
    """Add `has_stats` and the latest measures to each match without duplicating rows.

    Pass the `results` that the matches were derived from to shuffle fewer team name variants.
    """
    return with_measures(
        matches, get_latest_measures(expand_team_aliases(stats, aliases, results))
    )


def with_measures(matches: DataFrame, latest_measures: DataFrame) -> DataFrame:
    """Add `has_stats` and the measures to each match. `latest_measures` must be unique per game."""
    matches_with_date = matches.withColumn("game_date", to_day(F.col("game_datetime")))
    return lookup(matches_with_date, latest_measures, GAME_KEY).select(
        *matches.columns,
        F.col("fetched_at").isNotNull().alias("has_stats"),
        *MEASURE_COLUMNS,
    )


def clean_match_stats(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Return the statistics for the configured leagues and log the number of unparseable dates."""
    tables = open_tables(spark, data_dir)
    cleaned, metrics = materialize_with_metrics(
        filter_configured_stats(tables.stats, tables.config),
        unreadable_dates=F.count_if(F.col("game_date").isNull()),
    )
    log_metrics("clean_match_stats", **metrics)
    return cleaned

"""Streaming jobs for the results feed. Each accepts raw rows in any order and with any batching."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from touchline.functions.calendar import to_day
from touchline.functions.flags import is_true
from touchline.operators.lookups import lookup
from touchline.plans.results import (
    LEAGUE_SEASON_KEY,
    RESULT_COLUMNS,
    TEAM_SEASON_KEY,
    filter_configured_results,
    is_valid_match,
    get_latest_versions,
    with_season,
)
from touchline.plans.sides import unpivot_by_side, points_won
from touchline.sinks import FolderTarget
from touchline.sinks.folder import get_partition_labels
from touchline.sources.feeds import parse_results
from touchline.sources.schemas import TEAM_COLUMNS
from touchline.streaming.combining import deduplicate_within_batch
from touchline.streaming.runner import (
    append_to_log,
    start_table_stream,
    read_prior_log_entries,
)
from touchline.workspace import materialize

RESULT_VERSIONS = "result_versions"
LIVE_STANDINGS = "live_standings"
COUNTED_VERSIONS = "live_standings_versions"
FEED_LATENESS = "feed_lateness"
LATE_AFTER_DAYS = 2


def ingest_results(
    results: DataFrame,
    leagues: DataFrame,
    target: FolderTarget,
    interval: str | None = None,
) -> StreamingQuery:
    """Append each fetched version of the configured matches to RESULT_VERSIONS, exactly once."""
    dedup_keys = ["match_id", "fetched_at"]
    configured_results = filter_configured_results(parse_results(results), leagues)
    versions = configured_results.select(*dedup_keys, "league", *RESULT_COLUMNS)
    deduplicated_df = deduplicate_within_batch(
        versions, dedup_keys, "fetched_at"
    ).dropDuplicates(dedup_keys)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        target.append_parts(RESULT_VERSIONS, batch_df, F.lit(None), batch_id)

    return start_table_stream(
        deduplicated_df, target, RESULT_VERSIONS, process_batch, interval
    )


def _apply_standings_deltas(
    changes: DataFrame, target: FolderTarget, batch_id: int
) -> None:
    """Add matches with `sign` 1 to the stored standings and retract those with `sign` -1."""
    metrics = {
        "played": F.lit(1),
        "goals_for": F.col("goals_for"),
        "goals_against": F.col("goals_against"),
        "points": points_won(),
    }
    season = F.col("season")
    sign = F.col("sign").cast("bigint")
    team_rows = unpivot_by_side(
        changes, [*LEAGUE_SEASON_KEY, "sign"], ["goals"]
    ).select(
        *TEAM_SEASON_KEY,
        *[(sign * metric).alias(name) for name, metric in metrics.items()],
    )
    affected_seasons = get_partition_labels(changes, season)
    if target.exists(LIVE_STANDINGS):
        team_rows = target.read(LIVE_STANDINGS, affected_seasons).unionByName(team_rows)
    totals = team_rows.groupBy(*TEAM_SEASON_KEY).agg(
        *[F.sum(name).alias(name) for name in metrics]
    )
    target.replace_parts(
        LIVE_STANDINGS, totals.filter("played > 0"), season, affected_seasons, batch_id
    )


def start_standings_stream(
    results: DataFrame, target: FolderTarget, interval: str | None = None
) -> StreamingQuery:
    """Incrementally update LIVE_STANDINGS. A correction fully retracts the match's previous version.

    Every applied version is appended to COUNTED_VERSIONS. Each micro-batch looks up the previous
    versions of its matches there, ignoring its own log entries if it is being replayed.
    """
    contribution = F.struct(
        *LEAGUE_SEASON_KEY, *TEAM_COLUMNS, "home_team_goals", "away_team_goals"
    )
    versions = with_season(parse_results(results)).select(
        "match_id",
        "fetched_at",
        F.when(is_valid_match(), contribution).alias("counted"),
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        log_df = read_prior_log_entries(target, COUNTED_VERSIONS, batch_df, batch_id)
        prior_df = lookup(
            log_df, batch_df.select("match_id").distinct(), ["match_id"], "semi"
        )
        applied_versions = get_latest_versions(prior_df).toDF(
            "match_id", "counted_at", "taken_back"
        )
        joined_df = lookup(
            get_latest_versions(batch_df), applied_versions, ["match_id"]
        )
        updates = materialize(
            joined_df.filter(~is_true(F.col("fetched_at") <= F.col("counted_at")))
        )
        append_to_log(
            target, COUNTED_VERSIONS, updates.select(*batch_df.columns), batch_id
        )
        if not target.has_batch(LIVE_STANDINGS, batch_id):
            additions, retractions = (
                updates.filter(F.col(name).isNotNull()).select(
                    f"{name}.*", F.lit(sign).alias("sign")
                )
                for name, sign in (("counted", 1), ("taken_back", -1))
            )
            _apply_standings_deltas(additions.union(retractions), target, batch_id)

    return start_table_stream(versions, target, LIVE_STANDINGS, process_batch, interval)


def start_lateness_stream(
    results: DataFrame, target: FolderTarget, interval: str | None = None
) -> StreamingQuery:
    """Update FEED_LATENESS with delivery counts and delays in days, per league and week of play."""
    game_date = to_day(F.col("game_datetime"))
    delay_days = F.datediff(to_day(F.col("fetched_at")), game_date)
    weekly_lateness = (
        parse_results(results)
        .filter(game_date.isNotNull())
        .groupBy("league", F.trunc(game_date, "week").alias("week_start"))
        .agg(
            F.count("*").alias("deliveries"),
            F.count_if(delay_days > LATE_AFTER_DAYS).alias("late_deliveries"),
            F.max(delay_days).alias("max_delay_days"),
        )
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        target.upsert(
            FEED_LATENESS, batch_df, ["league", "week_start"], F.year("week_start")
        )

    return start_table_stream(
        weekly_lateness, target, FEED_LATENESS, process_batch, interval, "update"
    )

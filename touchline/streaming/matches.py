"""Streaming jobs for the two published tables. The configuration and squad values are static."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from touchline.config import Config
from touchline.operators.groups import has_hot_key
from touchline.operators.lookups import lookup, lookup_in_hot_table
from touchline.plans.fixtures import (
    competition_bucket,
    select_first_listed_rounds,
    explode_round_fixtures,
)
from touchline.plans.results import (
    GAME_COLUMNS,
    RESULT_COLUMNS,
    filter_configured_results,
)
from touchline.plans.squads import attach_squad_values
from touchline.plans.stats import GAME_KEY, filter_configured_stats
from touchline.sinks import FolderTarget
from touchline.sinks.folder import get_partition_labels
from touchline.sources.feeds import parse_results, parse_stats
from touchline.sources.schemas import TEAM_COLUMNS
from touchline.streaming.runner import (
    append_to_log,
    start_table_stream,
    read_prior_log_entries,
)
from touchline.workspace import materialize

LIVE_MATCH_DATA = "live_match_data"
MATCH_ARRIVALS = "live_match_data_arrivals"
LIVE_UNPLAYED_GAMES = "live_unplayed_games"
# Above this ratio of log rows in a batch's date range to batch rows, prefilter the log by game key.
MAX_LOG_RATIO = 8


def start_match_data_stream(
    results: DataFrame,
    stats: DataFrame,
    squad_values: DataFrame,
    config: Config,
    target: FolderTarget,
    interval: str | None = None,
) -> StreamingQuery:
    """Maintain LIVE_MATCH_DATA, the streaming equivalent of `match_data`, from raw results and stats.

    A stream-stream join would shuffle all rows of a game to one task, and could emit an unmatched
    result only after the watermark passed. Instead, both feeds are logged in MATCH_ARRIVALS and
    each micro-batch is joined to the log rows in its date range, so adaptive query execution can
    split skewed keys. Rows with statistics are final. Rows without are placeholders, stored in
    separate partitions by year.
    """
    configured_results = filter_configured_results(
        parse_results(results), config.leagues
    ).select(*RESULT_COLUMNS)
    configured_stats = filter_configured_stats(parse_stats(stats), config)
    arrivals = configured_results.withColumn("is_stats", F.lit(False)).unionByName(
        configured_stats.withColumn("is_stats", F.lit(True)), allowMissingColumns=True
    )
    pending_partition = F.concat_ws("-", F.lit("waiting"), F.year("game_date"))

    def select_results(df: DataFrame) -> DataFrame:
        return df.filter(~F.col("is_stats")).select(*RESULT_COLUMNS)

    def select_stats(df: DataFrame) -> DataFrame:
        return df.filter("is_stats").select(*configured_stats.columns, "is_stats")

    def filter_unmatched_games(games: DataFrame, arrivals_df: DataFrame) -> DataFrame:
        stats_keys = arrivals_df.filter("is_stats").select(*GAME_KEY).distinct()
        return lookup(games, stats_keys, GAME_KEY, "anti", nulls_match=TEAM_COLUMNS)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if target.has_batch(LIVE_MATCH_DATA, batch_id):
            return
        dated_df = batch_df.dropna(subset=["game_date"])
        date_bounds = [agg_fn("game_date").cast("string") for agg_fn in (F.min, F.max)]
        min_date, max_date, row_count = dated_df.agg(*date_bounds, F.count("*")).first()
        log_df = read_prior_log_entries(target, MATCH_ARRIVALS, batch_df, batch_id)
        prior_df = log_df.filter(F.col("game_date").between(min_date, max_date))
        if prior_df.count() > MAX_LOG_RATIO * row_count:
            game_keys = dated_df.select(*GAME_KEY).distinct()
            prior_df = materialize(
                lookup(prior_df, game_keys, GAME_KEY, "semi", nulls_match=TEAM_COLUMNS)
            )
        append_to_log(target, MATCH_ARRIVALS, dated_df, batch_id)

        available_stats = select_stats(prior_df.union(dated_df))
        join_fn = (
            lookup_in_hot_table if has_hot_key(available_stats, GAME_KEY) else lookup
        )
        new_games = join_fn(
            select_results(batch_df),
            available_stats,
            GAME_KEY,
            nulls_match=TEAM_COLUMNS,
        )
        backfilled_games = lookup(
            select_results(prior_df),
            select_stats(dated_df),
            GAME_KEY,
            "inner",
            nulls_match=TEAM_COLUMNS,
        )
        output_df = attach_squad_values(
            new_games.unionByName(backfilled_games), squad_values
        )
        overwrite_partitions = get_partition_labels(batch_df, pending_partition)
        if target.exists(LIVE_MATCH_DATA):
            pending_games = filter_unmatched_games(
                target.read(LIVE_MATCH_DATA, overwrite_partitions), batch_df
            )
            output_df = output_df.unionByName(pending_games, allowMissingColumns=True)
        partition = F.when(F.col("is_stats"), "finished").otherwise(pending_partition)
        output_df = output_df.withColumn("part", partition).drop("is_stats")
        target.append_parts(
            LIVE_MATCH_DATA,
            materialize(output_df),
            "part",
            batch_id,
            overwrite_partitions,
        )

    return start_table_stream(
        arrivals, target, LIVE_MATCH_DATA, process_batch, interval
    )


def start_unplayed_games_stream(
    snapshots: DataFrame,
    squad_values: DataFrame,
    aliases: DataFrame,
    target: FolderTarget,
    interval: str | None = None,
) -> StreamingQuery:
    """Update LIVE_UNPLAYED_GAMES with the next round from each competition's latest snapshot.

    The round is kept in streaming state even when it is empty, so an older snapshot that arrives
    out of order cannot restore a round that has already been played.
    """
    snapshot = F.struct("snapshot_id", "fetched_at", "entries")
    latest_snapshots = (
        select_first_listed_rounds(snapshots)
        .groupBy("competition")
        .agg(F.max_by(snapshot, F.struct("fetched_at", "snapshot_id")).alias("newest"))
        .select("competition", "newest.*")
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        games = explode_round_fixtures(batch_df, aliases).select(
            "competition", "snapshot_id", *GAME_COLUMNS
        )
        output_df = materialize(attach_squad_values(games, squad_values))
        replaced_keys = batch_df.select("competition")
        target.upsert(
            LIVE_UNPLAYED_GAMES,
            output_df,
            ["competition"],
            competition_bucket(),
            replaced_keys,
        )

    return start_table_stream(
        latest_snapshots, target, LIVE_UNPLAYED_GAMES, process_batch, interval, "update"
    )

"""Start a streaming job over the feed tables, selected by output table name."""

from __future__ import annotations

from pyspark.sql.streaming import StreamingQuery

from touchline.config import Config
from touchline.plans.matches import shared_squad_values
from touchline.plans.results import build_season_calendar
from touchline.sinks import FolderTarget
from touchline.sources.tables import Tables
from touchline.streaming import matches, results, squads

STREAMED_TABLES = (
    results.RESULT_VERSIONS,
    results.LIVE_STANDINGS,
    results.FEED_LATENESS,
    squads.LIVE_SQUAD_VALUES,
    matches.LIVE_MATCH_DATA,
    matches.LIVE_UNPLAYED_GAMES,
)


def start_stream(
    table: str,
    tables: Tables,
    config: Config,
    target: FolderTarget,
    interval: str | None = None,
) -> StreamingQuery:
    """Start the query that updates one of STREAMED_TABLES as files are added to the feed tables.

    Static lookup data, such as the season calendar or the squad values, is computed from the
    feed tables as of query start.
    """
    match table:
        case results.RESULT_VERSIONS:
            stream = tables.stream("match_results")
            return results.ingest_results(stream, config.leagues, target, interval)
        case results.LIVE_STANDINGS:
            return results.start_standings_stream(
                tables.stream("match_results"), target, interval
            )
        case results.FEED_LATENESS:
            return results.start_lateness_stream(
                tables.stream("match_results"), target, interval
            )
        case squads.LIVE_SQUAD_VALUES:
            stream = tables.stream("player_valuations")
            calendar = build_season_calendar(tables.results, config.leagues)
            return squads.start_squad_values_stream(
                stream, calendar, config.aliases, target, interval
            )
        case matches.LIVE_MATCH_DATA:
            streams = tables.stream("match_results"), tables.stream("match_stats")
            squad_values = shared_squad_values(
                tables.results, tables.valuations, config
            )
            return matches.start_match_data_stream(
                *streams, squad_values, config, target, interval
            )
        case matches.LIVE_UNPLAYED_GAMES:
            stream = tables.stream("fixture_snapshots")
            squad_values = shared_squad_values(
                tables.results, tables.valuations, config
            )
            return matches.start_unplayed_games_stream(
                stream, squad_values, config.aliases, target, interval
            )
    raise ValueError(
        f"No stream keeps the table {table}; choose from {STREAMED_TABLES}"
    )

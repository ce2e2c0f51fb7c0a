"""Merge one delivery of files into the incrementally maintained tables."""

from __future__ import annotations

from touchline.config import Config
from touchline.incremental.fixtures import HISTORY, merge_snapshots
from touchline.incremental.results import (
    CURRENT_MATCHES,
    merge_results,
    start_current_matches,
)
from touchline.incremental.squads import merge_valuations, start_squad_tables
from touchline.plans.results import build_season_calendar
from touchline.plans.valuations import assign_seasons
from touchline.sinks import FolderTarget
from touchline.sources.deliveries import LandingSource
from touchline.sources.feeds import Feeds
from touchline.sources.records import load_snapshots, load_valuations


def init_merged_tables(config: Config, feeds: Feeds, store: FolderTarget) -> None:
    """Initialize any missing merged tables from the feeds."""
    start_current_matches(feeds.results, store)
    calendar = build_season_calendar(feeds.results, config.leagues)
    start_squad_tables(
        assign_seasons(feeds.valuations, calendar), config.aliases, store
    )
    if not store.exists(HISTORY):
        merge_snapshots(feeds.snapshots, store)


def merge_delivery(
    config: Config, delivery: LandingSource, store: FolderTarget
) -> None:
    """Merge a delivery into the current matches, the squad values and the fixture history.

    Results are merged first so that valuations can be assigned to any new season in the same run.
    Each step is idempotent, so an interrupted merge can be completed by rerunning it.
    """
    merge_results(delivery, store)
    calendar = build_season_calendar(store.read(CURRENT_MATCHES), config.leagues)
    valuations = load_valuations(delivery, store, config.day_formats.get("valuations"))
    merge_valuations(assign_seasons(valuations, calendar), config.aliases, store)
    merge_snapshots(load_snapshots(delivery, store), store)

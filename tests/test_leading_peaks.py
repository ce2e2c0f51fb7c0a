"""Test that pruning to the top player peaks gives the same squad values as using all peaks."""

from __future__ import annotations

import random

from tests.comparing import assert_same_rows
from tests.rows import alias, league_config_row, result, valuation
from touchline.plans import squads
from touchline.plans.results import build_season_calendar
from touchline.plans.valuations import compute_player_peaks, load_seasonal_valuations
from touchline.sources.tables import Tables
from touchline.workspace import materialize


def test_small_partitions_prune_peaks_without_changing_squad_values(
    spark, data_dir_with
):
    rng = random.Random(5)
    club_sizes = {"Unattached": 1_500, "Alder": 90, "Alder FC": 90, "Birch": 20}
    rows = [
        valuation(rng.randrange(size), rng.choice([None, *range(12)]), club)
        for club, size in club_sizes.items()
        for _ in range(size)
    ]
    data_dir = data_dir_with(
        match_results=[result(1)],
        league_config=[league_config_row()],
        player_valuations=[*rows, valuation(None, 99), valuation(99, None, "Birch")],
        team_aliases=[alias("valuations", "Alder FC", "Alder")],
    )
    tables = Tables(spark, data_dir)
    seasonal_valuations = load_seasonal_valuations(tables)
    aliases = tables.aliases
    calendar = build_season_calendar(tables.results, tables.leagues)
    top_peaks = squads.compute_top_peaks(tables.valuations, calendar, task_rows=150)
    assert top_peaks.rdd.getNumPartitions() > len(rows) / 150

    top_peaks, all_peaks = materialize(top_peaks), compute_player_peaks(
        seasonal_valuations
    )
    assert (
        2 * squads.SQUAD_SIZE
        < top_peaks.filter("current_club_name = 'Unattached'").count()
        < 300
    )
    assert_same_rows(
        *(
            squads.compute_squad_values(df, aliases).collect()
            for df in (top_peaks, all_peaks)
        )
    )
    merged = squads.compute_merged_squad_values(seasonal_valuations, aliases).drop(
        "valued_players"
    )
    assert_same_rows(
        squads.compute_team_values_from_top_peaks(top_peaks, aliases).collect(),
        merged.collect(),
    )

"""Test the cleaning, validation, squad value and next-fixture rules on hand-written cases.

The malformed values in these tests are synthetic.
"""

from __future__ import annotations

import math
from datetime import date

import pytest

from tests.comparing import collect_sorted_rows
from tests.rows import (
    alias,
    league_config_row,
    fixture_entry,
    result,
    snapshot,
    stats_row,
    valuation,
)
from touchline.plans import fixtures, results, squads, stats, valuations
from touchline.sources.tables import Tables

INITIAL_TABLES = {"match_results": [result(1)], "league_config": [league_config_row()]}


@pytest.fixture(scope="module")
def squad_dir(data_dir_with):
    values_by_club = {
        "deep": range(1, 26),
        "level": [10] * 24,
        "full": [*range(1, 24), None],
        "short": [4, 8],
        "gap": [4, math.nan],
        "Twin FC": [1],
        "Twin": [3, 5],
    }
    rows = [
        valuation(n, v, club)
        for club, values in values_by_club.items()
        for n, v in enumerate(values)
    ]
    aliases = [alias("valuations", "Twin FC", "Twin")]
    return data_dir_with(
        **INITIAL_TABLES, player_valuations=rows * 2, team_aliases=aliases
    )


def test_squad_value_is_mean_of_top_23_peaks(spark, squad_dir):
    assert collect_sorted_rows(
        squads.squad_values(spark, squad_dir), "team", "avg_squad_value"
    ) == [
        ("Twin", 1.0),
        ("Twin", 4.0),
        ("deep", 14.0),
        ("full", 12.0),
        ("gap", None),
        ("level", 10.0),
        ("short", 6.0),
    ]


def test_merged_squad_values_deduplicate_players_and_skip_unvalued(spark, squad_dir):
    merged = {
        row.team: row[2:]
        for row in squads.squad_values_merged(spark, squad_dir).collect()
    }
    assert (merged["Twin"], merged["gap"], merged["deep"]) == (
        (2, 4.0),
        (1, 4.0),
        (25, 14.0),
    )


def test_squad_size_and_skip_unvalued_are_configurable(spark, squad_dir):
    peaks = valuations.player_peak_values(spark, squad_dir)
    values_df = squads.compute_squad_values(
        peaks, Tables(spark, squad_dir).aliases, 2, skip_unvalued=True
    )
    values_by_club = dict(
        collect_sorted_rows(values_df, "current_club_name", "avg_squad_value")
    )
    assert (values_by_club["deep"], values_by_club["gap"]) == (24.5, 4.0)


def test_pruning_valuations_does_not_change_squad_values(spark, messy_dir):
    tables = Tables(spark, messy_dir)
    history = valuations.build_daily_valuations(tables.valuations, tables.aliases)
    valid_matches = results.get_valid_matches(tables.results)
    pruned, unpruned = (
        squads.compute_in_season_squad_values(valid_matches, history, 2, n)
        for n in (1, 100)
    )
    assert collect_sorted_rows(pruned) == collect_sorted_rows(unpruned)


def test_season_spans_earliest_kickoff_across_leagues_to_next_season(
    spark, data_dir_with
):
    expected_seasons = {
        "2021-08-07": None,
        "2021-08-07 15:00:00": "2021-2022",
        "2022-10-01": "2021-2022",
        "2023-08-12": "2021-2022",
        "2031-01-01": "2023-2024",
        "2024-02-30": None,
    }
    data_dir = data_dir_with(
        match_results=[
            result(1, kickoff="2021-08-14 15:00:00", year=2021),
            result(2, kickoff="2021-08-07 15:00:00", year=2021, league="N2"),
            result(3, kickoff="2022-08-13 15:00:00", year=2022),
            result(4, kickoff="2023-08-12 15:00:00", year=2023),
        ],
        league_config=[
            league_config_row("N1", [2021, 2023]),
            league_config_row("N2", [2021]),
        ],
        player_valuations=[
            valuation(n, 1, date=day) for n, day in enumerate(expected_seasons)
        ],
    )
    actual = collect_sorted_rows(
        valuations.valuation_seasons(spark, data_dir), "player_id", "season"
    )
    assert actual == list(enumerate(expected_seasons.values()))


def test_malformed_values_are_reported_without_dropping_rows(
    spark, data_dir_with, reported
):
    data_dir = data_dir_with(
        match_results=[
            result(1),
            result(2, goals=(-1, 0), xg=("NaN", "1,25"), kickoff="TBD"),
        ],
        match_stats=[
            stats_row(),
            stats_row(date="31/01/2024"),
            stats_row(date="", league="Cup"),
        ],
        player_valuations=[valuation(1, 5), *[valuation(2, 5, date="2024-02-30")] * 3],
        league_config=[league_config_row()] * 2,
    )
    assert results.clean_results(spark, data_dir).count() == 2
    assert stats.clean_match_stats(spark, data_dir).count() == 2
    assert squads.squad_values(spark, data_dir).count() == 1
    assert reported("clean_results")["unreadable_cells"] == 4
    assert reported("clean_match_stats") == {"unreadable_dates": 1}
    assert reported("squad_values") == {"unreadable_dates": 3}


def test_invalid_latest_version_is_quarantined(spark, data_dir_with, target, reported):
    versions = [
        result(1, kickoff="TBD"),
        result(1, fetch=1),
        result(1, fetch=1),
        result(2),
    ]
    versions += [result(2, away="Alder", goals=None, fetch=1), result(3, home="")]
    valid_df = results.valid_matches(
        spark, data_dir_with(match_results=versions), target=target
    )
    assert collect_sorted_rows(valid_df, "match_id") == [(1,)]
    assert collect_sorted_rows(
        target.read("valid_matches_quarantine"), "match_id", "reasons"
    ) == [
        (2, "unreadable_goals,team_plays_itself"),
        (3, "missing_team"),
    ]
    assert reported("valid_matches") == {
        "written_rows": 1,
        "valid": 1,
        "quarantined": 2,
    }


def test_valuation_history_deduplicates_per_day_and_quarantines_invalid_rows(
    spark, data_dir_with, target
):
    rows = [
        valuation(1, 9),
        valuation(1, 5, "B", fetch=1),
        valuation(1, 5, "A", fetch=1),
    ]
    rows += [valuation(1, 4, date="2024-09-01 23:00:00", fetch=1)]
    rows += [
        valuation(1, 6, date="2025-01-01"),
        valuation(None, 0),
        valuation(2, 1, None, "TBD"),
    ]
    data_dir = data_dir_with(player_valuations=rows)
    assert collect_sorted_rows(
        valuations.valuation_history(spark, data_dir, target=target)
    ) == [
        (1, date(2024, 9, 1), 5.0, "A", 1, None, date(2025, 1, 1)),
        (1, date(2025, 1, 1), 6.0, "Alder FC", 2, 5.0, None),
    ]
    assert collect_sorted_rows(
        target.read("valuation_history_quarantine"), "date", "reasons"
    ) == [
        ("2024-09-01", "missing_player,no_positive_value"),
        ("TBD", "missing_club,unreadable_date"),
    ]


def test_next_matchday_is_first_listed_in_latest_snapshot(spark, data_dir_with):
    entries = [
        fixture_entry(1, status="FINISHED"),
        fixture_entry(2, matchday=4),
        fixture_entry(3, matchday=3),
    ]
    snapshots = [
        snapshot(9, [fixture_entry(7)]),
        snapshot(1, [fixture_entry(8)], fetch=1),
        snapshot(
            2,
            [
                *entries,
                None,
                fixture_entry(4, matchday=4),
                fixture_entry(5, status="scheduled"),
            ],
            fetch=1,
        ),
        snapshot(3, [fixture_entry(9)], "emptied"),
        snapshot(4, [], "emptied", fetch=1),
    ]
    tables = Tables(spark, data_dir_with(fixture_snapshots=snapshots))
    inputs = tables.snapshots, tables.aliases
    assert collect_sorted_rows(
        fixtures.get_next_round(*inputs), "fixture_id", "entry_no"
    ) == [(2, 2), (4, 5)]
    assert collect_sorted_rows(
        fixtures.get_next_round(*inputs, status=None), "fixture_id"
    ) == [(1,), (5,)]
    lowest_round = fixtures.get_lowest_open_round(*inputs)
    assert collect_sorted_rows(
        lowest_round, "entry_no", "matchday", "first_listed_matchday"
    ) == [(3, 3, 4)]

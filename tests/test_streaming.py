"""Test that streams converge to the batch result regardless of arrival order and restarts."""

from __future__ import annotations

import random
from pathlib import Path

import pytest

from tests import rows
from tests.comparing import collect_sorted_rows
from touchline.sources.tables import Tables
from touchline.streaming import matches, results, squads
from touchline.streaming.jobs import start_stream
from touchline.workspace import get_shared_dir

FEEDS = ("match_results", "match_stats", "player_valuations", "fixture_snapshots")


@pytest.fixture
def after(spark, data_dir_with, target):
    """Return a function that appends input rows, runs a stream to completion and reads its output."""
    data_dir = data_dir_with(league_config=[rows.league_config_row()])

    def run_stream(table, **rows_by_feed):
        for feed, new_rows in rows_by_feed.items():
            rows.append_parquet_file(data_dir, feed, new_rows)
        tables = Tables(spark, data_dir)
        start_stream(table, tables, tables.config, target).awaitTermination()
        return target.read(table)

    return run_stream


def test_corrected_result_retracts_points_and_teams(spark, after):
    def stream_standings(*versions):
        return collect_sorted_rows(
            after(results.LIVE_STANDINGS, match_results=versions), "team", "points"
        )

    staged_before = set(Path(get_shared_dir(spark)).rglob("*.parquet"))
    assert stream_standings(rows.result(1, fetch=1)) == [("Alder", 3), ("Birch", 0)]
    corrected = rows.result(1, away="Cedar", goals=(2, 2), fetch=2)
    assert stream_standings(corrected, rows.result(1, fetch=0)) == [
        ("Alder", 1),
        ("Cedar", 1),
    ]
    assert stream_standings(rows.result(1, goals=None, fetch=3)) == []
    assert stream_standings(corrected) == []
    assert set(Path(get_shared_dir(spark)).rglob("*.parquet")) == staged_before


def test_result_is_written_immediately_and_enriched_by_late_stats(after):
    def stream_shots(**rows_by_feed):
        return collect_sorted_rows(
            after(matches.LIVE_MATCH_DATA, **rows_by_feed), "home_team_shots"
        )

    assert stream_shots(match_results=[rows.result(1)]) == [(None,)]
    assert stream_shots(match_stats=[rows.stats_row(home_team_shots=3)]) == [(3.0,)]
    assert stream_shots(match_stats=[rows.stats_row(home_team_shots=4)]) == [
        (3.0,),
        (4.0,),
    ]


def test_player_enters_top_23_after_higher_valuation(after):
    def stream_squad_value(*valuations, **other_feeds):
        output_df = after(
            squads.LIVE_SQUAD_VALUES, player_valuations=valuations, **other_feeds
        )
        return output_df.first()["avg_squad_value"]

    squad = [rows.valuation(player, player) for player in range(1, 26)]
    assert stream_squad_value(*squad, match_results=[rows.result(1)]) == 14.0
    assert stream_squad_value(rows.valuation(1, 26), rows.valuation(25, 1)) == 15.0


def test_squad_values_stream_handles_100_seasons(after):
    years = range(1925, 2025)
    output_df = after(
        squads.LIVE_SQUAD_VALUES,
        league_config=[rows.league_config_row(seasons=list(years))],
        match_results=[
            rows.result(y, kickoff=f"{y}-08-17 15:00:00", year=y) for y in years
        ],
        player_valuations=[rows.valuation(1, 5, date="1966-07-30")],
    )
    assert collect_sorted_rows(output_df, "season", "avg_squad_value") == [
        ("1965-1966", 5.0)
    ]


def test_stale_snapshot_does_not_restore_played_fixtures(after):
    def count_unplayed_games(*snapshots):
        return after(matches.LIVE_UNPLAYED_GAMES, fixture_snapshots=snapshots).count()

    assert count_unplayed_games(rows.snapshot(1, [rows.fixture_entry(1)], fetch=1)) == 1
    assert (
        count_unplayed_games(
            rows.snapshot(2, [rows.fixture_entry(1, status="FINISHED")], fetch=3)
        )
        == 0
    )
    assert count_unplayed_games(rows.snapshot(3, [rows.fixture_entry(1)], fetch=2)) == 0


def test_snapshot_rewrites_only_affected_partition(after, target):
    table = matches.LIVE_UNPLAYED_GAMES
    after(
        table,
        fixture_snapshots=[
            rows.snapshot(n, [rows.fixture_entry(n)], f"C{n}") for n in range(20)
        ],
    )
    paths_before = set(target.paths(table))
    assert (
        after(table, fixture_snapshots=[rows.snapshot(20, [], "C0", fetch=1)]).count()
        == 19
    )
    assert len(paths_before - set(target.paths(table))) == 1 < len(paths_before)


def test_many_to_many_join_does_not_use_state_store(after, target):
    table = matches.LIVE_MATCH_DATA
    versions = [rows.result(n, goals=(n, 0)) for n in range(300)]
    stats_rows = [rows.stats_row(home_team_shots=n) for n in range(4)]
    after(table, match_results=versions[:200], match_stats=stats_rows[:1])
    output_df = after(table, match_results=versions[200:], match_stats=stats_rows[1:])
    expected = [(goals, float(n)) for goals in range(300) for n in range(4)]
    assert (
        collect_sorted_rows(output_df, "home_team_goals", "home_team_shots") == expected
    )
    assert not Path(target.path, table, "progress", "state").exists()


@pytest.mark.parametrize("ratio", [0, matches.MAX_LOG_RATIO])
def test_log_is_prefiltered_by_semi_join_only_above_max_ratio(
    after, monkeypatch, written_plans, ratio
):
    monkeypatch.setattr(matches, "MAX_LOG_RATIO", ratio)
    after(
        matches.LIVE_MATCH_DATA, match_results=[rows.result(1), rows.result(2, "Oak")]
    )
    output_df = after(matches.LIVE_MATCH_DATA, match_stats=[rows.stats_row()])
    plan_lines = "".join(written_plans()).splitlines()
    assert any("LeftSemi" in line and "game_date" in line for line in plan_lines) == (
        ratio == 0
    )
    assert collect_sorted_rows(output_df, "home_team", "home_team_shots") == [
        ("Alder", 12.0),
        ("Oak", None),
    ]

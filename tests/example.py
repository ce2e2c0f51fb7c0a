"""Landing files for a few synthetic matches, with hand-computed rows for both output tables."""

from __future__ import annotations

import json
from datetime import date

from tests import rows

CONFIGURATION = {
    "leagues": [
        {"league": "EPL", "seasons": [2023, 2024], "stats_league": "Premier League"}
    ],
    "alias_preset": "england",
}

_WOLVES = "Wolverhampton Wanderers"

_STATS_CSV = """\
League,Date,Home_Team,Away_Team,Home_Team_Shots
Premier League,2023-08-11,Arsenal,Wolves,15
Other Cup,2024-05-19,West Ham,Arsenal,4
Premier League,2024-08-16,Leeds,Arsenal,10
"""

# Arsenal averages (120 + 80) / 2 in the first season, whose window includes the summer and the
# morning of the next opening day, and (150 + 70) / 2 in the second, whose window is open-ended.
_VALUATIONS_CSV = """\
player_id,date,market_value_in_eur,current_club_name
1,2023-07-01,999,Arsenal FC
1,2023-09-01,100,Arsenal FC
1,2024-06-15,120,Arsenal FC
2,2024-08-16,80,Arsenal FC
1,2024-08-17,150,Arsenal FC
1,2024-12-01,140,Arsenal FC
2,2030-01-01,70,Arsenal FC
3,2023-10-01,40,West Ham United
4,2023-10-01,60,West Ham United FC
5,2024-09-01,30,Leeds United
6,2023-10-01,20,Wolverhampton Wanderers FC
7,2023-10-01,,Wolverhampton Wanderers FC
8,2023-10-01,500,
"""

_FIXTURES = [
    rows.fixture_entry(
        1, "Leeds United FC", "Arsenal FC", 1, "FINISHED", "2024-08-16T19:00:00Z"
    ),
    rows.fixture_entry(
        2, "Arsenal FC", "Leeds United FC", 4, kickoff="2024-09-14T23:30:00Z"
    ),
    rows.fixture_entry(
        3, "AFC Bournemouth", "Alder FC", 4, kickoff="2024-09-15T13:00:00Z", year=None
    ),
    rows.fixture_entry(4, "Fulham FC", "Arsenal FC", 3, kickoff="2024-10-02T18:45:00Z"),
]

LANDING_FILES = {
    "results/league=EPL/season_year=2023/results.jsonl": rows.to_json_lines(
        rows.result(1, "Arsenal", _WOLVES, (2, 1), kickoff="2023-08-11 19:00:00"),
        rows.result(2, "West Ham", "Arsenal", (0, 3), kickoff="2024-05-19 15:00:00"),
    ),
    "results/league=EPL/season_year=2024/results.jsonl": rows.to_json_lines(
        rows.result(3, "Leeds", "Arsenal", (1, 1), kickoff="2024-08-16 19:00:00"),
        rows.result(4, None, "Arsenal", (0,), None, "2024-08-24 14:00:00")
        | {"h": "unknown"},
    ),
    "stats/stats.csv": _STATS_CSV,
    "valuations/valuations.csv": _VALUATIONS_CSV,
    "fixtures/league=PL/fixtures.json": json.dumps({"matches": _FIXTURES}),
}

_SQUAD_VALUE_COLUMNS = ("home_team_avg_squad_value", "away_team_avg_squad_value")

PLAYED_COLUMNS = (
    "game_date",
    "home_team",
    "away_team_goals",
    "home_team_shots",
    *_SQUAD_VALUE_COLUMNS,
)
EXPECTED_PLAYED_ROWS = [
    # Stats join via an alias. The away squad value is null as it includes a null valuation.
    (date(2023, 8, 11), "Arsenal", 1, 15.0, 100.0, None),
    # Stats are from another league. The home team has two spellings, so the join yields two rows.
    (date(2024, 5, 19), "West Ham", 3, None, 40.0, 100.0),
    (date(2024, 5, 19), "West Ham", 3, None, 60.0, 100.0),
    # The home team's stats alias differs from its name in the results, so the join finds no match.
    (date(2024, 8, 16), "Leeds", 1, None, 30.0, 110.0),
    (date(2024, 8, 24), None, None, None, None, 110.0),
]

# Matchday 4 is listed before matchday 3, and its first entry determines the season for both rows.
UNPLAYED_COLUMNS = (
    "season",
    "game_date",
    "game_time",
    "home_team",
    "away_team",
    *_SQUAD_VALUE_COLUMNS,
)
EXPECTED_UNPLAYED_ROWS = [
    ("2024-2025", date(2024, 9, 14), "23:30:00", "Arsenal", "Leeds", 110.0, 30.0),
    ("2024-2025", date(2024, 9, 15), "13:00:00", "Bournemouth", "Alder FC", None, None),
]

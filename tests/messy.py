"""Generate a small football dataset in which about one row in six has a data quality issue.

All data is synthetic, including the deliberately corrupted text and files.
"""

from __future__ import annotations

import csv
import io
import itertools
import json
import math
import random
from datetime import datetime, timedelta

from tests import rows
from touchline.sources.schemas import MEASURE_COLUMNS

# The last two names sort in opposite order by code point and by UTF-16 code unit.
TEAMS = (
    "Alder",
    "Birch",
    'Cedar, "Old"',
    "Élm",
    "Fir\0A",
    "Fir\0B",
    "\U0001f332 Pine",
    "Ｙew",
)
DECOMPOSED_NAME = "E\N{COMBINING ACUTE ACCENT}lm"
EDGE_CASE_NAMES = (
    None,
    "",
    "ALDER",
    " Alder",
    DECOMPOSED_NAME,
    "Birch\xa0",
    "Alder" * 200,
    "Ab",
)
EDGE_CASE_TIMES = (
    None,
    "",
    "TBD",
    "31/01/2024",
    "2024-02-30 15:00:00",
    "2024-08-17 24:00:00",
    "2024-8-17",
    "2024-08-17 15:00:00\n",
    "2024-03-10 02:30:00",
    "2024-03-10T02:30:00Z",
)
EDGE_CASE_SCORES = (
    None,
    "",
    "-1",
    "1,25",
    "NaN",
    " 2",
    "1e2",
    "007",
    "٣",
    "1234567890",
    "0",
)
EDGE_CASE_NUMBERS = (None, math.nan, math.inf, -math.inf, 0.0, -1.0, 900.0)
YEARS = (2021, 2023, 2024)
LEAGUE_TITLES = {"N1": "North One", "N2": "North Two"}


class _MessyDataGenerator:
    def __init__(self, seed: int):
        self.random = random.Random(seed)

    def rarely(self, default, edge_cases, probability=0.04):
        return (
            self.random.choice(edge_cases)
            if self.random.random() < probability
            else default
        )

    def repeated(self, items):
        items = items + self.random.sample(items, len(items) // 10)
        self.random.shuffle(items)
        return items

    def games(self):
        """Yield games for two divisions, reassigning teams each season. Many kick-offs coincide."""
        for year in YEARS:
            teams = self.random.sample(TEAMS, len(TEAMS))
            for league, league_teams in (("N1", teams[:4]), ("N2", teams[4:])):
                for home, away in itertools.permutations(league_teams, 2):
                    kickoff = datetime(year, 8, 10, 15) + timedelta(
                        14 * self.random.randrange(20)
                    )
                    yield league, year, kickoff, home, away

    def result(self, match_id, game, fetch):
        league, year, kickoff, home, away = game
        goals = [
            self.rarely(self.random.randrange(4), EDGE_CASE_SCORES, 0.02) for _ in "ha"
        ]
        xg = [
            self.rarely(self.random.randrange(1, 30) / 8, EDGE_CASE_SCORES[:-2])
            for _ in "ha"
        ]
        return rows.result(
            match_id,
            self.rarely(home, (*EDGE_CASE_NAMES, away)),
            self.rarely(away, EDGE_CASE_NAMES, 0.02),
            self.rarely(goals, [None], 0.01),
            self.rarely(xg, [None, (0, 0)]),
            self.rarely(str(kickoff), EDGE_CASE_TIMES),
            self.rarely(league, ("", "n1"), 0.02),
            year,
            fetch,
        )

    def stats_row(self, game):
        league, _, kickoff, home, away = game
        match_date = kickoff.date() + timedelta(self.rarely(0, (-1, 1), 0.1))
        defaults = rows.stats_row()
        measures = {
            name: self.rarely(
                defaults[name] + self.random.randrange(3) - 1, EDGE_CASE_NUMBERS, 0.005
            )
            for name in MEASURE_COLUMNS
        }
        return rows.stats_row(
            self.rarely(home.replace("Alder", "Ald"), EDGE_CASE_NAMES),
            self.rarely(away, (*EDGE_CASE_NAMES, f"{away} Utd")),
            self.rarely(str(match_date), EDGE_CASE_TIMES),
            self.rarely(LEAGUE_TITLES[league], (None, "north one", "Cup")),
            self.random.randrange(2) * 40,
            **self.rarely(measures, [dict.fromkeys(MEASURE_COLUMNS)], 0.02),
        )

    def valuations(self, player_ids):
        """Yield skewed valuations: the first club has well over 23 players, the others fewer."""
        clubs = [
            *[f"{team} FC" for team in TEAMS],
            *["Alder FC"] * 9,
            "Birch Town",
            "Unattached",
        ]
        for player_id in player_ids:
            club = self.random.choice(clubs)
            valued_at = datetime(2021, 7, 27)
            while valued_at.year < 2026:
                club = self.rarely(club, clubs, 0.2)
                yield rows.valuation(
                    self.rarely(player_id, [None], 0.01),
                    self.rarely(
                        self.random.choice((10.0, 20.0, 25.0, 50.0, 125.0)),
                        EDGE_CASE_NUMBERS,
                    ),
                    self.rarely(club, EDGE_CASE_NAMES, 0.02),
                    self.rarely(
                        str(valued_at.date()),
                        (*EDGE_CASE_TIMES, f"{valued_at.date()} 15:00:00"),
                    ),
                    self.random.randrange(3) * 20,
                )
                valued_at += timedelta(
                    self.random.choice((0, 14, 98, 182, 182, 365, 366))
                )

    def entries(self, games, fetch):
        fixture_entries = []
        for fixture_id, (_, year, kickoff, home, away) in enumerate(games):
            kickoff += timedelta(self.rarely(0, (-7, 7), 0.15))
            status = "FINISHED" if fixture_id < 2 * fetch else "SCHEDULED"
            entry = rows.fixture_entry(
                self.rarely(fixture_id, (None, 0)),
                self.rarely(f"{home} FC", EDGE_CASE_NAMES),
                f"{away} FC",
                self.rarely(fixture_id // 3 + 2, (None, 1), 0.1),
                self.rarely(status, (None, "scheduled", "POSTPONED"), 0.1),
                self.rarely(f"{kickoff:%Y-%m-%dT%H:%M:%SZ}", EDGE_CASE_TIMES, 0.1),
                self.rarely(year, [None]),
            )
            fixture_entries += self.rarely([entry], ([None], [entry, entry]), 0.1)
        return fixture_entries

    def csv_file(self, records):
        columns = self.random.sample(list(records[0])[:-1], len(records[0]) - 1)
        content = io.StringIO()
        writer = csv.writer(content, lineterminator=self.random.choice(("\n", "\r\n")))
        writer.writerow([self.rarely(name, [name.upper()], 0.3) for name in columns])
        for record in records:
            cells = [
                self.rarely(record[name], ("NA", "?", "55%", "NULL"), 0.02)
                for name in columns
            ]
            writer.writerow(self.rarely(cells, ([], cells[:2], [*cells, "extra"]), 0.1))
        return content.getvalue()

    def files(self, games):
        for league in LEAGUE_TITLES:
            season_games = [
                (i, game)
                for i, game in enumerate(games)
                if game[:2] == (league, YEARS[-1])
            ]
            for fetch in (100, 101):
                content = rows.to_json_lines(
                    *[self.result(i, game, fetch) for i, game in season_games]
                )
                content += '\n{"id": 5, "h"\n{"h": "x"}'
                yield "results", content, league, YEARS[-1], fetch
                payload = {
                    "matches": self.entries(
                        [game for _, game in season_games], fetch - 98
                    )
                }
                yield "fixtures", json.dumps(
                    payload, indent=fetch - 100
                ), league, None, fetch
            yield "results", "Too many requests", league, YEARS[-1], 102
            yield "stats", self.csv_file(
                [self.stats_row(game) for _, game in season_games]
            )
            yield "valuations", self.csv_file(list(self.valuations(range(50, 70))))
        yield "results", rows.to_json_lines(self.result(900, games[-1], 0)), None, None
        yield "fixtures", '{"matches": [{"id": 1', "N2", None, 103
        yield "fixtures", "{}", None
        for feed in ("results", "stats", "valuations", "fixtures"):
            yield feed, ""

    def tables(self):
        games = list(self.games())
        played = [
            (i, game) for i, game in enumerate(games) if self.random.random() < 0.92
        ]
        played += [(1000 + i, game) for i, game in self.random.sample(played, 4)]
        results = [
            self.result(match_id, game, fetch)
            for match_id, game in played
            for fetch in self.rarely([0], ([0, 45], [-900, 0, 0.5, 150]), 0.25)
        ]
        snapshots = [
            (
                self.entries([g for g in games if g[:2] == (league, YEARS[-1])], fetch),
                league,
                fetch,
            )
            for league in LEAGUE_TITLES
            for fetch in (3, 0, 1, 1, 3)
        ]
        snapshots += [
            ([rows.fixture_entry(1)], "C3", 0),
            ([], "C3", 1),
            (None, "C4", 0),
        ]
        return {
            "match_results": self.repeated(results),
            "match_stats": self.repeated(
                [self.stats_row(game) for game in games + games[::2]]
            ),
            "player_valuations": self.repeated(list(self.valuations(range(-2, 70)))),
            "fixture_snapshots": [
                rows.snapshot(i, *args) for i, args in enumerate(snapshots)
            ],
            "landed_files": [
                rows.landing_file(i, *args) for i, args in enumerate(self.files(games))
            ],
            "team_aliases": _make_aliases(),
            "league_config": [
                rows.league_config_row("N1", [2024, 2021, 2023, 2024, None, 2030]),
                rows.league_config_row("N1", [2024]),
                rows.league_config_row("N2", [2023, 2024], "North Two"),
                rows.league_config_row("N3", None, None),
                rows.league_config_row(None, [2024], "Nowhere"),
                rows.league_config_row("n1", [], None),
            ],
        }


def _make_aliases():
    standard_aliases = [
        (feed, f"{team} FC", team)
        for feed in ("fixtures", "valuations")
        for team in TEAMS
    ]
    edge_case_aliases = [
        ("stats", "Ald", "Alder"),
        ("stats", "Élm", "Élm FC"),
        ("stats", "Birch", "Birch"),
        ("stats", "Birch Town", "Alder"),
        ("valuations", "Birch Town", "Birch"),
        ("valuations", "Birch Rovers", "Birch Town"),
    ]
    return [rows.alias(*entry) for entry in standard_aliases[:-1] + edge_case_aliases]


def generate_messy_tables(seed: int = 0) -> dict[str, list[dict]]:
    """Return the rows of all input tables. The output is deterministic for a given seed."""
    return _MessyDataGenerator(seed).tables()

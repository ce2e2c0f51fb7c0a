"""Helpers for building raw feed rows and writing them to a test data directory."""

from __future__ import annotations

import json
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from touchline.sources.schemas import MEASURE_COLUMNS, SCHEMAS


def fetch_timestamp(offset_days: float) -> datetime:
    """Return a fetch timestamp `offset_days` days after an arbitrary base date."""
    return datetime(2026, 1, 1) + timedelta(days=offset_days)


def result(
    match_id,
    home="Alder",
    away="Birch",
    goals=(1, 0),
    xg=(1.5, 0.5),
    kickoff="2024-08-17 15:00:00",
    league="N1",
    year=2024,
    fetch=0,
):
    def to_home_away_struct(pair):
        return pair and {
            key: None if x is None else str(x) for key, x in zip("ha", pair)
        }

    return {
        "match_id": match_id,
        "league": league,
        "season_year": year,
        "datetime": kickoff,
        "h": {"title": home},
        "a": {"title": away},
        "goals": to_home_away_struct(goals),
        "xg": to_home_away_struct(xg),
        "fetched_at": fetch_timestamp(fetch),
    }


def stats_row(
    home="Alder",
    away="Birch",
    date="2024-08-17",
    league="North One",
    fetch=0,
    **overrides,
):
    defaults = dict(
        zip(MEASURE_COLUMNS, (12.0, 8.0, 5.0, 3.0, 55.0, 45.0, 10.0, 11.0, 2.0, 1.0))
    )
    match_key = {"league": league, "date": date, "home_team": home, "away_team": away}
    return {**match_key, **defaults, **overrides, "fetched_at": fetch_timestamp(fetch)}


def valuation(player_id, market_value, club="Alder FC", date="2024-09-01", fetch=0):
    return {
        "player_id": player_id,
        "date": date,
        "market_value_in_eur": market_value,
        "current_club_name": club,
        "fetched_at": fetch_timestamp(fetch),
    }


def fixture_entry(
    fixture_id,
    home="Alder FC",
    away="Birch FC",
    matchday=1,
    status="SCHEDULED",
    kickoff="2025-03-01T15:00:00Z",
    year=2024,
):
    return {
        "id": fixture_id,
        "utcDate": kickoff,
        "status": status,
        "matchday": matchday,
        "season": year
        and {"startDate": f"{year}-08-01", "endDate": f"{year + 1}-05-31"},
        "homeTeam": {"name": home},
        "awayTeam": {"name": away},
    }


def snapshot(snapshot_id, entries, competition="C1", fetch=0):
    return {
        "snapshot_id": snapshot_id,
        "competition": competition,
        "fetched_at": fetch_timestamp(fetch),
        "matches": entries,
    }


def alias(feed, raw_name, team):
    return {"raw_name": raw_name, "feed": feed, "team": team}


def league_config_row(league="N1", seasons=(2023, 2024), stats_league="North One"):
    return {"league": league, "seasons": seasons, "stats_league": stats_league}


def landing_file(file_id, feed, content, league=None, year=None, fetch=100):
    return {
        "file_id": file_id,
        "feed": feed,
        "league": league,
        "season_year": year,
        "fetched_at": fetch_timestamp(fetch),
        "content": content,
    }


def to_json_lines(*results):
    """Serialise rows built by `result` as the JSON Lines content of a landing file."""
    field_mapping = {
        "match_id": "id",
        "xg": "xG",
        **{key: key for key in ("datetime", "h", "a", "goals")},
    }
    records = [
        {key: row[column] for column, key in field_mapping.items()} for row in results
    ]
    return "".join(f"{json.dumps(record)}\n" for record in records)


def write_files(base_dir, files):
    """Write text or bytes to paths relative to `base_dir`, and return the directory path."""
    for relative_path, content in files.items():
        path = Path(base_dir) / relative_path
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(content if isinstance(content, bytes) else content.encode())
    return str(base_dir)


def append_parquet_file(data_dir, table, rows):
    """Append rows to a table as a new Parquet part file."""
    table_dir = Path(data_dir) / f"{table}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    arrow_table = pa.Table.from_pylist(list(rows), to_arrow_schema(SCHEMAS[table]))
    pq.write_table(
        arrow_table, table_dir / f"part-{len(list(table_dir.iterdir())):03d}.parquet"
    )


def write_tables(data_dir, **rows_by_table):
    """Write all input tables, empty unless rows are provided, and return the directory path."""
    assert set(rows_by_table) <= set(SCHEMAS)
    for table in SCHEMAS:
        append_parquet_file(data_dir, table, rows_by_table.get(table, ()))
    return str(data_dir)

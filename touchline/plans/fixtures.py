"""Flatten fixture lists and select each competition's next round.

Each snapshot row holds a complete fixture list, so rounds are selected with array functions within
the row. Only the selected entries are shuffled when finding the latest snapshot.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.config import apply_aliases
from touchline.functions.calendar import format_time, season_from_dates
from touchline.functions.parsing import parse_utc_time
from touchline.operators.ranking import first_per_group
from touchline.plans.results import GAME_COLUMNS, with_game_date_and_time
from touchline.sources.schemas import TEAM_COLUMNS
from touchline.sources.tables import DataDir, open_tables

SCHEDULED = "SCHEDULED"
SNAPSHOT_COLUMNS = ("snapshot_id", "competition", "fetched_at")
COMPETITION_BUCKETS = 16


def competition_bucket() -> Column:
    """Return a competition's storage bucket, so that an update leaves other buckets untouched."""
    return F.pmod(F.xxhash64("competition"), F.lit(COMPETITION_BUCKETS))


def get_latest_snapshots(snapshots: DataFrame) -> DataFrame:
    """Return each competition's latest snapshot, even if its fixture list is empty."""
    newest_first = [F.desc("fetched_at"), F.desc("snapshot_id")]
    return first_per_group(snapshots, ["competition"], newest_first)


def _entry_season(entry: Column) -> Column:
    return season_from_dates(entry["season"]["startDate"], entry["season"]["endDate"])


def _filter_entries_by_status(status: str | None) -> Column:
    """Return the entries with `status` (all if None), each paired with its list position."""
    indexed_entries = F.transform(
        "matches",
        lambda entry, index: F.struct(index.alias("position"), entry.alias("entry")),
    )
    if status is None:
        return indexed_entries
    return F.filter(indexed_entries, lambda item: item["entry"]["status"] == status)


def _filter_entries_by_matchday(matchday: Column) -> Column:
    return F.filter("entries", lambda item: item["entry"]["matchday"] == matchday)


def _flatten_entries(exploded: DataFrame, aliases: DataFrame | None) -> DataFrame:
    """Flatten `position` and `entry` into typed top-level columns."""
    flattened = exploded.withColumns(
        {
            "entry_no": F.col("position") + 1,
            "fixture_id": F.col("entry.id"),
            "status": F.col("entry.status"),
            "matchday": F.col("entry.matchday"),
            "season": _entry_season(F.col("entry")),
            "game_datetime": parse_utc_time(F.col("entry.utcDate")),
            "home_team": F.col("entry.homeTeam.name"),
            "away_team": F.col("entry.awayTeam.name"),
        }
    ).drop("position", "entry")
    return (
        flattened
        if aliases is None
        else apply_aliases(flattened, aliases, "fixtures", *TEAM_COLUMNS)
    )


def explode_fixture_entries(
    snapshots: DataFrame, aliases: DataFrame | None = None
) -> DataFrame:
    """Return one row per fixture list entry, numbered from 1 within each snapshot.

    If `aliases` is given, team names are mapped to the spellings used by the results feed.
    """
    entries = F.posexplode("matches").alias("position", "entry")
    return _flatten_entries(snapshots.select(*SNAPSHOT_COLUMNS, entries), aliases)


def select_first_listed_rounds(
    snapshots: DataFrame, status: str | None = SCHEDULED
) -> DataFrame:
    """Filter each snapshot to the `entries` with `status` on the first such entry's matchday."""
    filtered = snapshots.select(
        *SNAPSHOT_COLUMNS, _filter_entries_by_status(status).alias("entries")
    )
    return filtered.withColumn(
        "entries", _filter_entries_by_matchday(F.get("entries", 0)["entry"]["matchday"])
    )


def explode_round_fixtures(rounds: DataFrame, aliases: DataFrame) -> DataFrame:
    """Explode `select_first_listed_rounds` output, giving each row its round's first season.

    The season is taken from the first entry in the round.
    """
    with_season = rounds.withColumn(
        "round_season", _entry_season(F.get("entries", 0)["entry"])
    )
    exploded = with_season.select(
        *SNAPSHOT_COLUMNS, "round_season", F.inline("entries")
    )
    games = _flatten_entries(exploded, aliases).drop("season")
    return with_game_date_and_time(games.withColumnRenamed("round_season", "season"))


def get_next_round(
    snapshots: DataFrame, aliases: DataFrame, status: str | None = SCHEDULED
) -> DataFrame:
    """Return each competition's next fixtures: the first listed round in its latest snapshot.

    Lists are ordered by kick-off time, so this may not be the lowest open matchday; use
    `get_lowest_open_round` for that.
    """
    return explode_round_fixtures(
        get_latest_snapshots(select_first_listed_rounds(snapshots, status)), aliases
    )


def get_lowest_open_round(
    snapshots: DataFrame, aliases: DataFrame, status: str | None = SCHEDULED
) -> DataFrame:
    """Return each latest snapshot's fixtures on its lowest open matchday, ignoring list order."""
    entries_with_matchday = F.filter(
        _filter_entries_by_status(status),
        lambda item: item["entry"]["matchday"].isNotNull(),
    )
    matchdays = F.col("entries.entry.matchday")
    exploded = (
        get_latest_snapshots(
            snapshots.select(*SNAPSHOT_COLUMNS, entries_with_matchday.alias("entries"))
        )
        .withColumn("lowest", F.array_min(matchdays))
        .withColumn("first_listed_matchday", F.get(matchdays, 0))
        .select("competition", "lowest", "first_listed_matchday", F.inline("entries"))
        .filter(F.col("entry.matchday") == F.col("lowest"))
    )
    return _flatten_entries(exploded, aliases).select(
        "competition",
        "entry_no",
        "matchday",
        "first_listed_matchday",
        "season",
        "game_datetime",
        *TEAM_COLUMNS,
    )


def fixture_listings(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Return one cleaned row per entry of every snapshot, historical and current."""
    tables = open_tables(spark, data_dir)
    return explode_fixture_entries(tables.snapshots, tables.aliases).select(
        "snapshot_id",
        "entry_no",
        "competition",
        "fetched_at",
        "fixture_id",
        "status",
        "matchday",
        "season",
        "game_datetime",
        format_time(F.col("game_datetime")).alias("game_datetime_text"),
        *TEAM_COLUMNS,
    )


def next_fixtures(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Return the next round of every competition."""
    tables = open_tables(spark, data_dir)
    return get_next_round(tables.snapshots, tables.aliases).select(*GAME_COLUMNS)


def lowest_round_fixtures(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Return every competition's lowest open round, which surfaces rescheduled games."""
    tables = open_tables(spark, data_dir)
    return get_lowest_open_round(tables.snapshots, tables.aliases)

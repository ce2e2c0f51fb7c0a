"""Run configuration: the leagues and seasons to load, and each feed's team name aliases."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from dataclasses import dataclass, field
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from touchline.operators.lookups import lookup
from touchline.sources.presets import ALIAS_PRESETS
from touchline.sources.schemas import SCHEMAS

ALIASED_FEEDS = ("stats", "fixtures", "valuations")
CSV_FEEDS = ("stats", "valuations")


class SettingsError(ValueError):
    """Raised when a required setting is missing or a setting is not recognized."""


def reject_unknown_names(
    kind: str, names: Iterable[str], allowed_names: Iterable[str]
) -> None:
    """Raise SettingsError for unrecognized names, since they are most likely typos."""
    if unknown := sorted(set(names) - set(allowed_names)):
        raise SettingsError(f"Unknown {kind}: {', '.join(unknown)}")


def _create_local_table(
    spark: SparkSession, table_name: str, rows: list[dict]
) -> DataFrame:
    """Create a DataFrame via Arrow, so the planner knows its size and tasks need no Python workers."""
    schema = SCHEMAS[table_name]
    return spark.createDataFrame(
        pa.Table.from_pylist(rows, to_arrow_schema(schema)), schema
    )


@dataclass(frozen=True)
class Config:
    """The `league_config` and `team_aliases` DataFrames, which both grow with the number of leagues.

    `day_formats` maps each CSV feed that does not use ISO dates to its Spark date pattern.
    """

    leagues: DataFrame
    aliases: DataFrame
    day_formats: Mapping[str, str] = field(default_factory=dict)

    @classmethod
    def from_settings(cls, spark: SparkSession, settings: Mapping[str, Any]) -> Config:
        """Build the configuration from a mapping, such as a parsed JSON file:

            {"leagues": [{"league": "EPL", "seasons": [2024], "stats_league": "Premier League"}],
             "alias_preset": "england",
             "aliases": {"stats": {"Spurs": "Tottenham"}},
             "day_formats": {"stats": "dd/MM/yyyy"}}

        Only `leagues` is required. Entries in `aliases` override those in the preset.
        """
        preset, overrides = {}, settings.get("aliases", {})
        if "alias_preset" in settings:
            reject_unknown_names(
                "alias preset", [settings["alias_preset"]], ALIAS_PRESETS
            )
            preset = ALIAS_PRESETS[settings["alias_preset"]]
        reject_unknown_names("feeds in aliases", overrides, ALIASED_FEEDS)
        reject_unknown_names(
            "feeds in day_formats", settings.get("day_formats", {}), CSV_FEEDS
        )
        for league in settings["leagues"]:
            reject_unknown_names(
                "keys in leagues", league, SCHEMAS["league_config"].names
            )
        alias_rows = [
            {"raw_name": raw_name, "feed": feed, "team": team}
            for feed in ALIASED_FEEDS
            for raw_name, team in {
                **preset.get(feed, {}),
                **overrides.get(feed, {}),
            }.items()
        ]
        return cls(
            _create_local_table(spark, "league_config", settings["leagues"]),
            _create_local_table(spark, "team_aliases", alias_rows),
            settings.get("day_formats", {}),
        )


def league_seasons(leagues: DataFrame) -> DataFrame:
    """Return the distinct configured (`league`, `season_year`) pairs."""
    return leagues.select(
        "league", F.explode("seasons").alias("season_year")
    ).distinct()


def apply_aliases(
    df: DataFrame, aliases: DataFrame, feed: str, *columns: str
) -> DataFrame:
    """Normalize a feed's team names in `columns` to the canonical names used by the results feed.

    Aliases must match the full name exactly and are not chained. Unmatched names and nulls are unchanged.
    """
    feed_aliases = aliases.where(F.col("feed") == feed)
    alias_lookup = feed_aliases.select("raw_name", F.col("team").alias("_team"))
    for column in columns:
        df = lookup(df, alias_lookup, {column: "raw_name"})
        df = df.withColumn(column, F.coalesce("_team", column)).drop("_team")
    return df

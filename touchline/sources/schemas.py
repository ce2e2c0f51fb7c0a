"""Schema definitions and schema validation for the input tables."""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

VENUES = ("home", "away")
TEAM_COLUMNS = ("home_team", "away_team")
SCORE_COLUMNS = ("home_team_goals", "away_team_goals", "home_team_xg", "away_team_xg")
STATISTICS = ("shots", "shotsontarget", "possession", "fouls", "offside")
MEASURE_COLUMNS = tuple(
    f"{team}_{statistic}" for statistic in STATISTICS for team in TEAM_COLUMNS
)

_STRING = StringType()
_TIMESTAMP = TimestampNTZType()


def _struct(**fields: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in fields.items()]
    )


FIXTURE_ENTRY_SCHEMA = _struct(
    id=LongType(),
    utcDate=_STRING,
    status=_STRING,
    matchday=IntegerType(),
    season=_struct(startDate=_STRING, endDate=_STRING),
    homeTeam=_struct(name=_STRING),
    awayTeam=_struct(name=_STRING),
)

RESULT_RECORD_SCHEMA = _struct(
    id=_STRING,
    datetime=_STRING,
    h=_struct(title=_STRING),
    a=_struct(title=_STRING),
    goals=_struct(h=_STRING, a=_STRING),
    xG=_struct(h=_STRING, a=_STRING),
)

SCHEMAS = {
    "match_results": _struct(
        match_id=LongType(),
        league=_STRING,
        season_year=IntegerType(),
        datetime=_STRING,
        h=_struct(title=_STRING),
        a=_struct(title=_STRING),
        goals=_struct(h=_STRING, a=_STRING),
        xg=_struct(h=_STRING, a=_STRING),
        fetched_at=_TIMESTAMP,
    ),
    "match_stats": _struct(
        league=_STRING,
        date=_STRING,
        home_team=_STRING,
        away_team=_STRING,
        **dict.fromkeys(MEASURE_COLUMNS, DoubleType()),
        fetched_at=_TIMESTAMP,
    ),
    "player_valuations": _struct(
        player_id=LongType(),
        date=_STRING,
        market_value_in_eur=DoubleType(),
        current_club_name=_STRING,
        fetched_at=_TIMESTAMP,
    ),
    "fixture_snapshots": _struct(
        snapshot_id=LongType(),
        competition=_STRING,
        fetched_at=_TIMESTAMP,
        matches=ArrayType(FIXTURE_ENTRY_SCHEMA),
    ),
    "landed_files": _struct(
        file_id=LongType(),
        feed=_STRING,
        league=_STRING,
        season_year=IntegerType(),
        fetched_at=_TIMESTAMP,
        content=_STRING,
    ),
    "team_aliases": _struct(raw_name=_STRING, feed=_STRING, team=_STRING),
    "league_config": _struct(
        league=_STRING, seasons=ArrayType(IntegerType()), stats_league=_STRING
    ),
}


class SchemaError(ValueError):
    """Raised when an input is missing a declared column or a column has the wrong type."""


def _find_schema_mismatches(
    actual: DataType, expected: DataType, path: str
) -> Iterator[str]:
    if isinstance(expected, StructType) and isinstance(actual, StructType):
        for field in expected:
            field_path = f"{path}.{field.name}"
            if field.name in actual.names:
                yield from _find_schema_mismatches(
                    actual[field.name].dataType, field.dataType, field_path
                )
            else:
                yield f"{field_path} is missing"
    elif isinstance(expected, ArrayType) and isinstance(actual, ArrayType):
        yield from _find_schema_mismatches(
            actual.elementType, expected.elementType, path
        )
    elif actual != expected:
        yield f"{path} is {actual.simpleString()}, not {expected.simpleString()}"


def check_schema(df: DataFrame, table: str) -> DataFrame:
    """Validate `df` and select its declared columns. Raises SchemaError listing all mismatches."""
    mismatches = list(_find_schema_mismatches(df.schema, SCHEMAS[table], table))
    if mismatches:
        raise SchemaError("; ".join(mismatches))
    return df.select(*SCHEMAS[table].names)


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create an empty DataFrame that the optimizer recognizes as an empty relation."""
    columns = [F.lit(None).cast(field.dataType).alias(field.name) for field in schema]
    return spark.range(1).select(*columns).limit(0)

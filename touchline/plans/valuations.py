"""Player valuations: season assignment, season peaks and a validated time series per player."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.window import WindowSpec

from touchline.config import apply_aliases
from touchline.functions.calendar import to_day
from touchline.functions.flags import any_of, true_condition_names
from touchline.functions.parsing import finite, evaluate_once, parse_day_or_time
from touchline.operators.asof import asof_join
from touchline.operators.groups import has_hot_key
from touchline.operators.ranking import first_per_group
from touchline.plans.results import build_season_calendar
from touchline.sinks import Target, scratch_target
from touchline.sources.feeds import parse_valuations
from touchline.sources.tables import DataDir, Tables, open_tables, shared_input
from touchline.workspace import materialize

VALUE_COLUMN = "market_value_in_eur"
CLUB_COLUMN = "current_club_name"
SQUAD_KEY = ("season", CLUB_COLUMN)
PEAK_KEY = (*SQUAD_KEY, "player_id")


def assign_seasons(valuations: DataFrame, calendar: DataFrame) -> DataFrame:
    """Add `season` and `season_start` with an as-of join to the most recently started season.

    A season lasts until the first kick-off of the next, so off-season valuations belong to the
    season that just finished and the last season is open-ended.
    """
    season_starts = calendar.select(
        "season", F.col("game_datetime_min").alias("season_start")
    )
    return asof_join(
        valuations, season_starts, "valued_at", "season_start", tie_break="season"
    )


def load_seasonal_valuations(tables: Tables) -> DataFrame:
    """Load the valuations table and assign seasons derived from the results table."""
    return assign_seasons(
        tables.valuations, build_season_calendar(tables.results, tables.leagues)
    )


def compute_player_peaks(seasonal_valuations: DataFrame, *extra_keys: str) -> DataFrame:
    """Compute each player's maximum value per season and club name, or null if never valued.

    `extra_keys` are additional grouping columns and must be determined by the player and club.
    """
    valid_valuations = seasonal_valuations.filter(
        ~any_of(F.col(name).isNull() for name in PEAK_KEY)
    )
    return valid_valuations.groupBy(*PEAK_KEY, *extra_keys).agg(
        F.max(VALUE_COLUMN).alias("peak_value")
    )


def player_history_window() -> WindowSpec:
    """Return a per-player window ordered by date. One row per day bounds the partition size."""
    return Window.partitionBy("player_id").orderBy("valuation_date")


def _rejection_conditions(valued_at: Column, value: Column) -> dict[str, Column]:
    return {
        "missing_player": F.col("player_id").isNull(),
        "missing_club": F.col(CLUB_COLUMN).isNull(),
        "unreadable_date": valued_at.isNull(),
        "no_positive_value": value.isNull() | (value <= 0),
    }


def build_daily_valuations(valuations: DataFrame, aliases: DataFrame) -> DataFrame:
    """Return one valid valuation per player and day, with sequence number and lag/lead columns.

    Same-day duplicates are resolved by latest fetch, then highest value, then ascending club name.
    """
    valuations_with_date = valuations.withColumn(
        "valuation_date", evaluate_once(to_day(F.col("valued_at")))
    )
    valid_valuations = valuations_with_date.filter(
        ~any_of(
            _rejection_conditions(F.col("valuation_date"), F.col(VALUE_COLUMN)).values()
        )
    )
    # A single shuffle by player serves these windows and any downstream per-player ones. If a
    # player is a hot key, rows must first be deduplicated by day, which needs a separate shuffle.
    if not has_hot_key(valuations.dropna(subset=["player_id"]), ["player_id"]):
        valid_valuations = valid_valuations.repartition("player_id")
    deduplicated = first_per_group(
        valid_valuations,
        ["player_id", "valuation_date"],
        [F.desc("fetched_at"), F.desc(VALUE_COLUMN), CLUB_COLUMN],
    )
    history = deduplicated.select(
        "player_id",
        "valuation_date",
        VALUE_COLUMN,
        F.col(CLUB_COLUMN).alias("team"),
        F.row_number().over(player_history_window()).alias("valuation_no"),
        F.lag(VALUE_COLUMN).over(player_history_window()).alias("previous_value"),
        F.lead("valuation_date").over(player_history_window()).alias("next_date"),
    )
    # Apply aliases last to shuffle only one name column, and deduplicate them to avoid join fan-out.
    unique_aliases = materialize(
        aliases.filter(F.col("feed") == "valuations").dropDuplicates(["raw_name"])
    )
    return apply_aliases(history, unique_aliases, "valuations", "team")


@shared_input()
def history_of(tables: Tables) -> DataFrame:
    """Return the daily valuation history built from the valuations table."""
    return build_daily_valuations(tables.valuations, tables.aliases)


def validate_valuations(raw_df: DataFrame, aliases: DataFrame, target: Target) -> None:
    """Write `valuation_history` and quarantine the invalid raw rows with rejection reasons."""
    rejection_conditions = _rejection_conditions(
        parse_day_or_time(F.col("date")), finite(F.col(VALUE_COLUMN))
    )
    reasons = F.array_join(true_condition_names(**rejection_conditions), ",")
    rejected = raw_df.filter(any_of(rejection_conditions.values())).withColumn(
        "reasons", reasons
    )
    target.write(
        "valuation_history", build_daily_valuations(parse_valuations(raw_df), aliases)
    )
    target.write("valuation_history_quarantine", rejected)


def valuation_seasons(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Return every valuation with its season, which is null if undated or before the first season."""
    return load_seasonal_valuations(open_tables(spark, data_dir)).drop("fetched_at")


def player_peak_values(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Return each player's peak value per season and club name."""
    return compute_player_peaks(load_seasonal_valuations(open_tables(spark, data_dir)))


def valuation_history(
    spark: SparkSession, data_dir: DataDir, *, target: Target | None = None
) -> DataFrame:
    """Validate the full valuations feed and return the persisted `valuation_history` table."""
    tables = open_tables(spark, data_dir)
    target = target or scratch_target(spark)
    validate_valuations(tables.raw("player_valuations"), tables.aliases, target)
    return target.read("valuation_history")

"""Squad values, computed as the mean market value of a squad's most valuable players."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from touchline.config import apply_aliases
from touchline.functions.calendar import to_day
from touchline.functions.parsing import parse_day_or_time
from touchline.operators.groups import (
    SKEW_THRESHOLD_ROWS,
    ROWS_PER_TASK,
    compute_salt_factors,
    split_by_group_size,
    estimate_num_partitions,
)
from touchline.operators.lookups import lookup
from touchline.operators.ranking import top_k_mean_per_group, top_k_per_group
from touchline.plans.results import matches_of, build_season_calendar
from touchline.plans.valuations import (
    CLUB_COLUMN,
    SQUAD_KEY,
    VALUE_COLUMN,
    assign_seasons,
    history_of,
    compute_player_peaks,
    load_seasonal_valuations,
)
from touchline.reporting import log_metrics
from touchline.sources.schemas import TEAM_COLUMNS
from touchline.sources.tables import DataDir, Tables, open_tables, shared_input
from touchline.workspace import materialize

SQUAD_SIZE = 23
SQUAD_VALUE_COLUMNS = tuple(f"{team}_avg_squad_value" for team in TEAM_COLUMNS)
# A team normally has one span (date range of play) per season. Above this many spans, its
# valuations are pruned before the range join.
MAX_TEAM_SPANS = 64

_SPAN_KEY = ("team", "first_day", "last_day")


def select_top_players(peaks: DataFrame, squad_size: int = SQUAD_SIZE) -> DataFrame:
    """Return each squad's most valuable players with their `squad_rank`. Null values rank last."""
    order_by = [F.desc_nulls_last("peak_value"), "player_id"]
    top_players = top_k_per_group(peaks, SQUAD_KEY, order_by, squad_size, "squad_rank")
    return top_players.select(*SQUAD_KEY, "squad_rank", "player_id", "peak_value")


def compute_top_peaks(
    valuations: DataFrame,
    calendar: DataFrame,
    squad_size: int = SQUAD_SIZE,
    task_rows: int = ROWS_PER_TASK,
) -> DataFrame:
    """Return the player peaks that can affect a squad's value, with or without aliases applied.

    A player in a team's top k is also in the top k for one of its name variants. Valuations are
    therefore shuffled once by club, into partitions of about `task_rows`, and only the top peaks
    are kept. Skewed clubs are salted by player, and each salt bucket keeps its own top k.
    """
    row_count, salt_factor = compute_salt_factors(
        valuations, [CLUB_COLUMN], min(task_rows, SKEW_THRESHOLD_ROWS)
    )
    salted = (
        assign_seasons(valuations, calendar)
        .withColumn("_piece", F.pmod(F.xxhash64("player_id"), salt_factor))
        .repartition(
            estimate_num_partitions(valuations, row_count, task_rows),
            CLUB_COLUMN,
            "_piece",
        )
    )
    peaks = compute_player_peaks(salted, "_piece")
    order_by = [F.desc_nulls_last("peak_value"), "player_id"]
    top_peaks = top_k_per_group(
        peaks, [CLUB_COLUMN, "season", "_piece"], order_by, squad_size, "_rank"
    )
    return top_peaks.drop("_piece", "_rank")


def compute_squad_values(
    peaks: DataFrame,
    aliases: DataFrame,
    squad_size: int = SQUAD_SIZE,
    skip_unvalued: bool = False,
) -> DataFrame:
    """Compute `avg_squad_value` per season and club name, and add the canonical `team` name.

    The value is null if the top `squad_size` players include an unvalued one, unless
    `skip_unvalued` is set. Aliases are applied last, so a club with two name variants yields two
    rows for the same team; use `compute_merged_squad_values` to get a single row.
    """
    if skip_unvalued:
        peaks = peaks.filter(F.col("peak_value").isNotNull())
    values = top_k_mean_per_group(
        peaks, SQUAD_KEY, "peak_value", squad_size, "avg_squad_value"
    )
    aliased = apply_aliases(
        values.withColumn("team", F.col(CLUB_COLUMN)), aliases, "valuations", "team"
    )
    return aliased.select(*SQUAD_KEY, "team", "avg_squad_value")


def _aggregate_squad_values(
    peaks: DataFrame, keys: Sequence[str], squad_size: int
) -> DataFrame:
    values = top_k_mean_per_group(
        peaks, keys, "peak_value", squad_size, "avg_squad_value"
    )
    counts = peaks.groupBy(*keys).agg(F.count("peak_value").alias("valued_players"))
    # Use a plain left join so the optimizer can eliminate it when the count is unused.
    values_with_counts = values.join(counts, list(keys), "left")
    return values_with_counts.select(*keys, "valued_players", "avg_squad_value")


def compute_team_peaks(
    seasonal_valuations: DataFrame,
    aliases: DataFrame,
    num_partitions: int | None = None,
) -> DataFrame:
    """Compute the season peaks of valued players, with club names mapped to canonical team names.

    If the data is not skewed by team, pass `num_partitions` to repartition by team first.
    """
    aliased = apply_aliases(
        seasonal_valuations.filter(F.col(VALUE_COLUMN).isNotNull()),
        aliases,
        "valuations",
        CLUB_COLUMN,
    )
    return compute_player_peaks(
        aliased.repartition(num_partitions, CLUB_COLUMN) if num_partitions else aliased
    )


def compute_team_values(peaks: DataFrame, squad_size: int = SQUAD_SIZE) -> DataFrame:
    """Aggregate the output of `compute_team_peaks` to one squad value per season and team."""
    return _aggregate_squad_values(peaks, SQUAD_KEY, squad_size).withColumnRenamed(
        CLUB_COLUMN, "team"
    )


def compute_merged_squad_values(
    seasonal_valuations: DataFrame, aliases: DataFrame, squad_size: int = SQUAD_SIZE
) -> DataFrame:
    """Compute one value per season and team, merging aliases first and skipping unvalued players."""
    return compute_team_values(
        compute_team_peaks(seasonal_valuations, aliases), squad_size
    )


@shared_input(always_staged=True)
def leading_peaks_of(tables: Tables) -> DataFrame:
    """Return the top player peaks from the valuations table."""
    return compute_top_peaks(
        tables.valuations, build_season_calendar(tables.results, tables.leagues)
    )


def compute_team_values_from_top_peaks(
    top_peaks: DataFrame, aliases: DataFrame
) -> DataFrame:
    """Compute `avg_squad_value` per season and team from `compute_top_peaks` output, read twice."""
    # Each task runs two aggregations, so target half as many rows per partition.
    num_partitions = estimate_num_partitions(
        top_peaks, top_peaks.count(), ROWS_PER_TASK // 2
    )
    peaks = compute_team_peaks(
        top_peaks.withColumnRenamed("peak_value", VALUE_COLUMN), aliases, num_partitions
    )
    return compute_team_values(peaks).select("season", "team", "avg_squad_value")


@shared_input(always_staged=True)
def team_values(tables: Tables) -> DataFrame:
    """Return the merged `avg_squad_value` per season and team, staged for repeated lookups."""
    return compute_team_values_from_top_peaks(leading_peaks_of(tables), tables.aliases)


@shared_input(always_staged=True)
def club_values(tables: Tables) -> DataFrame:
    """Return `avg_squad_value` per season and team name variant, as used by the published tables."""
    return compute_squad_values(leading_peaks_of(tables), tables.aliases).drop(
        CLUB_COLUMN
    )


def _join_within_spans(valuations: DataFrame, spans: DataFrame) -> DataFrame:
    is_within_span = F.col("valuation_date").between(
        F.col("first_day"), F.col("last_day")
    )
    return lookup(valuations, spans, ["team"], "inner").filter(is_within_span)


def _compute_span_values(
    history: DataFrame, spans: DataFrame, squad_size: int
) -> DataFrame:
    by_player = _join_within_spans(history, spans).groupBy(*_SPAN_KEY, "player_id")
    return _aggregate_squad_values(
        by_player.agg(F.max(VALUE_COLUMN).alias("peak_value")), _SPAN_KEY, squad_size
    )


def _compute_span_values_pruned(
    history: DataFrame, spans: DataFrame, squad_size: int
) -> DataFrame:
    """Like `_compute_span_values`, but work per span is bounded by the date range, not player count.

    Only each day's top values can be among a span's top peaks, so the rest are pruned. Distinct
    players are counted at their first valuation in the span, i.e. where their previous valuation
    at the team is missing or precedes the span.
    """
    history = lookup(
        history, materialize(spans.select("team").distinct()), ["team"], "semi"
    )
    team_day_key = ["team", "valuation_date"]
    daily_top_values = top_k_per_group(
        history, team_day_key, [F.desc(VALUE_COLUMN), "player_id"], squad_size, "rank"
    )
    player_team_window = Window.partitionBy("player_id", "team").orderBy(
        "valuation_date"
    )
    lagged_history = history.withColumn(
        "day_before", F.lag("valuation_date").over(player_team_window)
    )
    counts = (
        _join_within_spans(
            lagged_history.groupBy(*team_day_key, "day_before").count(), spans
        )
        .filter(
            F.col("day_before").isNull() | (F.col("day_before") < F.col("first_day"))
        )
        .groupBy(*_SPAN_KEY)
        .agg(F.sum("count").alias("valued_players"))
    )
    return lookup(
        counts,
        _compute_span_values(daily_top_values, spans, squad_size).drop(
            "valued_players"
        ),
        _SPAN_KEY,
    )


def compute_in_season_squad_values(
    matches: DataFrame,
    history: DataFrame,
    squad_size: int = SQUAD_SIZE,
    max_team_spans: int = MAX_TEAM_SPANS,
) -> DataFrame:
    """Compute each team's squad value from the valuations dated within its own league's season."""
    league_season_key = ["league", "season"]
    game_date = to_day(F.col("game_datetime"))
    team_seasons = materialize(
        matches.withColumn("team", F.explode(F.array(*TEAM_COLUMNS)))
        .groupBy(*league_season_key, "team")
        .agg(F.min(game_date).alias("first_day"), F.max(game_date).alias("last_day"))
    )
    league_calendars = team_seasons.groupBy(*league_season_key).agg(
        F.min("first_day").alias("first_day"), F.max("last_day").alias("last_day")
    )
    spans = materialize(
        lookup(
            team_seasons.select(*league_season_key, "team"),
            league_calendars,
            league_season_key,
        )
    )
    regular_spans, skewed_spans = split_by_group_size(
        spans.select(*_SPAN_KEY).distinct(), ["team"], max_team_spans
    )
    values = _compute_span_values(history, regular_spans, squad_size)
    if skewed_spans is not None:
        values = values.unionByName(
            _compute_span_values_pruned(history, materialize(skewed_spans), squad_size)
        )
    return lookup(spans, values, _SPAN_KEY).fillna({"valued_players": 0})


def attach_squad_values(games: DataFrame, values: DataFrame) -> DataFrame:
    """Join home and away squad values on season and team. Duplicate keys in `values` fan out."""
    for team_column, value_column in zip(TEAM_COLUMNS, SQUAD_VALUE_COLUMNS):
        side_values = values.select(
            "season", "team", F.col("avg_squad_value").alias(value_column)
        )
        games = lookup(games, side_values, {"season": "season", team_column: "team"})
    return games


def count_invalid_dates(raw_df: DataFrame) -> int:
    """Count rows with a missing or unparseable `date`, parsing each distinct string only once."""
    invalid_count = F.when(parse_day_or_time(F.col("date")).isNull(), F.col("count"))
    return raw_df.groupBy("date").count().agg(F.sum(invalid_count)).first()[0] or 0


def squad_values(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Return each club's squad value per season and log the number of invalid valuation dates."""
    tables = open_tables(spark, data_dir)
    log_metrics(
        "squad_values",
        unreadable_dates=count_invalid_dates(tables.raw("player_valuations")),
    )
    return compute_squad_values(
        compute_player_peaks(load_seasonal_valuations(tables)), tables.aliases
    ).drop(CLUB_COLUMN)


def top_squad_players(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Return the players included in each squad value, ranked by descending peak value."""
    return select_top_players(
        compute_player_peaks(load_seasonal_valuations(open_tables(spark, data_dir)))
    )


def squad_values_merged(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Return one squad value per season and team, with the number of valued players."""
    tables = open_tables(spark, data_dir)
    return compute_merged_squad_values(load_seasonal_valuations(tables), tables.aliases)


def in_season_squad_values(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Return squad values based on each league's own calendar, excluding off-season valuations."""
    tables = open_tables(spark, data_dir)
    history = history_of(tables)
    return compute_in_season_squad_values(matches_of(tables), history)

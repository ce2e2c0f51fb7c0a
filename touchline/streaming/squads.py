"""Incrementally update squad values from streamed valuations, including arbitrarily late data."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from touchline.config import apply_aliases
from touchline.operators.lookups import lookup
from touchline.operators.ranking import strict_mean
from touchline.plans.squads import select_top_players
from touchline.plans.valuations import (
    CLUB_COLUMN,
    PEAK_KEY,
    SQUAD_KEY,
    VALUE_COLUMN,
    assign_seasons,
    compute_player_peaks,
)
from touchline.sinks import FolderTarget
from touchline.sinks.folder import get_partition_labels
from touchline.sources.feeds import parse_valuations
from touchline.streaming.runner import start_table_stream
from touchline.workspace import materialize

LIVE_SQUAD_VALUES = "live_squad_values"


def start_squad_values_stream(
    valuations: DataFrame,
    calendar: DataFrame,
    aliases: DataFrame,
    target: FolderTarget,
    interval: str | None = None,
) -> StreamingQuery:
    """Update LIVE_SQUAD_VALUES from a stream of raw valuations and a static season calendar.

    Peak values never decrease, so a player who drops out of a squad's top N can re-enter only
    with a new, higher valuation. The only state needed is therefore each squad's `top_players`
    column, which is stored in the table itself. Merging a micro-batch is idempotent.
    """
    season, calendar = F.col("season"), materialize(calendar)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_df = assign_seasons(batch_df, calendar).select(*PEAK_KEY, VALUE_COLUMN)
        if target.exists(LIVE_SQUAD_VALUES):
            existing_squads = target.read(
                LIVE_SQUAD_VALUES, get_partition_labels(batch_df, season)
            )
            affected_squads = lookup(
                existing_squads,
                batch_df.select(*SQUAD_KEY).distinct(),
                SQUAD_KEY,
                "semi",
            )
            existing_peaks = affected_squads.select(*SQUAD_KEY, F.inline("top_players"))
            batch_df = existing_peaks.withColumnRenamed(
                "peak_value", VALUE_COLUMN
            ).unionByName(batch_df)
        squads = (
            select_top_players(compute_player_peaks(batch_df))
            .groupBy(*SQUAD_KEY)
            .agg(
                F.col(CLUB_COLUMN).alias("team"),
                strict_mean("peak_value").alias("avg_squad_value"),
                F.collect_list(F.struct("player_id", "peak_value")).alias(
                    "top_players"
                ),
            )
        )
        updated_squads = materialize(
            apply_aliases(squads, aliases, "valuations", "team")
        )
        target.upsert(LIVE_SQUAD_VALUES, updated_squads, SQUAD_KEY, season)

    parsed_valuations = parse_valuations(valuations).drop("fetched_at")
    return start_table_stream(
        parsed_valuations, target, LIVE_SQUAD_VALUES, process_batch, interval
    )

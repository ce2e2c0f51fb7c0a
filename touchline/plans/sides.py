"""Unpivot games to one row per team, so home and away games can be processed uniformly."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchline.sources.schemas import VENUES

WIN_POINTS = 3
DRAW_POINTS = 1


def unpivot_by_side(
    games: DataFrame, id_columns: Sequence[str], metrics: Sequence[str] = ()
) -> DataFrame:
    """Return two rows per game, with `id_columns`, `venue`, `team` and `opponent`.

    For each name in `metrics`, the columns `home_team_<metric>` and `away_team_<metric>` become
    `<metric>_for` and `<metric>_against`.
    """
    sides = [
        F.struct(
            F.lit(venue).alias("venue"),
            F.col(f"{venue}_team").alias("team"),
            F.col(f"{opponent_venue}_team").alias("opponent"),
            *[
                F.col(f"{venue}_team_{metric}").alias(f"{metric}_for")
                for metric in metrics
            ],
            *[
                F.col(f"{opponent_venue}_team_{metric}").alias(f"{metric}_against")
                for metric in metrics
            ],
        )
        for venue, opponent_venue in (VENUES, reversed(VENUES))
    ]
    return games.select(*id_columns, F.inline(F.array(*sides)))


def points_won() -> Column:
    """Compute a team's match points from `goals_for` and `goals_against`."""
    scored = F.col("goals_for")
    conceded = F.col("goals_against")
    return (
        F.when(scored > conceded, WIN_POINTS)
        .when(scored == conceded, DRAW_POINTS)
        .otherwise(0)
    )


def build_team_matches(matches: DataFrame) -> DataFrame:
    """Return one row per team and valid match, with goals, expected goals and `points`."""
    sides = unpivot_by_side(
        matches, ["match_id", "league", "season", "game_datetime"], ["goals", "xg"]
    )
    return sides.withColumn("points", points_won())

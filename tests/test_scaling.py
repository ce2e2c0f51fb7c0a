"""Test the physical plan properties that jobs rely on to scale to large inputs."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tests.rows import alias, league_config_row, stats_row
from touchline.operators.lookups import lookup, lookup_in_hot_table
from touchline.plans.results import season_bounds
from touchline.plans.squads import squad_values
from touchline.plans.valuations import build_daily_valuations, valuation_seasons
from touchline.sources.tables import Tables

NO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1"}
AGGRESSIVE_SKEW_JOIN_CONF = {
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
}


@pytest.fixture
def plan_of(capsys):
    def capture_plan(df):
        df.explain()
        return capsys.readouterr().out

    return capture_plan


def test_seasons_are_assigned_without_a_shuffle(spark, messy_dir, plan_of):
    assert "Exchange" not in plan_of(valuation_seasons(spark, messy_dir))


def test_squad_values_reduce_map_side_before_both_shuffles(spark, messy_dir, plan_of):
    plan_lines = plan_of(squad_values(spark, messy_dir)).splitlines()
    top_players_node, peaks_node = (
        plan_lines[i + 1]
        for i, line in enumerate(plan_lines)
        if "Exchange hash" in line
    )
    assert "WindowGroupLimit" in top_players_node and "23, Partial" in top_players_node
    assert "partial_max" in peaks_node


def test_valuation_history_uses_single_shuffle(spark, messy_dir, plan_of):
    tables = Tables(spark, messy_dir)
    assert (
        plan_of(build_daily_valuations(tables.valuations, tables.aliases)).count(
            "Exchange hash"
        )
        == 1
    )


def test_season_bounds_prunes_results_scan_to_three_columns(spark, messy_dir, plan_of):
    read_schema = "ReadSchema: struct<league:string,season_year:int,datetime:string>"
    assert read_schema in plan_of(season_bounds(spark, messy_dir))


@pytest.mark.parametrize("hot_side", ["frame", "table"])
def test_hot_join_key_triggers_aqe_skew_join(spark, configure, plan_of, hot_side):
    configure(NO_BROADCAST_CONF | AGGRESSIVE_SKEW_JOIN_CONF)
    key = F.when(F.col("id") % 10 == 0, F.col("id") % 1000).otherwise(0).alias("key")
    skewed_df = spark.range(0, 20_000, 1, 8).select(key, F.xxhash64("id").alias("load"))
    aggregated_df = spark.range(1000).groupBy(F.col("id").alias("key")).agg(F.max("id"))
    if hot_side == "frame":
        joined_df = lookup(skewed_df, aggregated_df, ["key"])
    else:
        joined_df = lookup_in_hot_table(aggregated_df, skewed_df, ["key"])
    result_df = joined_df.groupBy("key").agg(F.max("load"), F.max("max(id)"))
    result_df.collect()
    assert "skew=true" in plan_of(result_df)

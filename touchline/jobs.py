"""Registry and runner for the jobs that process the feed tables.

Each job takes a Spark session and the table directory, and returns a DataFrame. Jobs that also
persist quarantined rows, models or tables of their own accept a `target` to write them to. If none
is given, they use a new path in the shared directory.
"""

from __future__ import annotations

import inspect
from collections.abc import Iterable, Sequence
from dataclasses import replace
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.analytics import (
    form,
    market,
    money,
    profiles,
    rosters,
    scoring,
    sketches,
    standings,
)
from touchline.config import reject_unknown_names
from touchline.incremental.facts import apply_delivery
from touchline.incremental.fixtures import fixture_history
from touchline.incremental.results import (
    reload_landed_seasons,
    result_corrections,
    upsert_results,
)
from touchline.incremental.squads import incremental_squad_values
from touchline.models import (
    backtest,
    features,
    goals,
    outcomes,
    player_values,
    styles,
    xg,
)
from touchline.names import audit, identities, suggestions
from touchline.plans import (
    drills,
    fixtures,
    matches,
    refresh,
    results,
    squads,
    stats,
    valuations,
)
from touchline.quality import deliveries, feeds, joins, leagues, repairs, schedule
from touchline.ratings import chances, elo, power, projections, strengths, transfers
from touchline.settings import Settings
from touchline.sinks import Target
from touchline.sources import records
from touchline.sources.tables import Tables
from touchline.workspace import make_unique_path, scratch_space, materialize

JOBS = {
    job.__name__: job
    for job in (
        records.read_result_files,
        records.read_stats_files,
        records.read_valuation_files,
        records.read_fixture_files,
        results.clean_results,
        results.season_bounds,
        results.valid_matches,
        stats.clean_match_stats,
        valuations.valuation_seasons,
        valuations.player_peak_values,
        valuations.valuation_history,
        squads.squad_values,
        squads.top_squad_players,
        squads.squad_values_merged,
        squads.in_season_squad_values,
        fixtures.fixture_listings,
        fixtures.next_fixtures,
        fixtures.lowest_round_fixtures,
        matches.match_data,
        matches.unplayed_games,
        matches.match_facts,
        refresh.refresh_tables,
        refresh.refresh_from_files,
        drills.write_table_modes,
        drills.publish_to_database,
        feeds.feed_quality_report,
        feeds.implausible_match_stats,
        feeds.duplicate_matches,
        feeds.valuation_spikes,
        deliveries.delivery_manifest,
        leagues.config_coverage,
        leagues.league_code_links,
        joins.enrichment_coverage,
        joins.match_fanout_audit,
        joins.stats_date_shifts,
        repairs.recovered_match_stats,
        schedule.fixture_result_reconciliation,
        schedule.missing_pairings,
        audit.unmatched_team_names,
        audit.alias_conflicts,
        audit.team_name_clusters,
        suggestions.suggest_aliases_by_schedule,
        suggestions.suggest_aliases_by_spelling,
        identities.resolve_team_identities,
        upsert_results,
        reload_landed_seasons,
        result_corrections,
        incremental_squad_values,
        fixture_history,
        apply_delivery,
        standings.league_table,
        standings.standings_by_day,
        standings.expected_points,
        scoring.scoring_rollup,
        form.team_form,
        form.team_streaks,
        form.head_to_head,
        form.fixture_previews,
        profiles.team_stats_profile,
        profiles.similar_team_seasons,
        money.league_changes,
        money.value_versus_points,
        money.value_gap_outcomes,
        money.biggest_upsets,
        market.squad_value_trend,
        market.squad_turnover,
        market.player_club_spells,
        market.club_transfer_flows,
        rosters.squad_value_at_kickoff,
        rosters.monthly_club_values,
        sketches.approx_distinct_players,
        sketches.approx_value_percentiles,
        elo.elo_ratings,
        power.xg_power_ratings,
        strengths.attack_defence_strengths,
        projections.season_projections,
        chances.final_rank_chances,
        transfers.club_transfer_rank,
        features.match_features,
        outcomes.predict_match_outcomes,
        backtest.backtest_outcome_models,
        goals.forecast_fixture_goals,
        xg.estimate_missing_xg,
        styles.team_style_clusters,
        player_values.forecast_player_values,
    )
}


# These jobs write directly to the output target. All others persist their own tables in the store.
_SELF_PUBLISHING_JOBS = {
    matches.match_data,
    matches.unplayed_games,
    refresh.refresh_tables,
    refresh.refresh_from_files,
    drills.write_table_modes,
    drills.publish_to_database,
}


class JobError(RuntimeError):
    """Raised when a job fails during a run. `job` holds the name of the failed job."""

    def __init__(self, job: str, reason: object):
        super().__init__(f"The job {job} failed: {reason}")
        self.job = job


def _run_job(name: str, tables: Tables, settings: Settings) -> int:
    job, output = JOBS[name], settings.output
    store = settings.store if "store" in settings else None
    targets = {
        "target": output if job in _SELF_PUBLISHING_JOBS else store,
        "quarantine": store,
    }
    params = inspect.signature(job).parameters
    output.written.pop(name, None)
    try:
        with scratch_space(settings.spark):
            result_df = job(
                settings.spark,
                tables,
                **{key: targets[key] for key in targets if key in params},
            )
            if name not in output.written:
                output.write(name, result_df)
    except Exception as error:
        raise JobError(name, error) from error
    return output.written[name]


def run_jobs(settings: Settings, names: Sequence[str] = ()) -> dict[str, int]:
    """Run the named jobs (default: the `jobs` setting) and return the row count written by each.

    Every job applies the configured leagues and aliases, and overwrites the output table with the
    same name as the job. Squad values, valid matches and the valuation history are computed once
    and shared across jobs. The first failure aborts the run with a JobError.
    """
    names = list(dict.fromkeys(names or settings["jobs"]))
    reject_unknown_names("jobs", names, JOBS)
    spark = settings.spark
    with scratch_space(spark):
        shared_path = make_unique_path(spark, "inputs") if len(names) > 1 else None
        config = settings.own_config
        if config is not None:
            # Spark overestimates the size of local data and would shuffle entire feeds to join it.
            config = replace(config, aliases=materialize(config.aliases))
        tables = Tables(spark, settings["tables"], config, shared_path)
        return {name: _run_job(name, tables, settings) for name in names}


def get_output_stats(output: Target, names: Iterable[str]) -> DataFrame:
    """Read the output table of each `job` and return its `stored_rows` and `null_cells` counts."""

    def get_table_stats(name: str) -> DataFrame:
        df = output.read(name)
        null_count = sum(F.count_if(df[column].isNull()) for column in df.columns)
        return df.select(F.lit(name), F.count("*"), null_count)

    return reduce(DataFrame.union, map(get_table_stats, names)).toDF(
        "job", "stored_rows", "null_cells"
    )

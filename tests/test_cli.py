"""Test the command-line interface and its settings file."""

from __future__ import annotations

import json
from pathlib import Path

import pytest

from tests import rows
from tests.comparing import assert_matches_sql
from touchline.cli import main
from touchline.definitions import build_definition_sql
from touchline.jobs import JOBS
from touchline.plans import results


@pytest.fixture
def run(spark, tmp_path, target):
    def run_cli(command, *args, **settings):
        path = tmp_path / "settings.json"
        path.write_text(json.dumps({"store": target.path, **settings}))
        return main([command, str(path), *args])

    return run_cli


def test_stream_reads_single_file_table(run, small_sample_dir, target):
    assert run("stream", "feed_lateness", tables=small_sample_dir) == 0
    assert_matches_sql(
        target.read("feed_lateness"),
        build_definition_sql("feed_lateness"),
        small_sample_dir,
    )


@pytest.mark.parametrize(
    ("settings", "message"),
    [
        ({"tabels": "somewhere"}, "Unknown settings: tabels"),
        ({"alias_preset": "england"}, "needs the setting leagues"),
        ({"leagues": [], "alias_preset": "atlantis"}, "atlantis"),
        ({"leagues": [{"league": "EPL", "season": [2024]}]}, "season"),
        ({"database": {"user": "app"}}, "needs a JDBC url"),
        (
            {"database": {"url": "jdbc:none", "password_variable": "NOT_SET"}},
            "NOT_SET is not set",
        ),
        ({"landing": "/no/such/landing"}, "no landing folder"),
    ],
)
def test_invalid_settings_fail_with_clear_error_message(
    run, empty_dir, caplog, settings, message
):
    assert run("refresh", tables=empty_dir, **settings) == 1
    assert message in caplog.text


def test_list_prints_every_job_with_description(capsys):
    assert main(["list"]) == 0
    lines = [line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()]
    assert [name for name, _ in lines] == sorted(JOBS)


def test_jobs_read_configured_aliases_from_parquet(run, data_dir_with, written_plans):
    data_dir = data_dir_with(match_stats=[rows.stats_row("Alders")])
    settings = {
        "leagues": [rows.league_config_row()],
        "aliases": {"stats": {"Alders": "Alder"}},
    }
    assert run("run", tables=data_dir, jobs=["clean_match_stats"], **settings) == 0
    assert any("FileScan parquet [raw_name" in plan for plan in written_plans())

"""Command-line interface. See `python -m touchline --help` for usage."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Sequence

from touchline.config import SettingsError
from touchline.incremental.delivery import merge_delivery, init_merged_tables
from touchline.incremental.facts import start_match_facts, update_match_facts
from touchline.jobs import JOBS, JobError, run_jobs
from touchline.plans.refresh import refresh, refresh_from_delivery
from touchline.reporting import logger
from touchline.session import build_session
from touchline.settings import Settings
from touchline.sinks import TableWriteError
from touchline.sources.schemas import SchemaError
from touchline.streaming.jobs import STREAMED_TABLES, start_stream
from touchline.workspace import scratch_space


def _refresh(settings: Settings, options: argparse.Namespace) -> None:
    """Rebuild match_data and unplayed_games from the landing folder if set, else the feed tables."""
    if "landing" in settings:
        refresh_from_delivery(
            settings.config, settings.delivery, settings.output, settings.store
        )
    else:
        refresh(settings.config, settings.tables.feeds, settings.output)


def _merge(settings: Settings, options: argparse.Namespace) -> None:
    """Merge a delivery into the stored current matches, squad values and fixture history."""
    if "tables" in settings:
        init_merged_tables(settings.config, settings.tables.feeds, settings.store)
    merge_delivery(settings.config, settings.delivery, settings.store)


def _stream(settings: Settings, options: argparse.Namespace) -> None:
    """Keep a stored table up to date as files are added to the feed tables."""
    tables = settings.tables
    config = settings.config
    store = settings.store
    start_stream(
        options.table, tables, config, store, options.interval
    ).awaitTermination()


def _run(settings: Settings, options: argparse.Namespace) -> None:
    """Run jobs over the feed tables, and publish each result under the job's name."""
    run_jobs(settings, options.jobs)


def _update(settings: Settings, options: argparse.Namespace) -> None:
    """Apply a delivery to the stored match facts, which are initialized from the feed tables."""
    if "tables" in settings:
        start_match_facts(settings.config, settings.tables.feeds, settings.store)
    update_match_facts(settings.config, settings.delivery, settings.store)


def _print_paths(settings: Settings, options: argparse.Namespace) -> None:
    """Print the Parquet folders of the current version of a stored table."""
    print(*settings.store.paths(options.table), sep="\n")


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="touchline", description="Football match data on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="List the jobs that `run` takes.")
    handlers = {
        "refresh": _refresh,
        "merge": _merge,
        "update": _update,
        "stream": _stream,
        "run": _run,
        "paths": _print_paths,
    }
    for name, handler in handlers.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.add_argument("settings", help="a JSON settings file")
        subparser.set_defaults(action=handler)
    subparsers.choices["run"].add_argument(
        "jobs", nargs="*", help="by default, the setting jobs"
    )
    subparsers.choices["paths"].add_argument("table")
    subparsers.choices["stream"].add_argument("table", choices=STREAMED_TABLES)
    subparsers.choices["stream"].add_argument(
        "--interval",
        help="such as '5 minutes'; without it, stop once all arrivals are read",
    )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run a CLI command and return its exit code."""
    options = _build_parser().parse_args(argv)
    if options.command == "list":
        for name, job in sorted(JOBS.items()):
            print(f"{name:<31}{inspect.getdoc(job).splitlines()[0]}")
        return 0

    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logger.setLevel(logging.INFO)
    spark = build_session()
    try:
        with scratch_space(spark):
            options.action(Settings.read(spark, options.settings), options)
    except (
        SettingsError,
        SchemaError,
        TableWriteError,
        JobError,
        FileNotFoundError,
    ) as error:
        logger.error("%s", error)
        return 1
    return 0

"""Shared pytest fixtures, including the Spark session and sample data."""

from __future__ import annotations

import itertools
import logging
import os
import uuid

import pytest
from pyspark.sql import DataFrameWriter

from tests.messy import generate_messy_tables
from tests.rows import write_tables
from touchline.filesystem import Folder
from touchline.session import build_session
from touchline.sinks import FolderTarget

# The tests run thousands of tiny jobs that finish before full JIT compilation would pay off.
FAST_STARTUP_JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    temp_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": f"{FAST_STARTUP_JVM_OPTIONS} -Dderby.system.home={temp_dir}",
            "spark.checkpoint.dir": str(temp_dir / "shared"),
            "spark.sql.warehouse.dir": str(temp_dir / "warehouse"),
            # Without checksum files, Hadoop spawns half as many processes to set permissions.
            "spark.hadoop.fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
            "spark.ui.showConsoleProgress": "false",
            # Use a zone with daylight saving to expose any dependence on the session time zone.
            "spark.sql.session.timeZone": "America/New_York",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample_dir():
    """Return the directory of sample tables covering ten countries."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def small_sample_dir():
    """Return the directory of sample tables covering one country."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def messy_dir(tmp_path_factory):
    """Return a directory of small tables with nulls, duplicates, ties and malformed text."""
    return write_tables(tmp_path_factory.mktemp("messy"), **generate_messy_tables())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    """Return a directory of empty tables."""
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="session")
def data_dir_with(tmp_path_factory):
    """Return a factory that writes the given rows for each input table to a new data directory."""
    return lambda **table_rows: write_tables(
        tmp_path_factory.mktemp("data"), **table_rows
    )


@pytest.fixture
def target(spark, tmp_path):
    return FolderTarget(spark, str(tmp_path / "tables"))


@pytest.fixture
def stop_at(monkeypatch):
    """Return a function that simulates a crash during an upcoming write to a folder table.

    The failure is raised once, after the data is on disk: just before or just after the commit.
    """
    original_create_text = Folder.create_text

    def inject_failure(table, write=1, once_stored=False):
        write_counter = itertools.count(1)

        def create_text_or_fail(folder, relative_path, text):
            should_fail = (
                relative_path.startswith(f"{table}/") and next(write_counter) == write
            )
            if once_stored or not should_fail:
                original_create_text(folder, relative_path, text)
            if should_fail:
                raise OSError("stopped by the test")

        monkeypatch.setattr(Folder, "create_text", create_text_or_fail)

    return inject_failure


@pytest.fixture
def embedded_database():
    """Return the JDBC URL of a new in-memory Derby database in the local Spark process."""
    return f"jdbc:derby:memory:test{uuid.uuid4().hex};create=true"


@pytest.fixture
def configure(spark):
    """Yield a function that overrides Spark session config for the duration of the test."""
    original_conf = {}

    def set_conf(overrides):
        for key, value in overrides.items():
            original_conf.setdefault(key, spark.conf.get(key))
            spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        spark.conf.set(key, value)


@pytest.fixture
def reported(caplog):
    """Return a function that collects all metrics logged so far for a subject."""
    caplog.set_level(logging.INFO, logger="touchline")

    def get_metrics(subject):
        records = [r for r in caplog.records if getattr(r, "subject", None) == subject]
        return {
            name: value for record in records for name, value in record.figures.items()
        }

    return get_metrics


@pytest.fixture
def written_plans(monkeypatch, capsys):
    """Return a function that lists the physical plans of all Parquet writes since its last call."""
    original_parquet = DataFrameWriter.parquet

    def explain_and_write(writer, *args, **kwargs):
        writer._df.explain()
        original_parquet(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", explain_and_write)
    return lambda: capsys.readouterr().out.split("== Physical Plan ==")[1:]

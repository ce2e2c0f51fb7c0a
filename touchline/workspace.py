"""Scratch space on the cluster's shared storage, where intermediate results survive executor loss."""

from __future__ import annotations

import re
import sys
import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Observation, SparkSession

from touchline.filesystem import Folder

SHARED_DIR_CONF_KEY = "spark.checkpoint.dir"

_DISK_SAVING_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.parquet.compression.codec": "zstd",
}
_scratch_dir: ContextVar[str | None] = ContextVar("scratch_folder", default=None)


def get_shared_dir(spark: SparkSession) -> str:
    """Return the directory shared by all executors. It must be configured except in local mode."""
    sc = spark.sparkContext
    folder = spark.conf.get(SHARED_DIR_CONF_KEY, None) or sc.getCheckpointDir()
    if folder:
        return folder.rstrip("/")
    if not re.fullmatch(r"local(\[.*\])?", sc.master):
        raise RuntimeError(
            f"Set {SHARED_DIR_CONF_KEY} to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="touchline-"))
    return sc.getCheckpointDir()


def make_unique_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared directory."""
    parent = _scratch_dir.get()
    if parent is None:
        parent = f"{get_shared_dir(spark)}/touchline-{spark.sparkContext.applicationId}"
    return f"{parent}/{prefix}-{uuid.uuid4().hex}"


@contextmanager
def scratch_space(spark: SparkSession) -> Iterator[None]:
    """Write the block's intermediate data to a temporary directory that is deleted on exit.

    DataFrames built inside the block must be written or collected before it exits.
    """
    with Folder(spark, get_shared_dir(spark)).temporary_subfolder() as folder:
        token = _scratch_dir.set(folder)
        try:
            yield
        finally:
            _scratch_dir.reset(token)


@contextmanager
def sparing_disk(spark: SparkSession) -> Iterator[None]:
    """Temporarily enable zstd Parquet compression and shuffle file cleanup after each query.

    Otherwise shuffle files remain until garbage collection and accumulate across steps. Values
    already set on the session take precedence.
    """
    unset_keys = [key for key in _DISK_SAVING_CONF if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, _DISK_SAVING_CONF[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def materialize(
    df: DataFrame, reader: SparkSession | None = None, folder: str | None = None
) -> DataFrame:
    """Write `df` to the shared directory as Parquet and return a DataFrame that reads it back.

    This truncates the lineage like a checkpoint. Parquet also allows column pruning and gives
    the planner accurate size statistics for choosing broadcast joins.
    The copy is read by the session of `df` unless `reader` is given. Pass a new `folder` if the
    copy must outlive the current scratch space.
    """
    spark = reader or df.sparkSession
    folder = folder or make_unique_path(spark, "stage")
    df.write.parquet(folder)
    return spark.read.schema(df.schema).parquet(folder)


def materialize_with_metrics(
    df: DataFrame, **aggregates: Column
) -> tuple[DataFrame, dict]:
    """Materialize `df` and compute aggregates over all its rows in the same pass."""
    observation = Observation()
    metrics = [aggregate.alias(name) for name, aggregate in aggregates.items()]
    return materialize(df.observe(observation, *metrics)), observation.get


def pickle_by_value(func: Callable) -> Callable:
    """Register a function's module for pickling by value, so executors do not need this package."""
    cloudpickle.register_pickle_by_value(sys.modules[func.__module__])
    return func

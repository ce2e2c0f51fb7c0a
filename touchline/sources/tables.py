"""Read input tables from a data directory. Each is a file or directory named `<name>.parquet`."""

from __future__ import annotations

from collections.abc import Callable
from functools import cached_property, wraps

from pyspark.sql import DataFrame, SparkSession

from touchline.config import Config
from touchline.sources.deliveries import LandedTable
from touchline.sources.feeds import Feeds, parse_results, parse_stats, parse_valuations
from touchline.sources.schemas import SCHEMAS, check_schema
from touchline.workspace import materialize


def stream_files(
    spark: SparkSession, path: str, table: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream the Parquet files that arrive under `path`, using the declared schema of `table`."""
    reader = spark.readStream.schema(SCHEMAS[table]).option("recursiveFileLookup", True)
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(path)


class Tables:
    """Lazily loads each input table and validates it against its declared schema.

    `config` overrides the `league_config` and `team_aliases` tables. If `shared_folder` is set,
    derived inputs used by multiple jobs are materialized there once.
    """

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        config: Config | None = None,
        shared_folder: str | None = None,
    ):
        self._spark = spark
        self._data_dir = str(data_dir).rstrip("/")
        self._config = config
        self._shared_folder = shared_folder
        self._opened: dict[str, DataFrame] = {}
        if config is not None:
            self._opened.update(
                league_config=config.leagues, team_aliases=config.aliases
            )

    def derived(
        self, build_fn: Callable[[Tables], DataFrame], always_staged: bool
    ) -> DataFrame:
        """Return the memoized result of `build_fn`, materialized if shared. See `shared_input`."""
        name = build_fn.__name__
        if name not in self._opened:
            folder = self._shared_folder and f"{self._shared_folder}/{name}"
            df = build_fn(self)
            self._opened[name] = (
                materialize(df, folder=folder) if folder or always_staged else df
            )
        return self._opened[name]

    def raw(self, table: str) -> DataFrame:
        """Return the declared columns of a table, unparsed."""
        if table not in self._opened:
            df = self._spark.read.parquet(f"{self._data_dir}/{table}.parquet")
            self._opened[table] = check_schema(df, table)
        return self._opened[table]

    def stream(self, table: str) -> DataFrame:
        """Return a raw table as a streaming DataFrame that also picks up files added later."""
        self.raw(table)
        # The file stream source rejects a single-file path but accepts a glob that matches one.
        return stream_files(self._spark, f"{self._data_dir}/{{{table}.parquet}}", table)

    @cached_property
    def results(self) -> DataFrame:
        """The parsed results, including every fetched version of each played match."""
        return parse_results(self.raw("match_results"))

    @cached_property
    def stats(self) -> DataFrame:
        """The parsed match statistics."""
        return parse_stats(self.raw("match_stats"))

    @cached_property
    def valuations(self) -> DataFrame:
        """The parsed player valuations."""
        return parse_valuations(self.raw("player_valuations"))

    @property
    def snapshots(self) -> DataFrame:
        """All snapshots of each competition's fixture list."""
        return self.raw("fixture_snapshots")

    @property
    def aliases(self) -> DataFrame:
        """The manually maintained team name aliases for each feed."""
        return self.raw("team_aliases")

    @property
    def leagues(self) -> DataFrame:
        """The leagues and seasons to load."""
        return self.raw("league_config")

    @property
    def config(self) -> Config:
        """The league and alias configuration."""
        return self._config or Config(self.leagues, self.aliases)

    @property
    def feeds(self) -> Feeds:
        """The results, statistics, valuations and fixtures feeds."""
        return Feeds(self.results, self.stats, self.valuations, self.snapshots)

    @property
    def delivery(self) -> LandedTable:
        """The raw files that landed after the feed tables were last loaded."""
        return LandedTable(self.raw("landed_files"))


# Every job accepts either a data directory path or a catalog shared by the jobs in a run.
DataDir = str | Tables


def open_tables(spark: SparkSession, data_dir: DataDir) -> Tables:
    """Return `data_dir` if it is already a catalog, otherwise create a catalog for that path."""
    return data_dir if isinstance(data_dir, Tables) else Tables(spark, data_dir)


def shared_input(always_staged: bool = False) -> Callable:
    """Decorate a derived input's builder so that it is computed only once per multi-job run."""

    def decorator(
        build_fn: Callable[[Tables], DataFrame],
    ) -> Callable[[Tables], DataFrame]:
        return wraps(build_fn)(lambda tables: tables.derived(build_fn, always_staged))

    return decorator

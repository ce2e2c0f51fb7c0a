"""Raw file sources: a landing folder, or an archive table with one row per file.

Both sources return DataFrames with the same schemas, starting with FILE_COLUMNS.
"""

from __future__ import annotations

from typing import Protocol

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.config import league_seasons
from touchline.filesystem import Folder
from touchline.operators.lookups import lookup
from touchline.sources.schemas import SCHEMAS, create_empty_df
from touchline.workspace import materialize

FILE_COLUMNS = ("file_id", "path", "league", "season_year", "fetched_at")

MAX_WHOLE_FILE_BYTES = 16 * 1024 * 1024
MAX_PRUNED_FOLDERS = 10_000


class LandingSource(Protocol):
    """Interface for reading raw `results`, `stats`, `valuations` and `fixtures` feed files."""

    def files(self, feed: str) -> DataFrame:
        """Return one metadata row per file, without reading its content."""

    def documents(self, feed: str) -> DataFrame:
        """Return one row per file, including its `content`."""

    def lines(self, feed: str, leagues: DataFrame | None = None) -> DataFrame:
        """Return one row per `line`, optionally filtered to the league seasons in `leagues`."""

    def headed_lines(self, feed: str) -> DataFrame:
        """Return one or more rows per file, with its first line as `header` and data `lines`."""


def _split_lines(content: Column) -> Column:
    return F.split(content, r"\r?\n|\r\z")


def _extract_header(documents: DataFrame) -> DataFrame:
    return documents.withColumn("lines", _split_lines(F.col("content"))).select(
        *FILE_COLUMNS,
        F.get("lines", 0).alias("header"),
        F.slice("lines", 2, F.size("lines")).alias("lines"),
    )


def _filter_configured_files(files: DataFrame, leagues: DataFrame) -> DataFrame:
    return lookup(files, league_seasons(leagues), ["league", "season_year"], "semi")


class LandedTable:
    """A landing source backed by a DataFrame with the `landed_files` schema. `path` is null."""

    def __init__(self, files: DataFrame):
        self._files = files.withColumn("path", F.lit(None).cast("string"))

    def files(self, feed: str) -> DataFrame:
        return self.documents(feed).drop("content")

    def documents(self, feed: str) -> DataFrame:
        return self._files.filter(F.col("feed") == feed).select(
            *FILE_COLUMNS, "content"
        )

    def lines(self, feed: str, leagues: DataFrame | None = None) -> DataFrame:
        files = self.documents(feed)
        if leagues is not None:
            files = _filter_configured_files(files, leagues)
        return files.select(
            *FILE_COLUMNS, F.explode(_split_lines(F.col("content"))).alias("line")
        )

    def headed_lines(self, feed: str) -> DataFrame:
        return _extract_header(self.documents(feed))


class LandingFolder:
    """A landing source backed by a directory with this layout:

        results/league=<league>/season_year=<year>/*    JSON lines
        stats/*                                         CSV with a header
        valuations/*                                    CSV with a header
        fixtures/league=<competition>/*                 one JSON object per file

    `fetched_at` is the file's modification time, and `file_id` is a hash of its path and that time.
    Zero-byte files are skipped, and a feed with no files returns an empty DataFrame. JSON Lines
    files and large CSV files are split and read in parallel.
    """

    _FOLDER_COLUMNS = {
        "results": {"league": "string", "season_year": "int"},
        "stats": {},
        "valuations": {},
        "fixtures": {"league": "string"},
    }
    _SOURCE_COLUMNS = {
        "text": "value string",
        "binaryFile": "path string, modificationTime timestamp, length long, content binary",
    }

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        max_whole_file_bytes: int = MAX_WHOLE_FILE_BYTES,
    ):
        self._spark = spark
        self._folder = Folder(spark, path)
        self._max_whole_file_bytes = max_whole_file_bytes
        self._no_files = LandedTable(create_empty_df(spark, SCHEMAS["landed_files"]))
        if not self._folder.exists():
            raise FileNotFoundError(f"There is no landing folder at {path}")

    def files(self, feed: str) -> DataFrame:
        if not self._folder.has_data_files(feed):
            return self._no_files.files(feed)
        return self._scan(feed, "binaryFile").select(*FILE_COLUMNS)

    def documents(self, feed: str) -> DataFrame:
        if not self._folder.has_data_files(feed):
            return self._no_files.documents(feed)
        return self._scan_whole(feed).select(*FILE_COLUMNS, "content")

    def lines(self, feed: str, leagues: DataFrame | None = None) -> DataFrame:
        if not self._folder.has_data_files(feed):
            return self._no_files.lines(feed)
        lines = self._scan_lines(feed).select(*FILE_COLUMNS, "line")
        if leagues is None:
            return lines
        partition_key = F.concat(
            F.col("season_year").cast("string"), F.lit("/"), F.col("league")
        )
        partitions = (
            league_seasons(leagues)
            .select(partition_key)
            .limit(MAX_PRUNED_FOLDERS + 1)
            .collect()
        )
        if len(partitions) > MAX_PRUNED_FOLDERS:
            return _filter_configured_files(lines, leagues)
        # A literal filter on the partition columns enables pruning, so no other files are opened.
        return lines.filter(partition_key.isin([row[0] for row in partitions]))

    def headed_lines(self, feed: str) -> DataFrame:
        if not self._folder.has_data_files(feed):
            return self._no_files.headed_lines(feed)
        is_small = F.col("file_size") <= self._max_whole_file_bytes
        small_files = _extract_header(self._scan_whole(feed).filter(is_small))
        if self._scan(feed, "binaryFile").filter(~is_small).isEmpty():
            return small_files
        return small_files.unionByName(
            self._join_headers(self._scan_lines(feed).filter(~is_small))
        )

    @staticmethod
    def _join_headers(lines: DataFrame) -> DataFrame:
        """Join each line of a split file to its header, the first line of the file's first block.

        Spark cannot read only the first block of each file, so the text is scanned once and
        materialized. Headers are then read from just the row groups with a non-null `position`.
        """
        position = F.when(
            F.col("file_block_start") == 0, F.monotonically_increasing_id()
        )
        lines = materialize(
            lines.select(*FILE_COLUMNS, "line", position.alias("position"))
        )
        headers = materialize(
            lines.filter(F.col("position").isNotNull())
            .groupBy("file_id")
            .agg(
                F.min_by("line", "position").alias("header"),
                F.min("position").alias("first"),
            )
        )
        data_lines = F.when(
            ~F.col("position").eqNullSafe(F.col("first")), F.array("line")
        )
        with_headers = lookup(lines, headers, ["file_id"], "inner")
        return with_headers.select(*FILE_COLUMNS, "header", data_lines.alias("lines"))

    def _scan_whole(self, feed: str) -> DataFrame:
        documents = self._scan(feed, "text", wholetext="true")
        return documents.withColumnRenamed("value", "content")

    def _scan_lines(self, feed: str) -> DataFrame:
        lines = self._scan(feed, "text", lineSep="\n")
        return lines.withColumn("line", F.regexp_replace("value", r"\r\z", ""))

    def _scan(self, feed: str, file_format: str, **options: str) -> DataFrame:
        """Read a feed in the given Spark file format and add file metadata columns."""
        partition_columns = self._FOLDER_COLUMNS[feed]
        schema = ", ".join(
            [
                self._SOURCE_COLUMNS[file_format],
                *map(" ".join, partition_columns.items()),
            ]
        )
        df = self._spark.read.load(
            f"{self._folder.path}/{feed}", file_format, schema, **options
        )
        modified_micros = F.unix_micros("_metadata.file_modification_time")
        epoch = F.lit("1970-01-01").cast("timestamp_ntz")
        return df.withColumns(
            {
                "file_id": F.xxhash64("_metadata.file_path", modified_micros),
                "path": F.col("_metadata.file_path"),
                "fetched_at": F.timestamp_add("MICROSECOND", modified_micros, epoch),
                "file_size": F.col("_metadata.file_size"),
                "file_block_start": F.col("_metadata.file_block_start"),
                **{
                    name: F.lit(None).cast(data_type)
                    for name, data_type in self._FOLDER_COLUMNS["results"].items()
                    if name not in partition_columns
                },
            }
        )

"""Versioned Parquet tables in a folder, with copy-on-write updates and atomic commits.

Spark's overwrite mode deletes before it writes, so a failure in between loses the table, and a job
cannot overwrite its own input. Here every write goes to a new folder under `<table>/data` and is
committed by a numbered manifest file in `<table>/versions`. Until then, readers see the previous
snapshot. Nothing is ever deleted: `superseded` lists the data folders that a retention job may
remove, and all version files must be retained.

A table can be partitioned, for example by season, so that an update rewrites only the affected
partitions. Each table supports a single writer at a time.
"""

from __future__ import annotations

import json
import uuid
from bisect import bisect_left
from collections.abc import Callable, Collection, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import asdict, dataclass, field
from datetime import datetime, timezone
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from touchline.filesystem import Folder
from touchline.operators.lookups import lookup
from touchline.sinks.target import TableExistsError, Target, generate_table_name
from touchline.sources.schemas import create_empty_df
from touchline.workspace import make_unique_path

_PARTITION_COLUMN = "_part"
_DEFAULT_PARTITION_LABEL = "unlabelled"
# Number of folders merged per compaction, at every tier.
_COMPACTION_FOLDER_COUNT = 8


@dataclass
class _TableVersion:
    """Manifest for one commit: the schema, and each partition's data folders and append count."""

    number: int = 0
    schema: dict | None = None
    batch_id: int = -1
    parts: dict[str, list[str]] = field(default_factory=dict)
    appends: dict[str, int] = field(default_factory=dict)


def _version_file_path(table: str, version_number: int) -> str:
    return f"{table}/versions/{version_number:012d}.json"


def _partition_label(partition_col: Column) -> Column:
    return F.coalesce(
        F.nullif(partition_col.cast("string"), F.lit("")),
        F.lit(_DEFAULT_PARTITION_LABEL),
    )


def get_partition_labels(df: DataFrame, partition_col: Column) -> list[str]:
    """Collect the distinct partition labels. `partition_col` must be low-cardinality, like season."""
    return [
        row[0]
        for row in df.select(_partition_label(partition_col)).distinct().collect()
    ]


class FolderTarget(Target):
    """Stores tables under `path`, on any file system that Spark can write to."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark)
        self._folder = Folder(spark, path)
        self.path = self._folder.path

    def exists(self, table: str) -> bool:
        """Return whether the table has at least one committed version."""
        return self._current(table).number > 0

    def read(self, table: str, partitions: Collection[str] | None = None) -> DataFrame:
        """Read a snapshot of the table or the given partitions. Later writes are not visible."""
        version = self._current(table)
        if version.schema is None:
            raise FileNotFoundError(f"There is no table {table} in {self.path}")
        labels = version.parts if partitions is None else partitions
        folders = [
            folder for label in labels for folder in version.parts.get(label, [])
        ]
        return self._scan(table, folders, StructType.fromJson(version.schema))

    def paths(self, table: str) -> list[str]:
        """Return the Parquet folders of the current version, for external readers."""
        partition_folders = self._current(table).parts.values()
        return [
            self._data_path(table, folder)
            for folders in partition_folders
            for folder in folders
        ]

    @contextmanager
    def temporary_table(self) -> Iterator[str]:
        table = generate_table_name()
        with self._folder.temporary_subfolder(table):
            yield table

    def publish(
        self, table: str, df: DataFrame, validate: Callable[[DataFrame], None]
    ) -> int:
        """Replace the table using write-audit-publish: commit only if `validate` does not raise."""

        def save(observed_df: DataFrame) -> None:
            current_version = self._current(table)
            folder = self._write_folder(table, observed_df.write)
            validate(self._scan(table, [folder], observed_df.schema))
            self._switch(
                table,
                current_version,
                observed_df.schema,
                {_DEFAULT_PARTITION_LABEL: [folder]},
            )

        return self._counted(table, df, save)

    def replace_parts(
        self,
        table: str,
        df: DataFrame,
        partition_col: Column,
        partitions_to_clear: Collection[str] = (),
        batch_id: int | None = None,
    ) -> int:
        """Overwrite the partitions present in `df` and truncate any others in `partitions_to_clear`.

        Streaming jobs pass `batch_id`, which is recorded in the same commit; see `has_batch`.
        """

        def save(observed_df: DataFrame) -> None:
            current_version = self._current(table)
            labelled_df = observed_df.withColumn(
                _PARTITION_COLUMN, _partition_label(partition_col)
            )
            schema = self._shared_schema(observed_df, current_version)
            retained_partitions = {
                label: folders
                for label, folders in current_version.parts.items()
                if label not in partitions_to_clear
            }
            partitions = retained_partitions | self._write_parts(table, labelled_df)
            self._switch(table, current_version, schema, partitions, batch_id)

        return self._counted(table, df, save)

    def append_parts(
        self,
        table: str,
        df: DataFrame,
        partition_col: Column | str,
        batch_id: int | None = None,
        partitions_to_clear: Collection[str] = (),
    ) -> None:
        """Append rows to their partitions, unless `batch_id` is already committed. Reads `df` twice.

        If `partition_col` is a column name, that column is not stored. Partitions listed in
        `partitions_to_clear` are truncated first.

        Each partition uses tiered compaction. After n appends it has O(log n) folders, and each
        row has been rewritten O(log n) times.
        """
        if batch_id is not None and self.has_batch(table, batch_id):
            return
        current_version = self._current(table)
        partitions, append_counts = (
            {
                label: value
                for label, value in mapping.items()
                if label not in partitions_to_clear
            }
            for mapping in (current_version.parts, current_version.appends)
        )
        if isinstance(partition_col, str):
            df, partition_col = df.withColumnRenamed(
                partition_col, _PARTITION_COLUMN
            ), F.col(_PARTITION_COLUMN)
        folders_to_compact = []
        for label in get_partition_labels(df, partition_col):
            append_counts[label] = count = append_counts.get(label, 0) + 1
            while count % _COMPACTION_FOLDER_COUNT == 0:
                folders_to_compact.append(
                    (label, partitions[label][1 - _COMPACTION_FOLDER_COUNT :])
                )
                partitions[label], count = (
                    partitions[label][: 1 - _COMPACTION_FOLDER_COUNT],
                    count // _COMPACTION_FOLDER_COUNT,
                )

        def save(observed_df: DataFrame) -> None:
            schema = self._shared_schema(
                observed_df.drop(_PARTITION_COLUMN), current_version
            )
            observed_df = observed_df.withColumn(
                _PARTITION_COLUMN, _partition_label(partition_col)
            )
            for label, folders in folders_to_compact:
                existing_df = self._scan(table, folders, schema)
                observed_df = observed_df.unionByName(
                    existing_df.withColumn(_PARTITION_COLUMN, F.lit(label))
                )
            written_partitions = self._write_parts(table, observed_df)
            updated_partitions = {
                label: partitions.get(label, []) + folders
                for label, folders in written_partitions.items()
            }
            self._switch(
                table,
                current_version,
                schema,
                partitions | updated_partitions,
                batch_id,
                append_counts,
            )

        self._counted(table, df, save)

    def upsert(
        self,
        table: str,
        df: DataFrame,
        keys: Sequence[str],
        partition_col: Column,
        deletes_df: DataFrame | None = None,
    ) -> None:
        """Upsert `df` on `keys`, rewriting only the affected partitions.

        To delete rows or move them between partitions, pass `deletes_df` with their keys and the
        columns that `partition_col` needs to locate them. Both DataFrames are read more than once.
        """
        affected_df = df
        if deletes_df is not None:
            affected_df = deletes_df.unionByName(df.select(*deletes_df.columns))
        affected_partitions = []
        if self.exists(table):
            affected_partitions = get_partition_labels(affected_df, partition_col)
            affected_keys = affected_df.select(*keys).distinct()
            unchanged_df = lookup(
                self.read(table, affected_partitions),
                affected_keys,
                keys,
                "anti",
                nulls_match=keys,
            )
            df = unchanged_df.unionByName(df)
        self.replace_parts(table, df, partition_col, affected_partitions)

    def new_model_path(self, name: str) -> str:
        """Return a timestamped path under the target for a fitted model. Paths sort by time."""
        timestamp = datetime.now(timezone.utc).strftime("%Y%m%dT%H%M%S%f")
        return f"{self.path}/{name}/fits/{timestamp}"

    def has_batch(self, table: str, batch_id: int) -> bool:
        """Return whether a streaming micro-batch is already committed, meaning it is a replay."""
        return self._current(table).batch_id >= batch_id

    def superseded(self, table: str) -> list[str]:
        """List the data folders the current version does not reference. Do not call during a write."""
        partitions = self._current(table).parts
        referenced_folders = {
            folder.split("/")[0]
            for folders in partitions.values()
            for folder in folders
        }
        all_folders = self._folder.names(f"{table}/data")
        return [
            self._data_path(table, folder)
            for folder in all_folders
            if folder not in referenced_folders
        ]

    def _save(self, table: str, df: DataFrame, mode: str) -> None:
        current_version = self._current(table)
        if mode == "fail" and current_version.number:
            raise TableExistsError(table)
        schema, partitions = df.schema, {}
        if mode == "append":
            schema = self._shared_schema(df, current_version)
            partitions = dict(current_version.parts)
        partitions[_DEFAULT_PARTITION_LABEL] = [
            *partitions.get(_DEFAULT_PARTITION_LABEL, []),
            self._write_folder(table, df.write),
        ]
        self._switch(table, current_version, schema, partitions)

    @staticmethod
    def _shared_schema(df: DataFrame, current_version: _TableVersion) -> StructType:
        """Return the stored schema, or that of `df` for a new table. Raises on a schema mismatch."""
        if current_version.schema is None:
            return df.schema
        schema = StructType.fromJson(current_version.schema)
        stored_dtypes = {
            column.name: column.dataType.simpleString() for column in schema
        }
        if dict(df.dtypes) != stored_dtypes:
            raise ValueError(
                f"it has the columns {stored_dtypes}, not {dict(df.dtypes)}"
            )
        return schema

    def _data_path(self, table: str, folder: str) -> str:
        return f"{self.path}/{table}/data/{folder}"

    def _scan(self, table: str, folders: list[str], schema: StructType) -> DataFrame:
        if not folders:
            return create_empty_df(self._spark, schema)
        paths = [self._data_path(table, folder) for folder in folders]
        return self._spark.read.schema(schema).parquet(*paths)

    def _write_folder(self, table: str, writer: DataFrameWriter) -> str:
        folder = uuid.uuid4().hex
        writer.parquet(self._data_path(table, folder))
        return folder

    def _write_parts(self, table: str, labelled_df: DataFrame) -> dict[str, list[str]]:
        folder = self._write_folder(
            table, labelled_df.write.partitionBy(_PARTITION_COLUMN)
        )
        prefix = f"{_PARTITION_COLUMN}="
        return {
            unquote(name.removeprefix(prefix)): [f"{folder}/{name}"]
            for name in self._folder.names(f"{table}/data/{folder}")
            if name.startswith(prefix)
        }

    def _current(self, table: str) -> _TableVersion:
        """Load the latest version. Numbers are contiguous, so binary search avoids listing files."""

        def is_missing(version_number: int) -> bool:
            return not self._folder.exists(_version_file_path(table, version_number))

        upper_bound = 1
        while not is_missing(upper_bound):
            upper_bound *= 2
        if upper_bound == 1:
            return _TableVersion()
        latest_number = (
            bisect_left(
                range(upper_bound), True, lo=upper_bound // 2 + 1, key=is_missing
            )
            - 1
        )
        return _TableVersion(
            **json.loads(
                self._folder.read_text(_version_file_path(table, latest_number))
            )
        )

    def _switch(
        self,
        table: str,
        current_version: _TableVersion,
        schema: StructType,
        partitions: dict[str, list[str]],
        batch_id: int | None = None,
        append_counts: dict[str, int] | None = None,
    ) -> None:
        batch_id = current_version.batch_id if batch_id is None else batch_id
        new_version = _TableVersion(
            current_version.number + 1,
            schema.jsonValue(),
            batch_id,
            partitions,
            append_counts or {},
        )
        self._folder.create_text(
            _version_file_path(table, new_version.number),
            json.dumps(asdict(new_version)),
        )


def scratch_target(spark: SparkSession) -> FolderTarget:
    """Create an empty target in the shared workspace folder, for jobs with no explicit target."""
    return FolderTarget(spark, make_unique_path(spark, "tables"))

"""DataFrame helpers for the text operators: Arrow block processing, joins and sampling."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterable, Sequence
from typing import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from touchline.llm.arrays import split_by_weight
from touchline.workspace import materialize_with_metrics

# Approximate bytes of text a task processes at a time, sized for CPU cache locality.
BLOCK_BYTES = 1 << 19
# Tables of fixed-width keys are broadcast up to this many rows; larger ones are shuffled.
MAX_BROADCAST_KEYS = 1_000_000

_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 1 << 22
# Estimated per-row overhead and list element size, so blocks stay bounded even with little text.
_ROW_BYTES, _ELEMENT_BYTES = 256, 8
_OVERSAMPLING_FACTOR = 4


def sanitize_text(column: str = "text") -> Column:
    """Replace nulls in a text column with empty strings, and invalid UTF-8 with U+FFFD."""
    return F.make_valid_utf8(F.coalesce(F.col(column), F.lit("")))


def document_key() -> Column:
    """Return a join key that identifies a document even if its `doc_id` is duplicated or null.

    Rows with the same ID and text are treated as one document. Keys sort by ID, nulls first.
    """
    return F.struct(F.col("doc_id"), F.xxhash64(sanitize_text()).alias("text_hash"))


def temp_column_name() -> str:
    """Return a unique temporary column name that will not collide with the caller's columns."""
    return f"_{uuid.uuid4().hex}"


def _text_byte_lengths(values: pa.Array) -> np.ndarray:
    if pa.types.is_struct(values.type):
        return sum(map(_text_byte_lengths, values.flatten()))
    if pa.types.is_string(values.type) or pa.types.is_large_string(values.type):
        return pc.binary_length(values).fill_null(0).to_numpy().astype(np.int64)
    if pa.types.is_list(values.type):
        return _ELEMENT_BYTES * values.value_lengths().fill_null(0).to_numpy().astype(
            np.int64
        )
    return np.zeros(len(values), np.int64)


def split_into_blocks(
    batches: Iterable[pa.Array], block_bytes: int = BLOCK_BYTES
) -> Iterator[pa.Array]:
    """Split string or struct batches into blocks of about `block_bytes`, keeping each row intact."""
    for batch in batches:
        for rows in split_by_weight(
            _text_byte_lengths(batch) + _ROW_BYTES, block_bytes
        ):
            yield batch[rows]


def _limit_arrow_batch_bytes(spark: SparkSession) -> None:
    """Cap the size of Arrow batches sent to Python, unless the session already sets a limit.

    Several copies of each batch are held off-heap, and a batch of 10,000 texts can be very large.
    """
    if spark.conf.get(_BATCH_SETTING, None) is None:
        spark.conf.set(_BATCH_SETTING, _BATCH_BYTES)


def _to_record_batch(columns: Sequence, schema: pa.Schema) -> pa.RecordBatch:
    arrays = [
        (
            column.cast(data_type)
            if isinstance(column, pa.Array)
            else pa.array(column, data_type)
        )
        for column, data_type in zip(columns, schema.types, strict=True)
    ]
    return pa.RecordBatch.from_arrays(arrays, schema=schema)


def with_computed_columns(
    df: DataFrame,
    source: Column,
    compute_fn: Callable[[pa.Array], Sequence],
    schema: str,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Add or replace the columns in `schema` by applying `compute_fn` to each block of `source`.

    Only `source` is sent to Python. Other columns stay in the JVM, and column pruning still applies.
    """
    _limit_arrow_batch_bytes(df.sparkSession)
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def compute_blocks(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for block in split_into_blocks(batches, block_bytes):
            yield _to_record_batch(compute_fn(block), arrow_schema).to_struct_array()

    # The UDF is deterministic, but marking it otherwise stops downstream filters re-evaluating it.
    compute_udf = F.arrow_udf(compute_blocks, spark_schema).asNondeterministic()
    result_col = temp_column_name()
    computed_df = df.withColumn(result_col, compute_udf(source))
    return computed_df.withColumns(
        {name: F.col(result_col)[name] for name in spark_schema.names}
    ).drop(result_col)


def map_partitions(
    df: DataFrame,
    partition_fn: Callable[[Iterator[pa.StructArray]], Iterable[Sequence]],
    schema: str,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Apply `partition_fn` to each partition's blocks. It must yield columns matching `schema`."""
    _limit_arrow_batch_bytes(df.sparkSession)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def produce_batches(batches):
        struct_arrays = (batch.to_struct_array() for batch in batches)
        for columns in partition_fn(split_into_blocks(struct_arrays, block_bytes)):
            yield _to_record_batch(columns, arrow_schema)

    return df.mapInArrow(produce_batches, schema)


def stage_and_count(df: DataFrame) -> tuple[DataFrame, int]:
    """Materialize `df` and count its rows in a single pass."""
    staged_df, metrics = materialize_with_metrics(df, count=F.count("*"))
    return staged_df, metrics["count"]


def broadcast_if_small(keys_df: DataFrame, count: int) -> DataFrame:
    """Broadcast a narrow table of `count` rows if it is small enough, to avoid shuffling the texts."""
    return F.broadcast(keys_df) if count <= MAX_BROADCAST_KEYS else keys_df


def with_findings(docs: DataFrame, findings: DataFrame, name: str) -> DataFrame:
    """Add column `name` with each document's sorted, distinct findings, or null if it has none.

    Each row of `findings` has a `document` join key and a few fixed-width columns.
    """
    finding = F.struct(*[column for column in findings.columns if column != "document"])
    key = temp_column_name()
    grouped_df, metrics = materialize_with_metrics(
        findings.groupBy(F.col("document").alias(key)).agg(
            F.sort_array(F.collect_set(finding)).alias(name)
        ),
        count=F.zeroifnull(F.sum(F.size(name))),
    )
    grouped_df = broadcast_if_small(grouped_df, metrics["count"])
    return docs.join(grouped_df, document_key() == F.col(key), "left").drop(key)


def bounded_sample(
    df: DataFrame, max_rows: int, key: str, eligible: Column | bool = True
) -> DataFrame:
    """Sample up to `max_rows` distinct `eligible` rows with the lowest `key` hashes.

    The result is independent of partitioning. A plain top-k would send every task's top rows to a
    single partition, so rows are prefiltered to a hash range expected to hold a few times
    `max_rows` distinct eligible keys. The range is widened if it holds too few.
    """

    def in_range(hash_col: Column, fraction: float) -> Column:
        return hash_col / 2.0**64 + 0.5 <= fraction

    df = df.where(F.lit(eligible))
    hashes, count = stage_and_count(df.select(F.xxhash64(key).alias("hash")).distinct())
    fraction = _OVERSAMPLING_FACTOR * max_rows / max(count, 1)
    while (
        fraction < 1
        and hashes.where(in_range(F.col("hash"), fraction)).count() < max_rows
    ):
        fraction *= _OVERSAMPLING_FACTOR
    candidates_df = df.where(in_range(F.xxhash64(key), fraction))
    return (
        candidates_df.distinct().orderBy(F.xxhash64(key), *df.columns).limit(max_rows)
    )

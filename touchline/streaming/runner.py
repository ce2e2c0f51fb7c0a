"""Run a streaming query that writes to an output table.

Feed rows can arrive years late and must not be dropped, so no query uses a watermark.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from touchline.sinks import FolderTarget
from touchline.workspace import scratch_space, materialize

# State never expires, so keep it in RocksDB rather than on the heap. Checkpoint only the changelog,
# and disable row count tracking, which would cost a read before every write.
_STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


@contextmanager
def _state_store_defaults(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply defaults for unset state store configs. A query copies them on start."""
    unset_keys = [key for key in _STATE_STORE_CONF if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, _STATE_STORE_CONF[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def append_to_log(
    target: FolderTarget, log_table: str, df: DataFrame, batch_id: int
) -> None:
    """Idempotently append a micro-batch's rows to a log table that holds the stream's history.

    Unlike a state store, a table supports joins that spread a skewed key across many tasks.
    """
    with_batch_id = df.withColumn("batch_id", F.lit(batch_id).cast("bigint"))
    target.append_parts(log_table, with_batch_id, F.lit(None), batch_id)


def read_prior_log_entries(
    target: FolderTarget, log_table: str, batch_df: DataFrame, batch_id: int
) -> DataFrame:
    """Return the rows logged by earlier micro-batches, which have the same columns as `batch_df`."""
    if not target.exists(log_table):
        return batch_df.limit(0)
    return target.read(log_table).filter(F.col("batch_id") < batch_id).drop("batch_id")


def start_table_stream(
    stream: DataFrame,
    target: FolderTarget,
    table: str,
    process_batch: Callable[[DataFrame, int], None],
    interval: str | None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a streaming query that passes each micro-batch and its ID to `process_batch`.

    With a trigger `interval` such as `1 minute`, the query runs until stopped. Otherwise it stops
    after processing all available data. A restart resumes from the checkpoint stored with the
    table and may replay the last micro-batch, so `process_batch` must be idempotent.
    """
    spark = stream.sparkSession

    def materialize_and_process(batch_df: DataFrame, batch_id: int) -> None:
        # Materializing runs the stateful operators exactly once, however often the batch is read.
        # It also moves the batch out of the stream's session, which disables adaptive execution.
        with scratch_space(spark):
            process_batch(materialize(batch_df, reader=spark), batch_id)

    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    writer = (
        stream.writeStream.outputMode(output_mode)
        .option("checkpointLocation", f"{target.path}/{table}/progress")
        .foreachBatch(materialize_and_process)
        .trigger(**trigger)
    )
    with _state_store_defaults(spark):
        return writer.start()

"""Detect skew and separate groups that fit in one task from oversized groups.

Group sizes are measured rather than assumed. They affect only the execution plan, never the result.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchline.operators.lookups import lookup
from touchline.workspace import materialize_with_metrics

# Groups with more rows than this are split across tasks when splitting is cheap.
SKEW_THRESHOLD_ROWS = 100_000
# Maximum rows of one group per task when splitting would require many extra passes.
MAX_GROUP_ROWS = 1_000_000
ROWS_PER_BATCH = 20_000
# Target row count for a task that sorts or hashes many complete groups.
ROWS_PER_TASK = 500_000

_NUM_KEY_BUCKETS = 4_096


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the number of shuffle partitions configured for the DataFrame's session."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def estimate_num_partitions(
    df: DataFrame, row_count: int, rows_per_task: int = ROWS_PER_TASK
) -> int:
    """Estimate a partition count that keeps cores busy with at most about `rows_per_task` each.

    Adaptive execution sizes partitions by compressed bytes, a poor proxy for the memory usage of
    narrow rows, and never increases the session's shuffle partition count.
    """
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    return max(
        row_count // rows_per_task + 1, min(row_count // ROWS_PER_BATCH, num_cores)
    )


def _hash_bucket(keys: Sequence[str]) -> Column:
    return F.pmod(F.xxhash64(*keys), F.lit(_NUM_KEY_BUCKETS))


def has_hot_key(
    df: DataFrame, keys: Sequence[str], max_rows: int = SKEW_THRESHOLD_ROWS
) -> bool:
    """Return whether shuffling by `keys` would produce a heavily skewed partition.

    Rows are counted per hash bucket of their key, so this reads only the key columns and shuffles
    a few thousand counts per task, regardless of key cardinality.
    """
    bucket_counts = df.groupBy(_hash_bucket(keys)).count()
    max_bucket_rows, total_rows = bucket_counts.agg(
        F.max("count"), F.sum("count")
    ).first()
    return (
        total_rows is not None
        and max_bucket_rows > max_rows + 2 * total_rows / _NUM_KEY_BUCKETS
    )


def compute_salt_factors(
    df: DataFrame, keys: Sequence[str], max_rows: int
) -> tuple[int, Column]:
    """Return the total row count and a column with each row's salt factor (1 unless skewed).

    Rows are counted as in `has_hot_key`, so keys that share a bucket with a hot key are salted too.
    """
    bucket_counts = dict(df.groupBy(_hash_bucket(keys)).count().collect())
    total_rows = sum(bucket_counts.values())
    salt_factors = [
        F.when(_hash_bucket(keys) == bucket, row_count // max_rows + 1)
        for bucket, row_count in bucket_counts.items()
        if row_count > max_rows + 2 * total_rows / _NUM_KEY_BUCKETS
    ]
    return total_rows, F.coalesce(*salt_factors, F.lit(1))


def _find_oversized_groups(
    df: DataFrame, keys: Sequence[str], max_rows: int
) -> DataFrame | None:
    """Return the keys and sizes (`_rows`) of groups above `max_rows`, or None if there are none."""
    group_sizes = df.groupBy(*keys).agg(F.count("*").alias("_rows"))
    oversized, metrics = materialize_with_metrics(
        group_sizes.where(F.col("_rows") > max_rows), count=F.count("*")
    )
    return oversized if metrics["count"] else None


def split_by_group_size(
    df: DataFrame, keys: Sequence[str], max_rows: int
) -> tuple[DataFrame, DataFrame | None]:
    """Split `df` into groups of at most `max_rows` rows and oversized groups (None if absent).

    Each group in the first result is safe to process in one task; the second needs a distributed
    algorithm. `df` is read more than once, so materialize it first if it is expensive to compute.
    """
    oversized = _find_oversized_groups(df, keys, max_rows)
    if oversized is None:
        return df, None
    return (
        lookup(df, oversized, keys, "anti", nulls_match=keys),
        lookup(df, oversized, keys, "semi", nulls_match=keys),
    )


def _cast_columns_by_type(df: DataFrame, old_type: str, new_type: str) -> DataFrame:
    column_names = [name for name, data_type in df.dtypes if data_type == old_type]
    return df.withColumns({name: F.col(name).cast(new_type) for name in column_names})


def apply_to_group_batches(
    df: DataFrame,
    keys: Sequence[str],
    row_count: int,
    func: Callable[[pd.DataFrame], pd.DataFrame],
    schema: str,
) -> DataFrame:
    """Apply `func` to batches of complete groups. The caller must check the group sizes first.

    Each batch holds about ROWS_PER_BATCH of the `row_count` rows in `df`. This lets `func` process
    many small groups in one vectorised pass, avoiding the overhead of a call per group.
    `func` takes and returns strings as bytes, because pandas groupby ignores text after a NUL.
    """
    num_batches = row_count // ROWS_PER_BATCH + 1
    batched = df.withColumn("_bundle", F.pmod(F.xxhash64(*keys), F.lit(num_batches)))
    # `func` dominates the cost, so set the partition count to stop AQE coalescing by byte size.
    repartitioned = _cast_columns_by_type(batched, "string", "binary").repartition(
        min(num_batches, get_shuffle_partitions(df)), "_bundle"
    )
    binary_schema = schema.replace(" string", " binary")
    return _cast_columns_by_type(
        repartitioned.groupBy("_bundle").applyInPandas(func, binary_schema),
        "binary",
        "string",
    )

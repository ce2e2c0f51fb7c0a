"""Top-k selection and ranking within groups of any size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from touchline.operators.lookups import lookup


def top_k_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    k: int,
    rank_col: str,
) -> DataFrame:
    """Keep the first `k` rows of each group, numbered from 1 in `rank_col`.

    For `k` up to 1,000 Spark also applies the limit before the shuffle, so each task writes at most
    `k` rows per group regardless of group size.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(rank_col, row_number).filter(F.col(rank_col) <= k)


def first_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Keep the first row of each group."""
    return top_k_per_group(df, keys, order_by, 1, "_position").drop("_position")


def top_k_mean_per_group(
    df: DataFrame, keys: Sequence[str], value_col: str, k: int, output_col: str
) -> DataFrame:
    """Return the mean of each group's `k` highest values, or of all values if there are fewer.

    Nulls rank last. If the top `k` still include a null, the mean is unknown and returned as null.
    """
    top_k = top_k_per_group(
        df.select(*keys, value_col), keys, [F.desc_nulls_last(value_col)], k, "_rank"
    )
    return top_k.groupBy(*keys).agg(strict_mean(value_col).alias(output_col))


def strict_mean(value_col: str) -> Column:
    """Return an aggregate expression for the mean, which is null if any value is null."""
    return F.when(F.count(value_col) == F.count("*"), F.avg(value_col))


def rank_descending(
    df: DataFrame,
    keys: Sequence[str],
    scores: Sequence[Column],
    bucket: Column,
    rank_col: str,
) -> DataFrame:
    """Rank each group's rows by `scores` in descending order; ties share a rank (1, 1, 3).

    Avoids sorting a whole group in one task. `bucket` must be a coarse, non-null score that is
    non-decreasing in `scores`. Rows are ranked within their bucket, then offset by the number of
    rows in higher buckets.
    """
    bucketed = df.withColumn("_band", bucket)
    bucket_window = Window.partitionBy(*keys, "_band").orderBy(
        *[score.desc() for score in scores]
    )
    group_window = Window.partitionBy(*keys).orderBy(F.desc("_band"))
    higher_buckets_window = group_window.rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        bucketed.groupBy(*keys, "_band")
        .count()
        .select(
            *keys, "_band", F.sum("count").over(higher_buckets_window).alias("_above")
        )
    )
    ranked = lookup(
        bucketed.withColumn(rank_col, F.rank().over(bucket_window)),
        offsets,
        [*keys, "_band"],
    )
    return ranked.withColumn(rank_col, F.col(rank_col) + F.zeroifnull("_above")).drop(
        "_band", "_above"
    )

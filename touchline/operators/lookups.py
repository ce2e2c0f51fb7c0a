"""Equi-joins that remain eligible for Spark's adaptive skew join optimisation."""

from __future__ import annotations

from collections.abc import Collection, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def lookup(
    frame: DataFrame,
    table: DataFrame,
    on: Sequence[str] | Mapping[str, str],
    how: str = "left",
    nulls_match: Collection[str] = (),
) -> DataFrame:
    """Join `table` to `frame`, adding its non-key columns.

    `on` lists shared join keys, or maps key names in `frame` to those in `table`. Null keys never
    match, except in the columns of `frame` listed in `nulls_match`. `how` is `left`, `inner`,
    `semi` or `anti`.

    There is no broadcast hint: Spark broadcasts `table` only if it estimates it to be small.
    Otherwise adaptive execution splits skewed partitions of `frame` across tasks. This requires
    that both sides come directly from a shuffle and that nothing downstream relies on the join's
    partitioning, which fails in the common case where `table` was just aggregated by the join
    keys. Null-safe equality partitions by derived keys, so both conditions always hold.
    """
    key_mapping = dict(on) if isinstance(on, Mapping) else {name: name for name in on}
    key_aliases = {name: f"_lookup_{name}" for name in key_mapping}
    right_df = table.withColumnsRenamed(
        {key_mapping[name]: key_aliases[name] for name in key_mapping}
    )
    for name in key_mapping:
        if name not in nulls_match:
            right_df = right_df.filter(F.col(key_aliases[name]).isNotNull())
    condition = [
        F.col(name).eqNullSafe(F.col(key_aliases[name])) for name in key_mapping
    ]
    return frame.join(right_df, condition, how).drop(*key_aliases.values())


def shuffle_lookup(
    frame: DataFrame,
    table: DataFrame,
    on: Sequence[str] | Mapping[str, str],
    how: str = "left",
) -> DataFrame:
    """Run `lookup` as a sort-merge join, never broadcasting, for inputs that scale together.

    Spark estimates size from compressed files but builds the broadcast in a single process's
    memory, where it is many times larger. Broadcasting saves little for similarly sized inputs.
    """
    return lookup(frame, table.hint("merge"), on, how)


def lookup_in_hot_table(
    frame: DataFrame,
    table: DataFrame,
    on: Sequence[str],
    nulls_match: Collection[str] = (),
) -> DataFrame:
    """Run a left `lookup` against a `table` that may be heavily skewed on the join key.

    Spark can split skewed partitions on either side of an inner join, but not on the right side of
    a left join. Matched and unmatched rows are therefore computed separately, at the cost of a
    second scan.
    """
    matched_df = lookup(frame, table, on, "inner", nulls_match)
    unmatched_df = lookup(frame, table.select(*on).distinct(), on, "anti", nulls_match)
    return matched_df.unionByName(unmatched_df, allowMissingColumns=True)


def flag_matches(
    frame: DataFrame,
    table: DataFrame,
    on: Sequence[str] | Mapping[str, str],
    flag_col: str,
    nulls_match: Collection[str] = (),
) -> DataFrame:
    """Add a boolean `flag_col` marking rows whose key exists in `table`, without join fan-out."""
    keys = on.values() if isinstance(on, Mapping) else on
    distinct_keys = table.select(*keys).distinct().withColumn(flag_col, F.lit(True))
    flagged = lookup(frame, distinct_keys, on, nulls_match=nulls_match)
    return flagged.withColumn(flag_col, F.col(flag_col).isNotNull())

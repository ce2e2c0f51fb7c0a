"""Similarity join on Hamming distance, using multi-index hashing.

Follows Norouzi, Punjani and Fleet (2012). If two signatures of m chunks differ in fewer than
m * (e + 1) symbols, then by the pigeonhole principle some chunk has at most e mismatches. Each
chunk is indexed under every combination of e masked symbols, so such signatures always share a
bucket, and only members of the same bucket need to be compared.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from touchline.llm.arrays import expand_groups, to_matrix
from touchline.llm.frames import broadcast_if_small, map_partitions, stage_and_count
from touchline.workspace import materialize

# Buckets are split into tiles of about this many members per side to spread the work across tasks.
TILE_MEMBERS = 2_048

_PAIR_BATCH_SIZE = 1 << 15

# Takes the rows of a block and returns a vectorized predicate over pairs of row indices.
PairFilter = Callable[[pa.StructArray], Callable[[np.ndarray, np.ndarray], np.ndarray]]


@dataclass(frozen=True)
class MultiIndex:
    """Index layout: `chunks` * `width` symbols of `bits` bits, with `errors` mismatches per chunk."""

    chunks: int = 20
    width: int = 6
    errors: int = 1
    bits: int = 16

    def __post_init__(self):
        if self.bits not in (8, 16, 32) or not 0 <= self.errors < self.width:
            raise ValueError(
                "Symbols have 8, 16 or 32 bits, and a chunk more symbols than errors"
            )

    @property
    def symbols(self) -> int:
        """The number of symbols in a signature."""
        return self.chunks * self.width

    @property
    def radius(self) -> int:
        """The maximum Hamming distance at which two signatures are guaranteed to share a bucket."""
        return self.chunks * (self.errors + 1) - 1

    @property
    def dtype(self) -> np.dtype:
        """The NumPy dtype of a symbol."""
        return np.dtype(f"<u{self.bits // 8}")

    def coarse(self) -> MultiIndex:
        """Return an exact-match index on a few short chunks, which near-duplicates tend to share."""
        return MultiIndex(min(self.chunks, 8), min(self.width, 4), 0, self.bits)


def _explode_bucket_keys(
    signatures: DataFrame, index: MultiIndex, *keep_cols: str
) -> DataFrame:
    symbol_bytes = index.dtype.itemsize
    chunks = [
        F.substring(
            "signature",
            chunk * index.width * symbol_bytes + 1,
            index.width * symbol_bytes,
        )
        for chunk in range(index.chunks)
    ]

    def bucket_key(masked_positions: tuple[int, ...]) -> Column:
        masked_chunk = F.col("chunk")
        for position in masked_positions:
            masked_chunk = F.overlay(
                masked_chunk, F.lit(bytes(symbol_bytes)), position * symbol_bytes + 1
            )
        return F.xxhash64("number", *map(F.lit, masked_positions), masked_chunk)

    keys = F.array(*map(bucket_key, combinations(range(index.width), index.errors)))
    chunks_df = signatures.select(
        *keep_cols, F.posexplode(F.array(*chunks)).alias("number", "chunk")
    )
    return chunks_df.select(F.explode(keys).alias("bucket"), *keep_cols)


def find_hot_buckets(
    signatures: DataFrame, index: MultiIndex, min_members: int
) -> DataFrame | None:
    """Return the members of buckets with at least `min_members` members, or None if there are none.

    The output has the same schema as `find_candidate_buckets`.
    """
    keys = _explode_bucket_keys(signatures, index, "node")
    hot_buckets = keys.groupBy("bucket").count().filter(F.col("count") >= min_members)
    hot_buckets, count = stage_and_count(hot_buckets.select("bucket"))
    members = keys.join(broadcast_if_small(hot_buckets, count), "bucket", "semi")
    return materialize(members.withColumn("visits", F.lit(False))) if count else None


def find_candidate_buckets(signatures: DataFrame, index: MultiIndex) -> DataFrame:
    """Return a row per `bucket` and `node` for shared buckets, with `visits` set on probe-only rows.

    `signatures` must have a unique `node` and a binary `signature`, and is scanned several times.
    Similar signatures share many buckets, so buckets with identical members are deduplicated.

    An optional `pool` column assigns the same ID to similar nodes of one group, with higher IDs for
    larger pools. Each pool becomes its own bucket. Its members are removed from every bucket in
    which it is the highest pool, and the remaining nodes there probe the pool instead. An outside
    node is therefore compared with a pool once, rather than once per shared bucket.
    """
    pool, host = F.col("pool"), F.col("host")
    if "pool" not in signatures.columns:
        signatures = signatures.withColumn("pool", F.lit(None).cast("long"))
    keys = _explode_bucket_keys(signatures, index, "node", "pool")
    bucket_sizes = keys.groupBy("bucket").agg(
        F.max(pool).alias("host"), F.count("*").alias("count")
    )
    shared_buckets, count = stage_and_count(
        bucket_sizes.filter("count > 1").drop("count")
    )
    members = keys.join(broadcast_if_small(shared_buckets, count), "bucket")
    members = materialize(members.filter(pool.isNull() | (pool != host)).drop("pool"))

    fingerprints = members.groupBy("bucket").agg(
        F.bit_xor(F.xxhash64("node")).alias("roster")
    )
    unique_buckets = materialize(
        fingerprints.groupBy("roster")
        .agg(F.min("bucket").alias("bucket"))
        .drop("roster")
    )
    bucket_members = members.join(unique_buckets, "bucket", "semi").select(
        "bucket", "node", F.lit(False)
    )
    pool_members = signatures.filter(pool.isNotNull()).select(
        pool, "node", F.lit(False)
    )
    pool_probes = (
        members.filter(host.isNotNull()).select(host, "node", F.lit(True)).distinct()
    )
    return materialize(
        bucket_members.union(pool_members)
        .union(pool_probes)
        .toDF("bucket", "node", "visits")
    )


def _assign_tiles(members: DataFrame, tile_members: int, diagonal: bool) -> DataFrame:
    """Replicate each member of a multi-group bucket to the tiles in which it is compared.

    A tile compares one probe-side block (`asks`) with one build-side block (`answers`). The build
    side has every member except probe-only ones (`visits`). The largest build-side group does not
    need to probe, so a skewed bucket with one huge group and a few other nodes takes linear work.
    """
    is_build = ~F.col("visits")
    group_sizes = members.groupBy("bucket", "group").agg(
        F.count_if(is_build).alias("answering"), F.count("*").alias("count")
    )
    largest = F.max(F.struct("answering", "count", "group"))
    bucket_stats = group_sizes.groupBy("bucket").agg(
        F.sum("answering").alias("answering"),
        (F.sum("count") - largest["count"]).alias("asking"),
        largest["group"].alias("largest"),
    )
    multi_group_df = members.join(
        materialize(bucket_stats.filter("asking > 0")), "bucket"
    )

    num_cols = F.ceil(F.col("answering") / tile_members)
    num_rows = num_cols if diagonal else F.ceil(F.col("asking") / tile_members)
    row, column = (
        F.pmod(F.xxhash64("bucket", "node"), num_blocks)
        for num_blocks in (num_rows, num_cols)
    )
    is_probe = F.col("group") != F.col("largest")
    build_tiles = F.when(
        is_build, F.sequence(column, num_rows * num_cols - 1, num_cols)
    )
    probe_tiles = F.when(
        is_probe, F.sequence(row * num_cols, row * num_cols + num_cols - 1)
    )
    all_tiles = F.coalesce(
        F.array_union(build_tiles, probe_tiles), build_tiles, probe_tiles
    )
    diagonal_tile = F.array(row * num_cols + column)
    return multi_group_df.withColumn(
        "tile", F.explode(diagonal_tile if diagonal else all_tiles)
    ).select(
        "bucket",
        "tile",
        "node",
        "group",
        (is_probe & (F.floor(F.col("tile") / num_cols) == row)).alias("asks"),
        (is_build & (F.col("tile") % num_cols == column)).alias("answers"),
    )


def _compare_tiles(
    tiles: pa.ListArray, index: MultiIndex, limit: int, pair_filter: PairFilter | None
) -> Iterator:
    """Yield up to `limit` nearest neighbors for each probe-side member of each tile."""
    rows = tiles.flatten()
    nodes, groups, is_probe, is_build = (
        rows.field(name).to_numpy(False)
        for name in ("node", "group", "asks", "answers")
    )
    signatures = to_matrix(rows.field("signature"), index.dtype)
    predicate = pair_filter(rows) if pair_filter else None
    bounds = tiles.offsets.to_numpy() - tiles.offsets[0].as_py()
    for start, end in zip(bounds, bounds[1:]):
        probe_rows, build_rows = (
            start + np.flatnonzero(mask[start:end]) for mask in (is_probe, is_build)
        )
        batch_size = _PAIR_BATCH_SIZE // max(len(build_rows), 1) + 1
        for batch in (
            probe_rows[i : i + batch_size]
            for i in range(0, len(probe_rows), batch_size)
        ):
            distances = (signatures[batch, None] != signatures[build_rows]).sum(
                axis=2, dtype=np.uint16
            )
            matches = np.nonzero(
                (distances <= index.radius)
                & (groups[batch, None] != groups[build_rows])
            )
            left = batch[matches[0]]
            right = build_rows[matches[1]]
            pairs = np.stack(
                (matches[0], nodes[left], nodes[right], distances[matches])
            )
            if predicate and pairs.size:
                pairs = pairs[:, predicate(left, right)]
            if pairs.shape[1] > limit:
                pairs = pairs[:, np.lexsort(pairs[[2, 3, 0]])]
                pairs = pairs[:, expand_groups(np.bincount(pairs[0]))[1] < limit]
            yield pairs[1:]


def find_close_pairs(
    members: DataFrame,
    signatures: DataFrame,
    index: MultiIndex,
    limit: int,
    pair_filter: PairFilter | None = None,
    tile_members: int = TILE_MEMBERS,
    diagonal: bool = False,
) -> DataFrame:
    """Return (`node`, `partner`) pairs from different groups with `distance` within the index radius.

    `members` is the output of `find_candidate_buckets` with a `group` for each node. Each node keeps
    its `limit` nearest neighbors, with `rank` starting at 1. If no rank reaches `limit`, every pair
    that passes `pair_filter` appears in at least one direction. `pair_filter` receives all columns
    of `signatures`.

    With `diagonal`, members of a large bucket are only compared within their own block. This takes
    linear work and finds a match for nearly every node that has one, but does not find every pair.
    """

    def compare_blocks(blocks):
        for block in blocks:
            pair_batches = list(
                _compare_tiles(block.field("members"), index, limit, pair_filter)
            )
            yield np.concatenate([np.empty((3, 0), np.int64), *pair_batches], axis=1)

    tiled_members = _assign_tiles(members, tile_members, diagonal).join(
        signatures, "node"
    )
    member = F.struct("group", "asks", "answers", *signatures.columns)
    tiles = tiled_members.groupBy("bucket", "tile").agg(
        F.collect_list(member).alias("members")
    )
    pairs = map_partitions(
        tiles.select("members"), compare_blocks, "node long, partner long, distance int"
    )
    distance_window = Window.partitionBy("node").orderBy("distance", "partner")
    ranked = pairs.distinct().withColumn("rank", F.row_number().over(distance_window))
    return ranked.filter(F.col("rank") <= limit)

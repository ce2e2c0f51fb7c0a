"""Cluster near-duplicate documents by the Jaccard similarity of their word shingle sets.

Each set gets a b-bit MinHash signature (Li and König, 2010), whose symbols differ from those of
another set with probability 1 - Jaccard. A Hamming join on the signatures generates candidate
pairs, and a pair becomes an edge only after an exact comparison of the two full sets.

A cluster of n near duplicates has about n^2 edges, but n - 1 are enough to connect it. A coarse
join therefore first links each member of a hot bucket to a few others. The full join then runs in
rounds that fetch only pairs not yet connected, raising the per-document limit each time until a
round returns them all. Neither duplicates nor candidates are ever truncated.

Documents that only share a passage also fill buckets, but are never linked. Large buckets are
therefore processed last, and pruned to the members that share enough shingles with other groups.
"""

from __future__ import annotations

import itertools
import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.llm.arrays import (
    sizes_to_offsets,
    mix64,
    is_run_start,
    to_binary,
    to_matrix,
    window_hashes,
)
from touchline.llm.components import connected_components, relabel
from touchline.llm.frames import (
    broadcast_if_small,
    document_key,
    stage_and_count,
    temp_column_name,
    sanitize_text,
    with_computed_columns,
    with_findings,
)
from touchline.llm.hamming import (
    TILE_MEMBERS,
    MultiIndex,
    PairFilter,
    find_close_pairs,
    find_hot_buckets,
    find_candidate_buckets,
)
from touchline.llm.texts import TextBlock
from touchline.operators.lookups import lookup
from touchline.reporting import log_metrics
from touchline.workspace import materialize, materialize_with_metrics

SHINGLE_WORDS = 5
MIN_JACCARD_PERCENT = 80
# Maximum probability that a pair exactly at the threshold has signatures outside the index radius.
MAX_FALSE_NEGATIVE_RATE = 1e-4

_MAX_CHUNKS, _PARITY_BITS = 40, 2_048
_FIRST_PARTNERS, _PARTNER_GROWTH = 4, 16
_CROWD_MEMBERS, _CROWD_TILE = 12, 128


def shingle_sets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, distinct 64-bit shingle hashes, and the per-text offsets.

    ASCII letters are lowercased. A text shorter than one shingle is padded to a single shingle.
    """
    block = TextBlock(texts, lower_ascii=True)
    word_spans = block.words()
    word_counts = block.per_text(word_spans.owners)
    padding = np.where(word_counts > 0, np.maximum(SHINGLE_WORDS - word_counts, 0), 0)
    word_hashes = np.insert(
        block.hashes(word_spans), np.repeat(np.cumsum(word_counts), padding), 0
    )
    text_ids = np.repeat(np.arange(block.count), word_counts + padding)
    starts, hashes = window_hashes(word_hashes, text_ids, range(SHINGLE_WORDS))
    text_ids = text_ids[starts]
    for start, end in itertools.pairwise(sizes_to_offsets(block.per_text(text_ids))):
        hashes[start:end].sort()
    is_distinct = is_run_start(hashes) | is_run_start(text_ids)
    return hashes[is_distinct], sizes_to_offsets(block.per_text(text_ids[is_distinct]))


def false_negative_rate(index: MultiIndex, similarity: float) -> float:
    """Return the probability that two sets with this similarity fall outside the index radius."""
    length = index.symbols
    return sum(
        math.comb(length, matches)
        * similarity**matches
        * (1 - similarity) ** (length - matches)
        for matches in range(length - index.radius)
    )


def choose_index(
    min_percent: int, max_miss_chance: float = MAX_FALSE_NEGATIVE_RATE
) -> MultiIndex:
    """Return the smallest index whose false negative rate at the threshold is within the limit.

    Wider chunks are tried first because they produce smaller buckets.
    """
    for width, chunks in itertools.product(range(6, 1, -1), range(1, _MAX_CHUNKS + 1)):
        if (
            false_negative_rate(MultiIndex(chunks, width), min_percent / 100)
            <= max_miss_chance
        ):
            return MultiIndex(chunks, width)
    raise ValueError(
        f"Any index of up to {_MAX_CHUNKS} chunks would miss pairs at {min_percent}%"
    )


def _compute_sketches(texts: pa.Array, index: MultiIndex) -> tuple:
    """Compute each shingle set's size, 128-bit digest, MinHash signature and bucket parities."""
    hashes, offsets = shingle_sets(texts)
    sizes = np.diff(offsets)
    non_empty = np.flatnonzero(sizes)
    starts = offsets[non_empty]

    digests = np.zeros((len(sizes), 2), np.uint64)
    digests[non_empty] = np.column_stack(
        [np.add.reduceat(h, starts) for h in (hashes, mix64(hashes))]
    )
    # Multiplying by an odd number permutes the 32-bit integers.
    hashes32 = hashes.astype(np.uint32)
    factors = mix64(np.arange(index.symbols)).astype(np.uint32)
    min_hashes = np.column_stack(
        [np.minimum.reduceat(hashes32 * factor, starts) for factor in factors | 1]
    )
    signatures = np.zeros((len(sizes), index.symbols), index.dtype)
    signatures[non_empty] = mix64(min_hashes)

    bucket_ids = (hashes >> np.uint64(32)).view(np.int64) % _PARITY_BITS
    bucket_ids += np.repeat(np.arange(len(sizes)) * _PARITY_BITS, sizes)
    parities = (
        np.bincount(bucket_ids, minlength=len(sizes) * _PARITY_BITS).astype(np.uint8)
        & 1
    )
    packed_parities = np.packbits(parities).reshape(len(sizes), -1)
    return sizes, to_binary(digests), to_binary(signatures), to_binary(packed_parities)


def _make_parity_filter(min_percent: int) -> PairFilter:
    """Build a filter that prunes pairs without reading their texts, with no false negatives.

    A bucket's parity differs only if it holds a shingle that one of the two sets lacks, so the
    number of differing parities is a lower bound on the size of the symmetric difference
    (Mitzenmacher et al., 2014).
    """

    def build_predicate(rows: pa.StructArray):
        parities = to_matrix(rows.field("parity"), np.uint8)
        sizes = rows.field("size").to_numpy()

        def is_candidate(left: np.ndarray, right: np.ndarray) -> np.ndarray:
            distance = np.bitwise_count(parities[left] ^ parities[right]).sum(
                axis=1, dtype=np.int32
            )
            total_size = sizes[left] + sizes[right]
            return 100 * (total_size - distance) >= min_percent * (
                total_size + distance
            )

        return is_candidate

    return build_predicate


def _verify_pairs(pairs: DataFrame, texts: DataFrame, min_percent: int) -> DataFrame:
    """Return the candidate pairs whose exact Jaccard similarity is at least `min_percent`."""

    def are_similar(rows: pa.StructArray):
        left_sets, right_sets = (
            np.split(h, offsets[1:-1])
            for h, offsets in map(shingle_sets, rows.flatten())
        )
        merged = [np.sort(np.concatenate(pair)) for pair in zip(left_sets, right_sets)]
        union_sizes = np.array(
            [np.count_nonzero(is_run_start(hashes)) for hashes in merged]
        )
        intersection_sizes = np.array([len(hashes) for hashes in merged]) - union_sizes
        return (100 * intersection_sizes >= min_percent * union_sizes,)

    pair_key = F.array_sort(F.array("node", "partner")).alias("ends")
    unique_pairs = pairs.select("node", "partner", pair_key).dropDuplicates(["ends"])
    # A node has few partners, but may be the partner of many nodes. Join on `partner` last, when
    # the rows are large enough for adaptive query execution to detect and split skewed partitions.
    joined = unique_pairs.join(texts, "node").join(
        texts.toDF("partner", "other"), "partner"
    )
    compared = with_computed_columns(
        joined, F.struct("text", "other"), are_similar, "similar boolean"
    )
    return materialize(compared.filter("similar").select("node", "partner"))


def _get_candidate_sets(
    docs: DataFrame, sets: DataFrame, members: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the sketches and texts of the sets that belong to at least one bucket."""
    nodes, count = stage_and_count(members.select("node").distinct())
    candidates = materialize(
        sets.join(broadcast_if_small(nodes, count), "node", "semi")
    )
    texts = docs.select(document_key().alias("document"), sanitize_text().alias("text"))
    candidate_texts = texts.join(
        broadcast_if_small(candidates.select("document", "node"), count), "document"
    )
    sketches = candidates.select("node", "signature", "parity", "size")
    return sketches, materialize(candidate_texts.select("node", "text").distinct())


def _with_pools(
    sets: DataFrame, sketches: DataFrame, components: DataFrame
) -> DataFrame:
    """Add a `pool` id shared by sets with the same component and first signature symbol.

    Including the symbol keeps a long chain of linked sets from ending up in a single pool.
    """
    label = F.xxhash64("component", F.substring("signature", 1, 2)).alias("label")
    labelled = materialize(sketches.join(components, "node").select("node", label))
    pool_id = F.shiftleft(F.log2(F.count("*")).cast("long"), 56) + F.shiftrightunsigned(
        "label", 8
    )
    pools = materialize(labelled.groupBy("label").agg(pool_id.alias("pool")))
    node_pools, count = stage_and_count(labelled.join(pools, "label").drop("label"))
    return sets.join(broadcast_if_small(node_pools, count), "node", "left")


def _filter_linkable_members(
    members: DataFrame, texts: DataFrame, min_percent: int
) -> DataFrame:
    """Keep the members that share at least `min_percent` of their shingles with other groups."""

    def to_shingle_lists(batch: pa.Array):
        hashes, offsets = shingle_sets(batch)
        return (pa.ListArray.from_arrays(offsets, hashes.view(np.int64)),)

    member_texts = texts.join(members.select("node", "group").distinct(), "node")
    sets = materialize(
        with_computed_columns(
            member_texts, F.col("text"), to_shingle_lists, "all array<long>"
        ).drop("text")
    )
    shingles = sets.withColumn("size", F.size("all")).withColumn(
        "shingle", F.explode("all")
    )
    flags = shingles.groupBy("shingle").agg(
        (F.min("group") < F.max("group")).alias("is_common")
    )
    shared = lookup(shingles, flags.filter("is_common"), ["shingle"], "semi")
    shared_counts = shared.groupBy("node", "size").count()
    linkable, count = stage_and_count(
        shared_counts.filter(100 * F.col("count") >= min_percent * F.col("size"))
    )
    log_metrics("near duplicates", left_in_large_buckets=count)
    return materialize(lookup(members, linkable, ["node"], "semi"))


def _cluster_sets(
    docs: DataFrame,
    sets: DataFrame,
    min_percent: int,
    index: MultiIndex,
    tile_members: int,
) -> DataFrame:
    """Return the `node` and `component` of each of the distinct `sets` that has a near duplicate."""
    pair_filter = _make_parity_filter(min_percent)
    components = sets.select("node", F.col("node").alias("component")).limit(0)
    if (
        hot_buckets := find_hot_buckets(sets, index.coarse(), _CROWD_MEMBERS)
    ) is not None:
        sketches, texts = _get_candidate_sets(docs, sets, hot_buckets)
        singletons = hot_buckets.withColumn("group", F.col("node"))
        tile_size = min(tile_members, _CROWD_TILE)
        pairs = find_close_pairs(
            singletons,
            sketches,
            index,
            _FIRST_PARTNERS,
            pair_filter,
            tile_size,
            diagonal=True,
        )
        components = connected_components(
            _verify_pairs(materialize(pairs), texts, min_percent)
        )
        sets = _with_pools(sets, sketches, components)

    members = find_candidate_buckets(sets, index).withColumn("group", F.col("node"))
    sketches, texts = _get_candidate_sets(docs, sets, members)

    def merge_components(components: DataFrame, members: DataFrame) -> DataFrame:
        for round_number in itertools.count(1):
            max_partners = _FIRST_PARTNERS * _PARTNER_GROWTH**round_number
            grouped = relabel(members, "group", components)
            pairs, metrics = materialize_with_metrics(
                find_close_pairs(
                    grouped, sketches, index, max_partners, pair_filter, tile_members
                ),
                pairs=F.count("*"),
                most_partners=F.zeroifnull(F.max("rank")),
            )
            log_metrics("near duplicates", round=round_number, **metrics)
            if metrics["pairs"]:
                components = connected_components(
                    components.union(_verify_pairs(pairs, texts, min_percent))
                )
            if metrics["most_partners"] < max_partners:
                return components

    bucket_groups = (
        relabel(members, "group", components).select("bucket", "group").distinct()
    )
    large_buckets = (
        bucket_groups.groupBy("bucket").count().filter(F.col("count") > tile_members)
    )
    if large_buckets.count():
        large_buckets = materialize(large_buckets)
        components = merge_components(
            components, lookup(members, large_buckets, ["bucket"], "anti")
        )
        members = relabel(
            lookup(members, large_buckets, ["bucket"], "semi"), "group", components
        )
        members = _filter_linkable_members(members, texts, min_percent)
    return merge_components(components, members)


def _assign_components(
    docs: DataFrame, min_percent: int, index: MultiIndex | None, tile_members: int
) -> DataFrame:
    """Return each row's `document` key, shingle set `size` and `component` label."""
    index = index or choose_index(min_percent)
    if false_negative_rate(index, min_percent / 100) > MAX_FALSE_NEGATIVE_RATE:
        raise ValueError(
            f"A radius of {index.radius} would miss pairs at {min_percent}%"
        )
    sketched = with_computed_columns(
        docs.select(document_key().alias("document"), "text"),
        sanitize_text(),
        lambda texts: _compute_sketches(texts, index),
        "size long, digest binary, signature binary, parity binary",
    )
    sketches = materialize(
        sketched.drop("text").withColumn("node", F.monotonically_increasing_id())
    )

    # Deduplicate identical shingle sets, so only the first document of each takes part in the join.
    non_empty = sketches.filter("size > 0")
    original_node = F.when(F.count("*") > 1, F.min("node")).alias("original")
    originals = materialize(non_empty.groupBy("digest").agg(original_node).dropna())
    duplicates = non_empty.join(originals, "digest").filter("node != original")
    duplicates, count = stage_and_count(duplicates.select("node", "original"))
    sets = non_empty.join(broadcast_if_small(duplicates, count), "node", "anti")

    rows = sketches.select("document", "size", F.col("node").alias("component"))
    components = _cluster_sets(docs, sets, min_percent, index, tile_members)
    return materialize(
        relabel(relabel(rows, "component", duplicates), "component", components)
    )


def near_duplicate_groups(
    docs: DataFrame,
    min_percent: int = MIN_JACCARD_PERCENT,
    index: MultiIndex | None = None,
    tile_members: int = TILE_MEMBERS,
) -> DataFrame:
    """Cluster near duplicates and return each row's `doc_id`, `n_shingles`, `component_id`, `kept`.

    Two documents are linked if the Jaccard similarity of their shingles is at least `min_percent`.
    `component_id` is the lowest id in the connected component, and that document is kept. `index`
    defaults to `choose_index` for the threshold; see `false_negative_rate` for what it can miss.

    Null or blank texts have no shingles and no links, and long texts are not truncated. Duplicate
    rows get the same result. Rows that share only their id are evaluated independently. A row with
    a null id still links others, and is kept only if every id in its component is null. Other
    columns are ignored, and empty input produces empty output.
    """
    rows = _assign_components(docs, min_percent, index, tile_members)
    doc_id = F.col("document.doc_id")
    component_ids = materialize(
        rows.groupBy("component").agg(F.min(doc_id).alias("component_id"))
    )
    return rows.join(component_ids, "component").select(
        doc_id,
        F.col("size").alias("n_shingles"),
        "component_id",
        doc_id.eqNullSafe(F.col("component_id")).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    min_percent: int = MIN_JACCARD_PERCENT,
    index: MultiIndex | None = None,
) -> DataFrame:
    """Keep exactly one row, with all its columns, per group that `near_duplicate_groups` finds.

    The row with the lowest id is kept, with nulls ordered first. If that row has exact duplicates,
    one copy is kept and only those rows are shuffled. All rows with a null or blank text are kept.
    """
    rows = _assign_components(docs, min_percent, index, TILE_MEMBERS)
    first_document = F.when(F.count("*") > 1, F.min("document")).alias("first")
    groups = materialize(
        rows.groupBy("component").agg(first_document).filter(F.col("first").isNotNull())
    )
    is_first = (F.col("document") == F.col("first")).alias("is_first")
    document_counts = (
        rows.join(groups, "component").groupBy("document", is_first).count()
    )

    findings_col = temp_column_name()
    flagged = with_findings(
        docs,
        document_counts.filter("count > 1 OR NOT is_first").drop("count"),
        findings_col,
    )
    deduplicated = flagged.filter(F.col(findings_col)[0].is_first).dropDuplicates(
        ["doc_id", "text"]
    )
    return (
        flagged.filter(F.col(findings_col).isNull())
        .union(deduplicated)
        .drop(findings_col)
    )

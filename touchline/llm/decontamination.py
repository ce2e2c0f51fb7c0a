"""Detect benchmark contamination in training documents, tolerating some word substitutions.

A spaced seed hashes the words at a mask's ones and ignores those at its zeros (Ma, Tromp and Li,
"PatternHunter", 2002). Document seeds are joined with benchmark seeds, and each hit is verified by
comparing the surrounding words. Words are lowercased alphanumeric runs, so matching is insensitive
to punctuation and formatting.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.llm.arrays import (
    build_list_array,
    sizes_to_offsets,
    concat_ranges,
    is_run_start,
    window_hashes,
)
from touchline.llm.frames import (
    document_key,
    map_partitions,
    temp_column_name,
    sanitize_text,
    with_computed_columns,
    with_findings,
)
from touchline.llm.texts import TextBlock
from touchline.workspace import materialize

# A Bloom filter prunes seeds before the shuffle. It has a few 64-bit cells per benchmark seed, up
# to 128 MB. Each seed sets bits in a single cell, at positions derived from these right shifts.
_CELLS_PER_SEED = 4
_MAX_FILTER_CELLS = 1 << 24
_PROBE_SHIFTS = (40, 46, 52, 58)
# Seeds are grouped into excerpts by start position, in chunks of this many words.
_EXCERPT_WORDS = 64


@dataclass(frozen=True)
class SeedFamily:
    """Spaced seed `masks` that detect any overlap of `matches` out of `window` consecutive words.

    The default detects every shared 13-gram, even with up to four substituted words interspersed.
    """

    masks: tuple[str, ...] = (
        "1011111",
        "11101101",
        "111100011",
        "1100100111",
        "111010000011",
    )
    window: int = 17
    matches: int = 13

    def __post_init__(self):
        shifted_masks = [
            {shift + offset for offset in offsets}
            for offsets in self.places()
            for shift in range(self.window - offsets[-1])
        ]
        for replaced in combinations(range(self.window), self.window - self.matches):
            if not any(mask.isdisjoint(replaced) for mask in shifted_masks):
                raise ValueError(
                    f"The masks miss an overlap with replaced words at {replaced}"
                )

    def places(self) -> list[list[int]]:
        """Return the word offsets that each mask selects."""
        masks = (mask.strip("0") for mask in self.masks)
        return [
            [offset for offset, bit in enumerate(mask) if bit == "1"] for mask in masks
        ]

    def seeds(
        self, word_hashes: np.ndarray, text_ids: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the start index and hash of the seed for every mask at every word position."""
        per_mask = [
            window_hashes(word_hashes, text_ids, offsets) for offsets in self.places()
        ]
        hashes = [
            hashes + np.uint64(mask_idx)
            for mask_idx, (_, hashes) in enumerate(per_mask)
        ]
        return np.concatenate([s for s, _ in per_mask]), np.concatenate(hashes).view(
            np.int64
        )


def _extract_block_excerpts(
    rows: pa.StructArray, family: SeedFamily, bloom: np.ndarray | None
) -> tuple:
    block = TextBlock(pc.utf8_lower(rows.field("text")))
    spans = block.runs(block.is_alphanumeric())
    word_hashes = block.hashes(spans)
    offsets = sizes_to_offsets(block.per_text(spans.owners))
    starts, seeds = family.seeds(word_hashes, spans.owners)
    for shift in () if bloom is None else _PROBE_SHIFTS:
        passed = np.flatnonzero(
            bloom.take(seeds & (len(bloom) - 1)) >> (seeds >> shift & 63) & 1
        )
        starts, seeds = starts[passed], seeds[passed]
    order = np.argsort(starts, kind="stable")
    starts, seeds = starts[order], seeds[order]
    positions = starts - offsets[spans.owners[starts]]

    is_excerpt_start = is_run_start(starts - positions % _EXCERPT_WORDS)
    first_idx = np.flatnonzero(is_excerpt_start)
    text_ids = spans.owners[starts[first_idx]]
    lower = np.maximum(starts[first_idx] - family.window, offsets[text_ids])
    upper = np.minimum(
        np.maximum.reduceat(starts, first_idx) + family.window, offsets[text_ids + 1]
    )
    context_hashes = word_hashes[concat_ranges(lower, upper - lower)].view(np.int64)
    seed_structs = pa.StructArray.from_arrays([seeds, positions], ["seed", "position"])
    return (
        rows.field("source").take(text_ids),
        np.diff(offsets)[text_ids],
        lower - offsets[text_ids],
        pa.ListArray.from_arrays(sizes_to_offsets(upper - lower), context_hashes),
        build_list_array(np.cumsum(is_excerpt_start) - 1, len(first_idx), seed_structs),
    )


def _extract_excerpts(
    texts_df: DataFrame, family: SeedFamily, bloom: np.ndarray | None = None
) -> DataFrame:
    """Split texts into excerpts, each holding its seeds and the hashes of the surrounding words.

    If `bloom` is given, only seeds that pass this Bloom filter are kept. Excerpts are short so that
    join fan-out never copies an entire long document or benchmark item once per match.
    """
    excerpts_df = map_partitions(
        texts_df,
        lambda blocks: (
            _extract_block_excerpts(rows, family, bloom) for rows in blocks
        ),
        f"source {dict(texts_df.dtypes)['source']}, length long, start long, words array<long>, "
        "seeds array<struct<seed long, position long>>",
    )
    return materialize(
        excerpts_df.withColumn("excerpt", F.monotonically_increasing_id())
    )


def _build_seed_filter(seeds_df: DataFrame) -> np.ndarray:
    """Build a Bloom filter of the seeds. Reaching the size cap only adds false positives."""
    size = min(
        1 << (_CELLS_PER_SEED * seeds_df.count()).bit_length(), _MAX_FILTER_CELLS
    )
    bits = " | ".join(
        f"shiftleft(1L, int(shiftright(seed, {n}) & 63))" for n in _PROBE_SHIFTS
    )
    cells_df = seeds_df.groupBy(F.pmod("seed", F.lit(size)).cast("int")).agg(
        F.bit_or(F.expr(bits))
    )
    indices, values = cells_df.toArrow().columns
    cells = np.zeros(size, np.int64)
    cells[indices.to_numpy()] = values.to_numpy()
    return cells


def _verify_alignments(
    rows: pa.StructArray, family: SeedFamily
) -> tuple[list[np.ndarray]]:
    """For each alignment, return the indices of equal words in windows with enough matches."""
    kernel = np.ones(family.window, np.int64)
    matched_indices = []
    for doc_words, test_words, item_length in zip(*rows.flatten()):
        equal = doc_words.values.to_numpy() == test_words.values.to_numpy()
        is_overlap = np.convolve(equal, kernel) >= min(
            family.matches, item_length.as_py()
        )
        matched_indices.append(
            np.flatnonzero(equal & (np.convolve(is_overlap, kernel, "valid") > 0))
        )
    return (matched_indices,)


def find_benchmark_overlaps(
    docs: DataFrame, benchmark: DataFrame, family: SeedFamily = SeedFamily()
) -> DataFrame:
    """Return one row per overlapping pair of `document` and benchmark `item_id`.

    `first_word` and `last_word` are the zero-based bounds of the overlaps in the document.
    `matched_words` counts how many of the item's `item_words` words match within those overlaps.
    """
    items_df = benchmark.select(
        F.col("item_id").alias("source"), sanitize_text().alias("text")
    )
    test_excerpts = _extract_excerpts(items_df.distinct(), family)
    test_seeds = test_excerpts.select("excerpt", F.inline("seeds")).toDF(
        "test", "seed", "test_position"
    )
    texts_df = docs.select(
        document_key().alias("source"), sanitize_text().alias("text")
    )
    candidates_df = _extract_excerpts(texts_df, family, _build_seed_filter(test_seeds))

    shift = (F.col("position") - F.col("test_position")).alias("shift")
    hits_df = candidates_df.select("excerpt", F.inline("seeds")).join(
        test_seeds, "seed"
    )
    test_words = test_excerpts.select("excerpt", "source", "length", "start", "words")
    aligned_df = (
        hits_df.select("excerpt", "test", shift)
        .distinct()
        .join(candidates_df.select("excerpt", "source", "start", "words"), "excerpt")
        .join(
            test_words.toDF(
                "test", "item_id", "item_words", "test_start", "test_words"
            ),
            "test",
        )
    )

    doc_start = F.col("start")
    test_start = F.col("test_start") + F.col("shift")
    overlap_start = F.greatest(doc_start, test_start)
    size = (
        F.least(doc_start + F.size("words"), test_start + F.size("test_words"))
        - overlap_start
    )
    alignment = F.struct(
        F.slice("words", overlap_start - doc_start + 1, size),
        F.slice("test_words", overlap_start - test_start + 1, size),
        "item_words",
    )
    verified_df = with_computed_columns(
        aligned_df,
        alignment,
        lambda r: _verify_alignments(r, family),
        "equal array<long>",
    )
    word_position = overlap_start + F.col("place")
    return (
        verified_df.withColumn("place", F.explode("equal"))
        .groupBy(F.col("source").alias("document"), "item_id", "item_words")
        .agg(
            F.count_distinct(word_position - F.col("shift")).alias("matched_words"),
            F.min(word_position).alias("first_word"),
            F.max(word_position).alias("last_word"),
        )
    )


def flag_contaminated(
    docs: DataFrame, benchmark: DataFrame, family: SeedFamily = SeedFamily()
) -> DataFrame:
    """Add each row's benchmark `overlaps`, one per item, and a boolean `contaminated` flag.

    Items with fewer than `family.matches` words match only if quoted in full. Items shorter than
    every mask, including null or empty ones, never match, and neither do null or empty documents.
    A null item id is reported as null. Long texts are not truncated. Duplicate items count once,
    and duplicate documents get the same result. An empty benchmark flags no documents, and an empty
    input gives an empty output. Existing columns with these names are overwritten.
    """
    temp_col = temp_column_name()
    flagged_df = with_findings(
        docs, find_benchmark_overlaps(docs, benchmark, family), temp_col
    )
    columns = {
        "contaminated": F.col(temp_col).isNotNull(),
        "overlaps": F.coalesce(temp_col, F.array()),
    }
    return flagged_df.withColumns(columns).drop(temp_col)

"""Corpus-wide counting, with map-side pre-aggregation to avoid hot keys."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.llm.frames import map_partitions, sanitize_text

# Counting does little work per block, so keep blocks small enough for their memory to be reused.
_BLOCK_BYTES = 1 << 17
_PAGE_CELLS = 1_024
_PAGE_SCHEMA = "page int, counts binary"
_MAX_PENDING_KEYS = 2_000_000
# Each task flushes its count table before any 32-bit counter can overflow.
_MAX_TASK_COUNT = 2**32 - 1


def _pack_pages(pages: dict[int, np.ndarray]) -> tuple[list[int], list[bytes]]:
    """Serialise each page of counts using the smallest integer type that fits its values."""
    downcast = [
        counts.astype(np.min_scalar_type(counts.max())) for counts in pages.values()
    ]
    return list(pages), [counts.tobytes() for counts in downcast]


def _unpack_pages(pages: pa.Array, counts: pa.Array):
    for page, packed in zip(pages.to_pylist(), counts.to_pylist()):
        yield page, np.frombuffer(packed, f"<u{len(packed) // _PAGE_CELLS}").astype(
            np.int64
        )


def _sum_pages(blocks):
    sums = defaultdict(int)
    for block in blocks:
        for page, counts in _unpack_pages(*block.flatten()):
            sums[page] += counts
    yield _pack_pages(sums)


def count_cells(
    docs: DataFrame, cell_fn: Callable[[pa.Array], np.ndarray], size: int
) -> np.ndarray:
    """Count how often `cell_fn` returns each index below `size` across all document texts.

    Each task builds a local count table, and the tables are summed by page on the executors.
    Only the totals are collected to the driver, and their size is independent of the corpus size.
    """
    shape = (-(-size // _PAGE_CELLS), _PAGE_CELLS)

    def pack_nonzero_pages(table: np.ndarray):
        return _pack_pages(
            {int(page): table[page] for page in np.flatnonzero(table.any(axis=1))}
        )

    def count_partition(blocks):
        table, total = np.zeros(shape, np.uint32), 0
        for block in blocks:
            cells = cell_fn(block.field("text")).ravel()
            if total + len(cells) > _MAX_TASK_COUNT:
                yield pack_nonzero_pages(table)
                table, total = np.zeros_like(table), 0
            np.add.at(table.ravel(), cells, np.uint32(1))
            total += len(cells)
        yield pack_nonzero_pages(table)

    texts_df = docs.select(sanitize_text().alias("text"))
    partial_df = map_partitions(texts_df, count_partition, _PAGE_SCHEMA, _BLOCK_BYTES)
    page_sums = map_partitions(
        partial_df.repartition("page"), _sum_pages, _PAGE_SCHEMA
    ).toArrow()
    totals = np.zeros(shape, np.int64)
    for page, counts in _unpack_pages(page_sums["page"], page_sums["counts"]):
        totals[page] = counts
    return totals.ravel()[:size]


def count_keys(
    df: DataFrame, key_fn: Callable[[pa.StructArray], np.ndarray]
) -> DataFrame:
    """Return each 64-bit `key` that `key_fn` extracts from the rows of `df`, with its `count`."""

    def aggregate_keys(pending):
        return np.unique(np.concatenate(pending).view(np.int64), return_counts=True)

    def count_partition(blocks):
        pending = []
        for block in blocks:
            pending.append(key_fn(block))
            if sum(map(len, pending)) >= _MAX_PENDING_KEYS:
                yield aggregate_keys(pending)
                pending = []
        if pending:
            yield aggregate_keys(pending)

    partial_df = map_partitions(df, count_partition, "key long, count long")
    return partial_df.groupBy("key").agg(F.sum("count").alias("count"))

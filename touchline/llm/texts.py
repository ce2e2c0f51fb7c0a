"""Vectorized word and line splitting and hashing over a batch of texts in one UTF-8 buffer."""

from __future__ import annotations

import string
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from touchline.llm.arrays import (
    GOLDEN_GAMMA,
    to_byte_buffer,
    expand_groups,
    sizes_to_offsets,
    mix64,
)

NEWLINE = ord("\n")


def byte_lookup_table(characters: str) -> np.ndarray:
    """Build a boolean lookup table, indexed by byte value, for the given ASCII characters."""
    return np.isin(np.arange(256), list(characters.encode("ascii")))


_IS_ALPHANUMERIC = byte_lookup_table(string.ascii_letters + string.digits) | (
    np.arange(256) >= 0x80
)
_PREFIX_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


class Spans(NamedTuple):
    """Sorted byte ranges of a block. `owners` holds the index of the text containing each range."""

    starts: np.ndarray
    ends: np.ndarray
    owners: np.ndarray

    def take(self, indexer: np.ndarray) -> Spans:
        """Select spans by boolean mask or index array."""
        return Spans(self.starts[indexer], self.ends[indexer], self.owners[indexer])

    def count_inside(self, inner: Spans) -> np.ndarray:
        """Count the `inner` spans that start inside each of these spans."""
        before_start, before_end = np.searchsorted(
            inner.starts, (self.starts, self.ends)
        )
        return before_end - before_start


class TextBlock:
    """A batch of texts concatenated in `data`, each followed by a newline so words never merge."""

    def __init__(self, texts: pa.Array, lower_ascii: bool = False):
        data, offsets = to_byte_buffer(texts)
        self.count = len(texts)
        self.offsets = offsets + np.arange(self.count + 1)
        # Pad the buffer so that eight bytes can be read from any position.
        padded = np.insert(data, np.append(offsets[1:], [len(data)] * 8), NEWLINE)
        if lower_ascii:
            padded |= (padded - np.uint8(ord("A")) < 26).view(np.uint8) * np.uint8(0x20)
        self.data = padded[:-8]
        self._octets = np.ndarray(len(self.data) + 1, "<u8", padded, strides=(1,))

    def spans(self, starts: np.ndarray, ends: np.ndarray) -> Spans:
        """Build spans from sorted byte ranges, assigning each to the text that contains it."""
        span_counts = np.diff(np.searchsorted(starts, self.offsets))
        return Spans(starts, ends, np.repeat(np.arange(self.count), span_counts))

    def runs(self, mask: np.ndarray) -> Spans:
        """Return the maximal runs of bytes selected by `mask`, which must exclude newlines."""
        boundaries = np.flatnonzero(np.diff(mask, prepend=False))
        return self.spans(boundaries[0::2], boundaries[1::2])

    def is_visible(self) -> np.ndarray:
        """Return a mask of the bytes that are not ASCII whitespace (space, or 0x09 to 0x0D)."""
        return (self.data != 0x20) & (self.data - np.uint8(0x09) > 4)

    def is_alphanumeric(self) -> np.ndarray:
        """Return a mask of the bytes that belong to letters or digits.

        All non-ASCII characters count as alphanumeric except U+0080 to U+00BF and U+2000 to U+2FFF,
        which contain the typographic spaces, quotes, dashes and symbols.
        """
        mask = _IS_ALPHANUMERIC.take(self.data)
        for lead_byte, length in ((0xC2, 2), (0xE2, 3)):
            mask[
                np.flatnonzero(self.data == lead_byte)[:, None] + np.arange(length)
            ] = False
        return mask

    def texts(self) -> Spans:
        """Return one span covering each text."""
        return Spans(self.offsets[:-1], self.offsets[1:] - 1, np.arange(self.count))

    def words(self) -> Spans:
        """Return the word spans, split on ASCII whitespace."""
        return self.runs(self.is_visible())

    def lines(self) -> Spans:
        """Return the line spans, excluding newlines. A text with n newlines has n + 1 lines."""
        ends = np.flatnonzero(self.data == NEWLINE)
        return self.spans(np.append(0, ends + 1)[:-1], ends)

    def hashes(self, spans: Spans) -> np.ndarray:
        """Compute a 64-bit hash over all the bytes of each span."""
        lengths = spans.ends - spans.starts
        hashes = mix64(
            self._octets[spans.starts] & _PREFIX_BYTE_MASKS[np.minimum(lengths, 8)]
        )
        long_spans = np.flatnonzero(lengths > 8)
        if len(long_spans):
            extra_chunks = (lengths[long_spans] - 1) // 8
            span_ids, chunk_ids = expand_groups(extra_chunks)
            starts = spans.starts[long_spans][span_ids] + 8 * (chunk_ids + 1)
            chunk_sizes = np.minimum(spans.ends[long_spans][span_ids] - starts, 8)
            chunk_hashes = mix64(
                (self._octets[starts] & _PREFIX_BYTE_MASKS[chunk_sizes])
                ^ mix64(chunk_ids)
            )
            hashes[long_spans] += np.add.reduceat(
                chunk_hashes, sizes_to_offsets(extra_chunks)[:-1]
            )
        return hashes + lengths.astype(np.uint64) * GOLDEN_GAMMA

    def strings(self, spans: Spans) -> pa.Array:
        """Extract the text of each span. The spans must not overlap."""
        boundaries = np.append(
            np.column_stack((spans.starts, spans.ends)), len(self.data)
        )
        buffers = [None, pa.py_buffer(boundaries), pa.py_buffer(self.data)]
        with_gaps = pa.Array.from_buffers(
            pa.large_string(), len(boundaries) - 1, buffers
        )
        return with_gaps.take(np.arange(0, len(with_gaps), 2))

    def code_points(self, spans: Spans) -> tuple[np.ndarray, np.ndarray]:
        """Convert span starts and ends to code point offsets relative to the start of each text."""
        continuation_bytes = np.flatnonzero(self.data & 0xC0 == 0x80)
        text_starts, starts, ends = (
            byte_offsets - np.searchsorted(continuation_bytes, byte_offsets)
            for byte_offsets in (self.offsets[spans.owners], spans.starts, spans.ends)
        )
        return starts - text_starts, ends - text_starts

    def count_bytes(self, mask: np.ndarray) -> np.ndarray:
        """Count the bytes selected by `mask` in each text."""
        return np.add.reduceat(mask, self.offsets[:-1], dtype=np.int64)

    def per_text(
        self, text_ids: np.ndarray, weights: np.ndarray | None = None
    ) -> np.ndarray:
        """Count the items in each text, or sum their `weights`, given each item's text index."""
        return np.bincount(text_ids, weights, minlength=self.count)

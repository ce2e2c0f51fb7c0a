"""Byte-level BPE, implemented as a tree reduction over a monoid of encodings.

Two encodings are combined by re-encoding a window around their boundary. A token sequence is the
encoding of its bytes if and only if every adjacent pair is unchanged when encoded on its own: the
first merge across any token boundary would also occur in that pair (see Berglund and van der
Merwe, "Formalizing BPE Tokenization", 2023). So once re-encoding leaves a window's first and last
tokens unchanged, no token outside it can change. The window size doubles until that holds.

Combining is associative, so each piece (pre-token) is recursively halved into leaves of a few
bytes, which are encoded and combined bottom-up. Each tree level is vectorised across all pieces in
a block. Merges never cross piece boundaries, so pieces are combined by simple concatenation.
Decoding uses concatenation at every level.
"""

from __future__ import annotations

import base64
from collections.abc import Sequence
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.llm.arrays import (
    to_byte_buffer,
    expand_groups,
    concat_ranges,
    is_run_start,
)
from touchline.llm.frames import sanitize_text, with_computed_columns
from touchline.llm.pieces import character_classes, piece_offsets

LEAF_BYTES = 8

# Each distinct piece is encoded once per block, so a larger block size than usual is faster.
_BLOCK_BYTES = 1 << 21
_DECODE_LEAF_TOKENS = 1 << 16
_NO_TOKEN = np.iinfo(np.int32).max


class Vocabulary:
    """BPE tokens indexed by id. The adjacent pair that forms the lowest token id merges first."""

    def __init__(self, tokens: Sequence[bytes]):
        ids = {token: rank for rank, token in enumerate(tokens)}
        if any(bytes([byte]) not in ids for byte in range(256)):
            raise ValueError(
                "A byte-level vocabulary needs a token for each of the 256 bytes"
            )
        self.tokens = pa.array(tokens, pa.large_binary())
        self.byte_ids = np.array([ids[bytes([byte])] for byte in range(256)], np.int32)

        def precedes(part: bytes, rank: int) -> bool:
            return len(part) == 1 or ids.get(part, rank) < rank

        merges = {
            ids[token[:split]] * len(tokens) + ids[token[split:]]: rank
            for token, rank in ids.items()
            for split in range(1, len(token))
            if precedes(token[:split], rank) and precedes(token[split:], rank)
        }
        self._pairs = pd.Index(list(merges), dtype=np.int64)
        self._merged = np.array([*merges.values(), _NO_TOKEN], np.int32)

        # Merging all occurrences of a pair at once requires that no merge enables a lower rank.
        data, offsets = to_byte_buffer(self.tokens)
        _, reencoded_ids = _encode_ranges(self, data, offsets[:-1], offsets[1:])
        if not np.array_equal(reencoded_ids, np.flatnonzero(np.diff(offsets))):
            raise ValueError(
                "Every token must result from merging tokens of lower rank"
            )

    @classmethod
    def from_ranks(cls, path: str | Path) -> Vocabulary:
        """Load a vocabulary from a file with one Base64 token and its zero-based rank per line."""
        lines = [line.split() for line in Path(path).read_bytes().splitlines() if line]
        tokens = {int(rank): base64.b64decode(token) for token, rank in lines}
        return cls([tokens[rank] for rank in range(len(tokens))])

    def merged(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return each pair's merged token id, or a sentinel above all ids if it cannot merge."""
        pairs = left.astype(np.int64) * len(self.tokens) + right
        return self._merged[self._pairs.get_indexer(pairs)]


def _encode_ranges(
    vocabulary: Vocabulary, data: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Encode ascending byte ranges independently and return the tokens' byte positions and ids."""
    byte_positions = concat_ranges(starts, ends - starts)
    result = np.full(len(byte_positions), -1, np.int32)
    slots = np.arange(len(byte_positions), dtype=np.int32)
    range_ids = np.repeat(np.arange(len(starts), dtype=np.int32), ends - starts)
    ids = vocabulary.byte_ids[data[byte_positions]]
    pair_ranks = np.full(len(ids), _NO_TOKEN, np.int32)
    changed = np.ones(len(ids), bool)
    while len(ids):
        is_head = is_run_start(range_ids)
        stale = np.flatnonzero((changed[:-1] | changed[1:]) & ~is_head[1:])
        pair_ranks[stale] = vocabulary.merged(ids[stale], ids[stale + 1])
        heads = np.flatnonzero(is_head)
        min_ranks = np.repeat(
            np.minimum.reduceat(pair_ranks, heads), np.diff(heads, append=len(ids))
        )
        is_active = min_ranks != _NO_TOKEN
        result[slots[~is_active]] = ids[~is_active]

        # Where occurrences of the lowest-ranked pair overlap, as in "aaa", merge every other one.
        to_merge = np.flatnonzero((pair_ranks == min_ranks) & is_active)
        if (np.diff(to_merge) == 1).any():
            run_starts = np.flatnonzero(
                is_run_start(to_merge - np.arange(len(to_merge)))
            )
            to_merge = to_merge[
                expand_groups(np.diff(run_starts, append=len(to_merge)))[1] % 2 == 0
            ]
        ids[to_merge], pair_ranks[to_merge] = pair_ranks[to_merge], _NO_TOKEN
        changed = np.zeros(len(ids), bool)
        changed[to_merge], is_active[to_merge + 1] = True, False
        remaining = np.flatnonzero(is_active)
        slots, range_ids, ids, pair_ranks, changed = (
            values.take(remaining)
            for values in (slots, range_ids, ids, pair_ranks, changed)
        )
    used_slots = np.flatnonzero(result >= 0)
    return byte_positions[used_slots], result[used_slots]


def _merge_halves(
    vocabulary: Vocabulary, data: np.ndarray, token_at: np.ndarray, nodes: np.ndarray
) -> None:
    """Merge each node's encoded halves in place. `nodes` has rows of starts, midpoints and ends."""
    radius = 2
    while nodes.size:
        starts, midpoints, ends = nodes
        boundaries = np.append(np.flatnonzero(token_at >= 0), len(data))
        first, mid, last = np.searchsorted(boundaries, nodes)
        low = np.maximum(mid - radius, first)
        high = np.minimum(mid + radius, last)
        window_starts = boundaries[low]
        window_ends = boundaries[high]
        positions, ids = _encode_ranges(vocabulary, data, window_starts, window_ends)

        heads, tails = np.searchsorted(positions, (window_starts, window_ends))
        stable = (window_starts == starts) | (ids[heads] == token_at[window_starts])
        stable &= (window_ends == ends) | (
            ids[tails - 1] == token_at[boundaries[high - 1]]
        )
        token_at[
            concat_ranges(window_starts[stable], (window_ends - window_starts)[stable])
        ] = -1
        accepted = np.repeat(stable, tails - heads)
        token_at[positions[accepted]] = ids[accepted]
        nodes, radius = nodes[:, ~stable], 2 * radius


def _encode_pieces(
    vocabulary: Vocabulary, pieces: pa.Array, leaf_bytes: int
) -> pa.ListArray:
    data, offsets = to_byte_buffer(pieces)
    starts, ends = offsets[:-1], offsets[1:]
    levels = []
    while (needs_split := ends - starts > leaf_bytes).any():
        starts = starts[needs_split]
        ends = ends[needs_split]
        midpoints = (starts + ends) // 2
        levels.append(np.stack((starts, midpoints, ends)))
        starts = levels[-1][:2].T.ravel()
        ends = levels[-1][1:].T.ravel()

    leaf_offsets = np.sort(
        np.concatenate([offsets, *(midpoints for _, midpoints, _ in levels)])
    )
    positions, ids = _encode_ranges(
        vocabulary, data, leaf_offsets[:-1], leaf_offsets[1:]
    )
    token_at = np.full(len(data), -1, np.int32)
    token_at[positions] = ids
    for nodes in reversed(levels):
        _merge_halves(vocabulary, data, token_at, nodes)
    positions = np.flatnonzero(token_at >= 0)
    return pa.ListArray.from_arrays(
        np.searchsorted(positions, offsets), token_at[positions]
    )


def encode(
    texts: pa.Array,
    vocabulary: Vocabulary,
    char_classes: np.ndarray,
    leaf_bytes: int = LEAF_BYTES,
) -> pa.ListArray:
    """Return the token ids of each text in a block. The result is independent of `leaf_bytes`."""
    data, offsets = to_byte_buffer(texts)
    splits = piece_offsets(data, offsets, char_classes)
    buffers = [None, pa.py_buffer(splits), pa.py_buffer(data)]
    pieces = pa.Array.from_buffers(
        pa.large_binary(), len(splits) - 1, buffers
    ).dictionary_encode()
    encoded = _encode_pieces(vocabulary, pieces.dictionary, leaf_bytes).take(
        pieces.indices
    )
    text_offsets = encoded.offsets.take(np.searchsorted(splits, offsets))
    return pa.ListArray.from_arrays(text_offsets, encoded.values)


def _concat_token_bytes(ids: pa.Array, vocabulary: Vocabulary) -> bytes:
    if len(ids) <= _DECODE_LEAF_TOKENS:
        return to_byte_buffer(vocabulary.tokens.take(ids))[0].tobytes()
    mid = len(ids) // 2
    return _concat_token_bytes(ids[:mid], vocabulary) + _concat_token_bytes(
        ids[mid:], vocabulary
    )


def encode_texts(
    docs: DataFrame, vocabulary: Vocabulary, leaf_bytes: int = LEAF_BYTES
) -> DataFrame:
    """Tokenise `text` and add the `token_ids` and `n_tokens` columns, without a shuffle.

    No special tokens are added. Null or empty text yields no tokens, and long texts or words are
    never truncated. Duplicate rows get the same result, existing columns with these names are
    overwritten, and an empty input gives an empty output.
    """
    char_classes = character_classes()

    def encode_block(texts: pa.Array):
        ids = encode(texts, vocabulary, char_classes, leaf_bytes)
        return ids, ids.value_lengths()

    schema = "token_ids array<int>, n_tokens long"
    return with_computed_columns(
        docs, sanitize_text(), encode_block, schema, _BLOCK_BYTES
    )


def decode_tokens(encoded_df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode `token_ids` to bytes, adding or overwriting the `decoded` column.

    Null arrays and null ids decode to empty bytes. An out-of-vocabulary id fails the job.
    """

    def decode_block(id_lists: pa.Array):
        return ([_concat_token_bytes(ids.values, vocabulary) for ids in id_lists],)

    token_ids = F.coalesce("token_ids", F.array().cast("array<int>"))
    return with_computed_columns(encoded_df, token_ids, decode_block, "decoded binary")

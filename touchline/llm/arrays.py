"""NumPy helpers for hashing and for ragged arrays, which are stored as flat values plus offsets."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Map integers to 64-bit hashes without collisions, using SplitMix64."""
    mixed = values.astype(np.uint64)
    mixed += GOLDEN_GAMMA
    for shift, multiplier in zip((30, 27), _MULTIPLIERS):
        mixed ^= mixed >> np.uint64(shift)
        mixed *= multiplier
    mixed ^= mixed >> np.uint64(31)
    return mixed


def window_hashes(
    hashes: np.ndarray, group_ids: np.ndarray, offsets: Sequence[int]
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and hash of every sliding window that lies within a single group.

    Only the values at `offsets` from the window start are hashed. `offsets` must be ascending.
    """
    count = max(len(hashes) - offsets[-1], 0)
    combined = np.zeros(count, np.uint64)
    for offset in offsets:
        combined *= GOLDEN_GAMMA
        combined += hashes[offset : offset + count]
    starts = np.flatnonzero(
        group_ids[:count] == group_ids[offsets[-1] : offsets[-1] + count]
    )
    return starts, mix64(combined[starts])


def salt_with_owner(hashes: np.ndarray, group_ids: np.ndarray) -> np.ndarray:
    """Salt each hash with its group id, so that equal hashes only match within the same group."""
    return hashes.view(np.uint64) + group_ids.astype(np.uint64) * _MULTIPLIERS[0]


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert group sizes to start offsets, followed by the end offset of the last group."""
    return np.concatenate(([0], np.cumsum(sizes, dtype=np.int64)))


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and sizes."""
    offsets = sizes_to_offsets(sizes)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], sizes)


def expand_groups(sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Expand group sizes into each element's group id and its index within that group."""
    return np.repeat(np.arange(len(sizes)), sizes), concat_ranges(
        np.zeros_like(sizes), sizes
    )


def is_run_start(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask of the first element in each run of equal values."""
    mask = np.ones(len(values), bool)
    mask[1:] = values[1:] != values[:-1]
    return mask


def find_in_sorted(
    sorted_values: np.ndarray, keys: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return a mask of the `keys` found in `sorted_values`, and the indices of those matches."""
    indices = np.searchsorted(sorted_values, keys)
    found = indices < len(sorted_values)
    found[found] = sorted_values[indices[found]] == keys[found]
    return found, indices[found]


def factorize_hashes(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct values of uint64 `hashes`, and each hash's index into them.

    Most values are resolved through a hash table slot, which is much faster than an argsort.
    Values whose slots collide fall back to a lookup by full value.
    """
    distinct = np.sort(hashes)
    distinct = distinct[is_run_start(distinct)]
    bits = len(distinct).bit_length() + 1
    indices = np.arange(len(distinct), dtype=np.int32)

    def get_slots(values: np.ndarray) -> np.ndarray:
        slots = values * _MULTIPLIERS[0]
        slots >>= 64 - bits
        return slots.view(np.int64)

    slots = get_slots(distinct)
    table = np.empty(1 << bits, np.int32)
    table[slots] = indices
    table[slots[table.take(slots) != indices]] = -1
    codes = table.take(get_slots(hashes))
    collisions = np.flatnonzero(table.take(slots) < 0)
    unresolved = np.flatnonzero(codes < 0)
    codes[unresolved] = collisions[
        pd.Index(distinct[collisions]).get_indexer(hashes[unresolved])
    ]
    return distinct, codes


def split_by_weight(weights: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield slices with a total weight of at most `limit`. A heavier element gets its own slice."""
    offsets, start = sizes_to_offsets(weights), 0
    while start < len(weights):
        stop = max(
            int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1,
            start + 1,
        )
        yield slice(start, stop)
        start = stop


def build_list_array(
    group_ids: np.ndarray, num_groups: int, values: np.ndarray | pa.Array
) -> pa.ListArray:
    """Build a list array with one list per group. `values` must be ordered by group id."""
    offsets = sizes_to_offsets(np.bincount(group_ids, minlength=num_groups))
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values)


def to_binary(matrix: np.ndarray) -> pa.Array:
    """Serialise each row of a matrix as one binary value."""
    arrow_type = pa.binary(matrix.shape[1] * matrix.itemsize)
    buffers = [None, pa.py_buffer(matrix.tobytes())]
    return pa.Array.from_buffers(arrow_type, len(matrix), buffers).cast(pa.binary())


def to_byte_buffer(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of a string or binary array, and the offsets of its values."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def to_matrix(values: pa.Array, dtype: type) -> np.ndarray:
    """Deserialise a non-empty array of equal-length binary values into the rows of a matrix."""
    return to_byte_buffer(values)[0].view(dtype).reshape(len(values), -1)

"""Normalize text obfuscated with leetspeak, inserted separators and repeated letters.

Uses a noisy channel model. Each character has a few weighted candidates: keep it, replace it with
a letter it resembles, or delete it if it is a repeat or a separator within a word. Viterbi decoding
finds the lattice path with the lowest combined edit and character language model cost.

The model has a three-character context, so all paths converge after three unambiguous characters.
The lattice is split at those points into short, independent segments for vectorized decoding.
Segments over about a thousand characters are decoded in overlapping windows, also vectorized.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from touchline.llm.arrays import (
    expand_groups,
    sizes_to_offsets,
    concat_ranges,
    is_run_start,
)
from touchline.llm.counting import count_cells
from touchline.llm.frames import sanitize_text, with_computed_columns
from touchline.llm.texts import byte_lookup_table

# Maps leetspeak digits and punctuation to the letters they can represent.
HOMOGLYPHS = {
    "0": "o",
    "1": "il",
    "2": "z",
    "3": "e",
    "4": "a",
    "5": "s",
    "6": "gb",
    "7": "t",
    "8": "b",
    "9": "g",
    "@": "a",
    "$": "s",
    "!": "il",
    "|": "li",
    "+": "t",
    "(": "c",
}

# Symbol encoding: 0 for word boundaries, 1-26 for a-z, and five buckets for all other letters.
_SYMBOL_BITS, _HISTORY = 5, 3
_SYMBOLS = 1 << _SYMBOL_BITS
_STATES = 1 << _SYMBOL_BITS * _HISTORY

# Costs are in tenths of a nat. Integer costs keep tie-breaking deterministic across tasks.
_UNITS_PER_NAT = 10
_LOOKALIKE_COST = 20
_REPEAT_COST = 70
_SPACING_COST = 5
_SPLITTING_COST = 40
_STRAY_COST, _NO_ARC = 60, -1
_ITSELF, _NOTHING = 0, 3
# Characters decoded per window, and the overlap on each side that lets its paths converge.
_WINDOW, _MARGIN = 1_024, 64

_IS_DIGIT = byte_lookup_table("0123456789")
_IS_SEPARATOR = byte_lookup_table(" .-_*~")
_HOMOGLYPH_CODE_POINTS = np.array(
    [
        [ord(letter) for letter in HOMOGLYPHS.get(chr(point), "").ljust(2, "\0")]
        for point in range(256)
    ]
)


def _build_symbol_table() -> np.ndarray:
    points = np.arange(0x10000)
    is_letter = np.char.isalpha(points.astype("<u4").view("<U1"))
    symbols = np.where(is_letter, 27 + points % 5, 0).astype(np.uint8)
    symbols[ord("a") : ord("z") + 1] = np.arange(1, 27)
    return symbols


_SYMBOL_TABLE = _build_symbol_table()


class _Lattice(NamedTuple):
    """Ambiguous positions and their context, with four arcs each: keep, two homoglyphs, delete."""

    places: np.ndarray
    readings: np.ndarray
    costs: np.ndarray


def _to_code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return lowercased code points and text bounds, with newline padding to isolate each text."""
    padding = "\n" * (_HISTORY + 1)
    lowered = pc.utf8_lower(texts).to_pylist()
    lengths = np.array([len(text) for text in lowered])
    starts = sizes_to_offsets(lengths + len(padding))[:-1] + len(padding)
    joined = padding.join(["", *lowered, ""]).encode("utf-32-le")
    return np.frombuffer(joined, "<i4").astype(np.intp), np.stack(
        (starts, starts + lengths)
    )


def _pack_ngrams(symbols: np.ndarray, length: int) -> np.ndarray:
    """Bit-pack the n-gram ending at each symbol, truncating its context at the word boundary."""
    packed = symbols.astype(np.int32)
    in_word = np.ones(len(symbols), bool)
    for lag in range(1, length):
        previous = np.roll(symbols, lag)
        in_word &= previous > 0
        packed |= (previous * in_word).astype(np.int32) << _SYMBOL_BITS * lag
    return packed


def fit_character_model(docs: DataFrame) -> np.ndarray:
    """Fit a character 4-gram model with Witten-Bell smoothing and return its cost table."""

    def extract_ngrams(texts: pa.Array) -> np.ndarray:
        ngrams = _pack_ngrams(
            _SYMBOL_TABLE.take(_to_code_points(texts)[0], mode="clip"), _HISTORY + 1
        )
        return ngrams[ngrams > 0]

    counts = count_cells(docs, extract_ngrams, _STATES * _SYMBOLS)
    probs = np.full((1, _SYMBOLS), 1 / _SYMBOLS)
    for context_length in range(_HISTORY + 1):
        observed = counts.reshape(-1, _SYMBOLS**context_length, _SYMBOLS).sum(axis=0)
        num_types = np.maximum((observed > 0).sum(axis=1, keepdims=True), 1)
        backoff = np.tile(probs, (len(observed) // len(probs), 1))
        probs = (observed + num_types * backoff) / (
            observed.sum(axis=1, keepdims=True) + num_types
        )
    costs = np.rint(-np.log(probs) * _UNITS_PER_NAT).astype(np.int16).ravel()
    costs[0] = 0
    return costs


def _build_lattice(points: np.ndarray, symbols: np.ndarray) -> _Lattice:
    clipped = np.minimum(points, 0xFF)
    is_letter = symbols > 0
    is_homoglyph = (_HOMOGLYPH_CODE_POINTS[:, 0] > 0).take(clipped)
    in_word = is_letter | is_homoglyph
    is_inner_separator = (
        _IS_SEPARATOR.take(clipped) & np.roll(in_word, 1) & np.roll(in_word, -1)
    )
    is_spacing = is_inner_separator & ~np.roll(is_letter, 2) & ~np.roll(is_letter, -2)
    is_splitting = is_inner_separator & ~is_spacing & (points != ord(" "))

    # Only substitute homoglyphs in words with a letter, to preserve numbers and punctuation runs.
    word_starts = np.flatnonzero(is_run_start(in_word | is_spacing | is_splitting))
    has_letter = np.logical_or.reduceat(is_letter, word_starts)
    is_homoglyph &= np.repeat(has_letter, np.diff(word_starts, append=len(points)))
    is_letter_like = is_letter | is_homoglyph
    is_spacing &= np.roll(is_letter_like, 1)
    is_splitting &= np.roll(is_letter_like, 1)
    is_repeat = is_letter_like & (points == np.roll(points, 1))

    is_ambiguous = is_homoglyph | is_repeat | is_spacing | is_splitting
    in_lattice = np.logical_or.reduce(
        [np.roll(is_ambiguous, n) for n in range(_HISTORY + 1)]
    )
    positions = np.flatnonzero(in_lattice)
    substitutions = (
        _HOMOGLYPH_CODE_POINTS[clipped[positions]] * is_homoglyph[positions, None]
    )
    # Normal spelling has no runs of three identical letters, so shortening one costs nothing.
    is_elongated = is_repeat[positions] & (
        is_repeat[positions - 1] | is_repeat[positions + 1]
    )
    delete_costs = np.select(
        [
            is_elongated,
            is_repeat[positions],
            is_spacing[positions],
            is_splitting[positions],
        ],
        [0, _REPEAT_COST, _SPACING_COST, _SPLITTING_COST],
        _NO_ARC,
    )
    # Plain text rarely has a digit inside a word, or anything but a space between single letters.
    is_leet_digit = is_homoglyph[positions] & _IS_DIGIT[clipped[positions]]
    keep_costs = (
        is_leet_digit | is_spacing[positions] & (points[positions] != ord(" "))
    ) * _STRAY_COST
    return _Lattice(
        positions,
        np.column_stack(
            (points[positions], substitutions, np.full(len(positions), -1))
        ),
        np.column_stack(
            (
                keep_costs,
                np.where(substitutions, _LOOKALIKE_COST, _NO_ARC),
                delete_costs,
            )
        ),
    )


def _split_into_windows(
    positions: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return lattice row indices in window order, with masks for window starts and non-margin rows."""
    segment_starts = np.flatnonzero(is_run_start(positions - np.arange(len(positions))))
    sizes = np.diff(segment_starts, append=len(positions))
    segment_ids, window_indices = expand_groups(-(-sizes // _WINDOW))
    starts = segment_starts[segment_ids] + window_indices * _WINDOW
    padded_starts = np.maximum(starts - _MARGIN, segment_starts[segment_ids])
    lengths = (
        np.minimum(starts + _WINDOW + _MARGIN, (segment_starts + sizes)[segment_ids])
        - padded_starts
    )
    rows = concat_ranges(padded_starts, lengths)
    is_output = (rows - np.repeat(starts, lengths)) // _WINDOW == 0
    return rows, rows == np.repeat(padded_starts, lengths), is_output


def _viterbi(
    lattice: _Lattice, context_states: np.ndarray, model: np.ndarray
) -> np.ndarray:
    """Return the lowest-cost path's arc at each position. Ties favor the more literal path."""
    rows, is_start, is_output = _split_into_windows(lattice.places)
    lattice = _Lattice(*(array.take(rows, axis=0) for array in lattice))
    is_end = np.roll(is_start, -1)
    symbols = _SYMBOL_TABLE.take(lattice.readings, mode="clip")
    cursors = np.flatnonzero(is_start)
    states = context_states[rows[cursors]].astype(np.int64)
    path_costs = np.zeros(len(cursors), np.int64)
    active, backpointers = np.arange(len(cursors)), []
    while len(cursors):
        paths, arcs = np.nonzero(lattice.costs[cursors] != _NO_ARC)
        cursors, states = cursors[paths], states[paths]
        symbol = symbols[cursors, arcs]
        emits = arcs != _NOTHING
        ngrams = states << _SYMBOL_BITS | symbol
        path_costs = (
            path_costs[paths] + lattice.costs[cursors, arcs] + model[ngrams] * emits
        )
        states = (
            np.where(emits, ngrams % _STATES * (symbol > 0), states) * ~is_end[cursors]
        )

        merge_keys = cursors * _STATES + states
        order = np.lexsort((path_costs, merge_keys))
        best = order[is_run_start(merge_keys[order])]
        backpointers.append(
            np.stack((cursors[best], arcs[best], active[paths[best]]), dtype=np.int32)
        )
        active = np.flatnonzero(~is_end[cursors[best]])
        cursors = cursors[best[active]] + 1
        states = states[best[active]]
        path_costs = path_costs[best[active]]

    best_arcs = np.full(len(is_start), _ITSELF)
    paths = np.empty(0, np.int64)
    for cursors, arcs, parents in reversed(backpointers):
        paths = np.concatenate((paths, np.flatnonzero(is_end[cursors])))
        best_arcs[cursors[paths]] = arcs[paths]
        paths = parents[paths]
    return best_arcs[is_output]


def deobfuscate_block(texts: pa.Array, model: np.ndarray) -> pa.Array:
    """Return the most likely deobfuscated form of each text in a block, in lowercase."""
    points, bounds = _to_code_points(texts)
    symbols = _SYMBOL_TABLE.take(points, mode="clip")
    lattice = _build_lattice(points, symbols)
    arcs = _viterbi(
        lattice,
        _pack_ngrams(symbols, _HISTORY + 1)[lattice.places] >> _SYMBOL_BITS,
        model,
    )
    points[lattice.places] = lattice.readings[np.arange(len(arcs)), arcs]
    bounds -= np.searchsorted(lattice.places[arcs == _NOTHING], bounds)
    joined = points[points >= 0].astype("<u4").tobytes().decode("utf-32-le")
    return pa.array(
        [joined[start:end] for start, end in bounds.T.tolist()], pa.string()
    )


def deobfuscate_texts(docs: DataFrame, model: np.ndarray) -> DataFrame:
    """Add or replace `restored` with the full deobfuscated `text`, or an empty string if null."""
    return with_computed_columns(
        docs,
        sanitize_text(),
        lambda t: (deobfuscate_block(t, model),),
        "restored string",
    )

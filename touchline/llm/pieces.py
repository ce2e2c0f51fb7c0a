r"""Pre-tokenize texts into the pieces that byte-level BPE encodes separately.

The pieces are the matches of this regex, computed for a batch of texts with vectorized operations:

    's|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+
"""

from __future__ import annotations

import sys

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from touchline.llm.arrays import is_run_start

OTHER, LETTER, NUMBER, SPACE = range(4)

_CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")
# The code points with the Unicode property White_Space.
_WHITE_SPACE = [*range(0x09, 0x0E), 0x20, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B)]
_WHITE_SPACE += [0x2028, 0x2029, 0x202F, 0x205F, 0x3000]


def character_classes() -> np.ndarray:
    """Build a lookup table from code point to character class."""
    code_points = np.setdiff1d(
        np.arange(sys.maxunicode + 1), np.arange(0xD800, 0xE000), True
    )
    characters = pa.array(list(code_points.astype("<u4").tobytes().decode("utf-32-le")))
    classes = np.full(sys.maxunicode + 1, OTHER, np.uint8)
    classes[code_points[pc.utf8_is_alpha(characters).to_numpy(False)]] = LETTER
    classes[code_points[pc.utf8_is_numeric(characters).to_numpy(False)]] = NUMBER
    classes[_WHITE_SPACE] = SPACE
    return classes


def piece_offsets(
    data: np.ndarray, offsets: np.ndarray, classes: np.ndarray
) -> np.ndarray:
    """Return the byte offsets of all pieces of the UTF-8 texts stored in `data` at `offsets`."""
    code_points = np.frombuffer(data.tobytes().decode().encode("utf-32-le"), "<u4")
    char_offsets = np.append(np.flatnonzero(data & 0xC0 != 0x80), len(data))
    is_text_start = np.zeros(len(char_offsets), bool)
    is_text_start[np.searchsorted(char_offsets, offsets)] = True
    char_classes = classes.take(code_points)
    is_piece_start = np.append(is_run_start(char_classes), True) | is_text_start

    # The last whitespace before a visible character is its own piece, or a prefix if it is a space.
    last_spaces = np.flatnonzero(
        (char_classes == SPACE) & is_piece_start[1:] & ~is_text_start[1:]
    )
    is_piece_start[last_spaces] = True
    is_piece_start[last_spaces + 1] = code_points[last_spaces] != ord(" ")

    apostrophes = np.flatnonzero((code_points == ord("'")) & is_piece_start[:-1])
    for suffix in _CONTRACTIONS:
        matches = apostrophes
        for step, letter in enumerate(suffix, 1):
            matches = matches[~is_text_start[matches + step]]
            matches = matches[code_points[matches + step] == ord(letter)]
        is_piece_start[matches + 1] = False
        is_piece_start[matches + 1 + len(suffix)] = True
    return char_offsets[is_piece_start]

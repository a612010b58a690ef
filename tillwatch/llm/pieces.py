"""Pre-tokenization for byte-level BPE: split texts into the pieces within which merges apply.

The output matches SPLIT_PATTERN. Boundaries are computed from the classes of adjacent characters for a
whole batch at once, which is many times faster than matching the regex piece by piece.
"""

from __future__ import annotations

import sys

import numpy as np
import pyarrow as pa
import regex

from tillwatch.llm.arrays import (
    make_binary_array,
    flag_group_starts,
    uint64_windows,
    flatten_bytes,
)

# Matches contractions; runs of letters, numbers or symbols, each with an optional leading space; and whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
CONTRACTIONS = (b"'s", b"'t", b"'re", b"'ve", b"'m", b"'ll", b"'d")

SIGN, LETTER, NUMBER, WHITE = range(4)


def character_kinds() -> np.ndarray:
    """Build a lookup table from Unicode code point to character class."""
    all_chars = "".join(map(chr, range(sys.maxunicode + 1)))
    class_table = np.full(len(all_chars), SIGN, np.uint8)
    for char_class, pattern in (
        (LETTER, r"\p{L}+"),
        (NUMBER, r"\p{N}+"),
        (WHITE, r"\s+"),
    ):
        for match in regex.finditer(pattern, all_chars):
            class_table[match.start() : match.end()] = char_class
    return class_table


def pretokenize(
    texts: pa.Array, class_table: np.ndarray
) -> tuple[pa.Array, np.ndarray]:
    """Return a flat array of pieces and each text's offsets into it. The texts must be valid UTF-8."""
    data, byte_bounds = flatten_bytes(texts)
    code_points = np.frombuffer(str(data, "utf-8").encode("utf-32-le"), "<u4")
    offsets = np.flatnonzero(np.append(data & 0xC0 != 0x80, True))
    classes = class_table.take(code_points)
    is_text_boundary = np.zeros(len(offsets), bool)
    is_text_boundary[np.searchsorted(offsets, byte_bounds)] = True
    is_piece_start = np.append(flag_group_starts(classes), True) | is_text_boundary

    # Split the last character off a whitespace run if more text follows. A plain space prefixes the next piece.
    last_whitespace = np.flatnonzero(
        (classes[:-1] == WHITE) & (classes[1:] != WHITE) & ~is_text_boundary[1:-1]
    )
    is_piece_start[last_whitespace] = True
    is_piece_start[last_whitespace + 1] = code_points[last_whitespace] != ord(" ")

    apostrophes = np.flatnonzero((code_points == ord("'")) & is_piece_start[:-1])
    lookahead = uint64_windows(data)[offsets[apostrophes]]
    remaining_bytes = (
        byte_bounds[np.searchsorted(byte_bounds, offsets[apostrophes], "right")]
        - offsets[apostrophes]
    )
    for contraction in CONTRACTIONS:
        is_match = lookahead % 256 ** len(contraction) == int.from_bytes(
            contraction, "little"
        )
        match_starts = apostrophes[is_match & (remaining_bytes >= len(contraction))]
        (
            is_piece_start[match_starts + 1],
            is_piece_start[match_starts + len(contraction)],
        ) = (False, True)

    starts = offsets[is_piece_start]
    return make_binary_array(data, starts), np.searchsorted(starts, byte_bounds)

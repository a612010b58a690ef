"""Vectorised NumPy and Arrow helpers for processing batches of texts inside a task.

Variable-length rows are stored as one flat array plus ``offsets``: row ``i`` is
``flat[offsets[i]:offsets[i + 1]]``.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa

# 2**64 divided by the golden ratio: the standard odd multiplier for Fibonacci hashing.
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the offsets of consecutive rows with the given lengths."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def offsets_to_row_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the row index of each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def row_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the sum of each row, or 0 for an empty row."""
    sums = np.zeros(len(offsets) - 1, values.dtype)
    non_empty = offsets[1:] > offsets[:-1]
    sums[non_empty] = np.add.reduceat(values, offsets[:-1][non_empty])
    return sums


def find_true_runs(
    mask: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the starts and stops of the maximal runs of true values, split at row boundaries."""
    continues_run = np.zeros(len(mask) + 1, bool)
    continues_run[1:-1] = mask[1:] & mask[:-1]
    continues_run[offsets] = False
    return (
        np.flatnonzero(mask & ~continues_run[:-1]),
        np.flatnonzero(mask & ~continues_run[1:]) + 1,
    )


def flag_group_starts(*columns: np.ndarray) -> np.ndarray:
    """Return a mask of the first element and every element that differs from its predecessor in any column."""
    changed = np.zeros(len(columns[0]), bool)
    changed[:1] = True
    for column in columns:
        changed[1:] |= column[1:] != column[:-1]
    return changed


def factorise(values: np.ndarray | pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Encode values as integer codes in order of appearance. Return the codes and each code's first index."""
    codes = pa.array(values).dictionary_encode().indices.to_numpy()
    return codes, np.flatnonzero(flag_group_starts(np.maximum.accumulate(codes)))


def lookup_sorted(
    keys: np.ndarray, queries: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return a mask of the queries found in the sorted keys, and the key index of each match."""
    indices = np.searchsorted(keys, queries)
    found = indices < len(keys)
    found[found] = keys[indices[found]] == queries[found]
    return found, indices[found]


def iter_row_chunks(offsets: np.ndarray, chunk_size: int) -> Iterator[tuple[int, int]]:
    """Iterate over non-empty row ranges of about ``chunk_size`` elements, without splitting any row."""
    return pairwise(
        [
            *np.flatnonzero(flag_group_starts(offsets[:-1] // chunk_size)).tolist(),
            len(offsets) - 1,
        ]
    )


def to_contiguous(values: pa.Array | pa.ChunkedArray) -> pa.Array:
    return values.combine_chunks() if isinstance(values, pa.ChunkedArray) else values


def flatten_bytes(texts: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the bytes and offsets of a string or binary column. Nulls are treated as empty."""
    texts = to_contiguous(texts.cast(pa.large_binary()).fill_null(b""))
    _, offsets_buffer, data = texts.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def flatten_lists(lists: pa.Array | pa.ChunkedArray) -> tuple[pa.Array, np.ndarray]:
    """Return the elements and offsets of a list column. Nulls are treated as empty."""
    lists = to_contiguous(lists)
    return lists.flatten(), lengths_to_offsets(
        lists.value_lengths().fill_null(0).to_numpy()
    )


def make_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64)),
        pa.py_buffer(np.ascontiguousarray(data)),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def make_list_array(elements: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), elements)


def make_struct_array(**fields: np.ndarray | pa.Array) -> pa.Array:
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def reuse_freed_memory() -> None:
    """Make this process retain about 60 MB of freed memory, so that temporary arrays cause fewer page faults.

    glibc malloc retains twice the largest block freed so far, for blocks up to 32 MB. Other allocators are unaffected.
    """
    np.empty(31 << 20, np.uint8)


def collect_lists_by_key(
    key_name: str, keys: np.ndarray, **columns: np.ndarray
) -> pa.Table:
    """Collect each column into one list per key, which shuffles much faster than one row per element."""
    order = np.argsort(keys, kind="stable")
    group_starts = np.flatnonzero(flag_group_starts(keys[order]))
    offsets = np.append(group_starts, len(keys))
    lists = {
        column: make_list_array(values[order], offsets)
        for column, values in columns.items()
    }
    return pa.table({key_name: keys[order][group_starts], **lists})


def fields(
    source: pa.StructArray | pa.Table | pa.RecordBatch, *names: str
) -> list[np.ndarray]:
    """Return the named struct fields or table columns as NumPy arrays."""
    get_field = source.field if isinstance(source, pa.StructArray) else source.column
    return [get_field(name).to_numpy(zero_copy_only=False) for name in names]


def excerpts(data: np.ndarray, starts: np.ndarray, stops: np.ndarray) -> pa.Array:
    """Extract byte ranges, which may overlap, into a binary column."""
    return make_binary_array(
        data[ranges(starts, stops - starts)], lengths_to_offsets(stops - starts)
    )


def uint64_windows(data: np.ndarray) -> np.ndarray:
    """Read the eight bytes starting at each position as a little-endian uint64, zero-padded at the end."""
    return np.ndarray(
        len(data), "<u8", np.concatenate([data, np.zeros(8, np.uint8)]), strides=(1,)
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective bit mixer to 64-bit values."""
    mixed = values * HASH_MULTIPLIER
    mixed ^= mixed >> np.uint64(32)
    mixed *= HASH_MULTIPLIER
    return mixed


def hash_byte_ranges(
    data: np.ndarray, starts: np.ndarray, stops: np.ndarray
) -> np.ndarray:
    """Return a 64-bit hash of each non-empty byte range."""
    lengths = stops - starts
    block_counts = (lengths + 7) // 8
    block_offsets = 8 * ranges(0, block_counts)
    excess_bits = 8 * np.maximum(
        block_offsets + 8 - np.repeat(lengths, block_counts), 0
    )
    blocks = uint64_windows(data)[np.repeat(starts, block_counts) + block_offsets] & (
        ~np.uint64(0) >> excess_bits.view(np.uint64)
    )
    hash_sums = row_sums(
        mix64(mix64(blocks) + block_offsets.view(np.uint64)),
        lengths_to_offsets(block_counts),
    )
    return mix64(hash_sums + lengths.astype(np.uint64))


def sliding_reduce(
    values: np.ndarray, window_size: int, combine: Callable, span: int = 1
) -> np.ndarray:
    """Reduce every full sliding window of ``window_size`` elements, in a logarithmic number of passes.

    Each input value already aggregates ``span`` elements. The two windows passed to ``combine`` may overlap.
    """
    while span < window_size:
        step = min(span, window_size - span)
        values = combine(values[:-step], values[step:])
        span += step
    return values


def hash_ngrams(values: np.ndarray, ngram_size: int, span: int = 1) -> np.ndarray:
    """Return a 64-bit hash of every window of ``ngram_size`` consecutive elements."""
    return mix64(
        sliding_reduce(
            values, ngram_size, lambda left, right: mix64(mix64(left) + right), span
        )
    )


class WordSpans(NamedTuple):
    """Byte spans of the words in a batch of texts, split on ASCII whitespace (space and 0x09 to 0x0D)."""

    data: np.ndarray
    starts: np.ndarray
    stops: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array | pa.ChunkedArray) -> WordSpans:
        data, offsets = flatten_bytes(texts)
        starts, stops = find_true_runs(
            (data != 0x20) & ((data < 0x09) | (data > 0x0D)), offsets
        )
        return cls(data, starts, stops, np.searchsorted(starts, offsets))

    def hashes(self) -> np.ndarray:
        return hash_byte_ranges(self.data, self.starts, self.stops)

    def excerpts(
        self, start_indices: np.ndarray, word_counts: np.ndarray | int
    ) -> pa.Array:
        """Extract the text of each run of words, preserving the whitespace between them."""
        return excerpts(
            self.data,
            self.starts[start_indices],
            self.stops[start_indices + word_counts - 1],
        )

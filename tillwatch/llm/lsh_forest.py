"""Word shingling, MinHash signatures, and the sorted prefix tries of an LSH forest (Bawa et al., 2005)."""

from __future__ import annotations

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa

from tillwatch.llm.arrays import (
    WordSpans,
    lengths_to_offsets,
    flag_group_starts,
    hash_ngrams,
    iter_row_chunks,
    ranges,
    offsets_to_row_indices,
    mix64,
)

# Number of shingles hashed per chunk, so that repeated passes over them stay in the CPU cache.
SHINGLE_CHUNK_SIZE = 1 << 16

# Number of shared shingles counted per batch, which bounds the size of the incidence matrix.
INTERSECTION_BATCH_SIZE = 1024


def shingle_sets(texts: pa.Array, shingle_size: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted, distinct 64-bit hashes of each text's ``shingle_size``-word shingles, and their offsets.

    A shorter text produces a single shingle, and a text with no words produces none.
    """
    words = WordSpans.of(texts)
    lengths = np.diff(words.bounds)
    padded_offsets = lengths_to_offsets(np.maximum(lengths, shingle_size))
    padded = np.zeros(padded_offsets[-1], np.uint64)
    padded[ranges(padded_offsets[:-1], lengths)] = words.hashes()
    counts = np.maximum(lengths - shingle_size + 1, lengths > 0)
    shingles = hash_ngrams(padded, shingle_size)[
        ranges(padded_offsets[:-1], counts)
    ].view(np.int64)
    offsets = lengths_to_offsets(counts)
    for start, stop in pairwise(offsets):
        shingles[start:stop].sort()
    is_first = flag_group_starts(shingles, offsets_to_row_indices(offsets))
    return shingles[is_first], lengths_to_offsets(is_first)[offsets]


def intersection_sizes(shingles: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return a matrix with the intersection size of each pair of shingle sets. Only off-diagonal entries are valid."""
    _, first_idx, inverse, doc_freqs = np.unique(
        shingles, return_index=True, return_inverse=True, return_counts=True
    )
    # Order shingles by first occurrence, so that adjacent columns belong to mostly the same sets.
    shared = np.flatnonzero(doc_freqs > 1)
    shingle_to_column = np.full(len(doc_freqs), -1)
    shingle_to_column[shared[np.argsort(first_idx[shared])]] = np.arange(len(shared))
    columns = shingle_to_column[inverse]
    order = np.argsort(columns // INTERSECTION_BATCH_SIZE, kind="stable")
    rows = offsets_to_row_indices(offsets)[order]
    columns = columns[order]

    counts = np.zeros((len(offsets) - 1,) * 2, np.int32)
    batch_offsets = np.searchsorted(
        columns // INTERSECTION_BATCH_SIZE,
        np.arange(-(-len(shared) // INTERSECTION_BATCH_SIZE) + 1),
    )
    for start, stop in pairwise(batch_offsets):
        set_ids, local_rows = np.unique(rows[start:stop], return_inverse=True)
        incidence = np.zeros((len(set_ids), INTERSECTION_BATCH_SIZE), np.float32)
        incidence[local_rows, columns[start:stop] % INTERSECTION_BATCH_SIZE] = 1
        counts[np.ix_(set_ids, set_ids)] += (incidence @ incidence.T).astype(np.int32)
    return counts


@dataclass(frozen=True)
class LSHForest:
    """LSH forest of ``trees`` prefix tries, each over labels of ``depth`` one-byte MinHash digits."""

    trees: int = 32
    depth: int = 10
    seed: int = 0

    def recall(self, similarity: float, prefix_length: int) -> float:
        """Return the probability that two sets with this similarity share a prefix of this length in at least one tree."""
        return 1 - (1 - similarity**prefix_length) ** self.trees

    def shortest_prefix(self, similarity: float, recall: float) -> int:
        """Return the length that prefixes must be shortened to in order to reach the target recall."""
        for prefix_length in range(self.depth, 0, -1):
            if self.recall(similarity, prefix_length) >= recall:
                return prefix_length
        raise ValueError(
            f"{self.trees} trees cannot reach a recall of {recall} at similarity {similarity}."
        )

    def signatures(self, shingles: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return one MinHash signature row per set, concatenating the labels of all trees. Sets must be non-empty."""
        multipliers = (
            np.random.default_rng(self.seed).integers(
                0, 1 << 32, self.trees * self.depth, np.uint32
            )
            | 1
        )
        values = (shingles >> 32).astype(np.uint32) | 1
        min_hashes = np.empty((len(multipliers), len(offsets) - 1), np.uint32)
        for start_row, stop_row in iter_row_chunks(offsets, SHINGLE_CHUNK_SIZE):
            chunk = values[offsets[start_row] : offsets[stop_row]]
            starts = offsets[start_row:stop_row] - offsets[start_row]
            for digit, multiplier in enumerate(multipliers):
                min_hashes[digit, start_row:stop_row] = np.minimum.reduceat(
                    chunk * multiplier, starts
                )
        return (mix64(min_hashes.T.astype(np.uint64)) >> np.uint64(56)).astype(
            np.uint8, order="C"
        )

    def candidates(
        self,
        signatures: np.ndarray,
        pair_mask: np.ndarray,
        similarity: float,
        recall: float,
    ) -> np.ndarray:
        """Return a mask of the pairs in ``pair_mask`` that share a bucket in at least one trie.

        Searches all trees bottom-up in lockstep, shortening the prefix one digit at a time. A set stops
        early once all of its requested pairs are found; the rest continue until the target recall is reached.
        """
        num_sets = len(signatures)
        labels = np.ascontiguousarray(
            signatures.reshape(num_sets, self.trees, self.depth).transpose(1, 0, 2)
        )
        order = np.argsort(labels.view(f"S{self.depth}")[..., 0], axis=1)
        sorted_labels = np.take_along_axis(labels, order[..., None], axis=1)
        lcp = np.cumprod(
            sorted_labels == np.roll(sorted_labels, 1, axis=1), axis=2
        ).sum(axis=2)
        ranks = np.argsort(order, axis=1)

        unmatched = pair_mask.copy()
        for prefix_length in range(
            self.depth, self.shortest_prefix(similarity, recall) - 1, -1
        ):
            active = np.flatnonzero(unmatched.any(axis=1))
            if not len(active):
                break
            still_unmatched = unmatched[active]
            bucket_ids = np.cumsum(
                lcp < prefix_length, axis=1, dtype=np.min_scalar_type(num_sets)
            )
            for tree_buckets in np.take_along_axis(bucket_ids, ranks, axis=1):
                still_unmatched &= tree_buckets[active, None] != tree_buckets
            unmatched[active] = still_unmatched
        return pair_mask & ~unmatched

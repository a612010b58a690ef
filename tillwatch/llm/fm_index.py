"""Compressed FM-index for a single shard, with search vectorized across many passages.

The Burrows-Wheeler transform (BWT) is stored only as a frequency-balanced wavelet tree, so it
takes at most two bits per symbol more than the entropy of the symbols.
"""

from __future__ import annotations

import numpy as np

from tillwatch.llm.arrays import lengths_to_offsets, flag_group_starts


class WaveletTree:
    """Wavelet tree for rank queries. ``cumulative_counts[c]`` is the number of symbols smaller than c.

    Each node splits a symbol range in half by frequency. All nodes share one bit vector, in level order.
    """

    def __init__(self, symbols: np.ndarray, cumulative_counts: np.ndarray):
        lows = np.array([0])
        highs = np.array([len(cumulative_counts) - 1])
        bits, splits, sizes, children = [], [], [], []
        node_count = 0
        while len(lows):
            split = np.clip(
                np.searchsorted(
                    cumulative_counts,
                    (cumulative_counts[lows] + cumulative_counts[highs]) // 2,
                ),
                lows + 1,
                highs - 1,
            )
            size = cumulative_counts[highs] - cumulative_counts[lows]
            is_right = symbols >= np.repeat(split, size)
            node_count += len(lows)
            lows = np.concatenate([lows, split])
            highs = np.concatenate([split, highs])
            is_internal = highs - lows > 1
            symbols = np.concatenate([symbols[~is_right], symbols[is_right]])[
                np.repeat(
                    is_internal, cumulative_counts[highs] - cumulative_counts[lows]
                )
            ]
            lows = lows[is_internal]
            highs = highs[is_internal]
            bits.append(is_right)
            splits.append(split)
            sizes.append(size)
            children.append(
                np.where(is_internal, node_count + np.cumsum(is_internal) - 1, -1)
                .reshape(2, -1)
                .T
            )

        packed = np.packbits(np.concatenate(bits), bitorder="little")
        self.words = np.pad(packed, (0, 8 - len(packed) % 8)).view("<u8")
        self.ones_before_word = lengths_to_offsets(np.bitwise_count(self.words))
        self.splits = np.concatenate(splits)
        self.children = np.concatenate(children).ravel()
        self.starts = lengths_to_offsets(np.concatenate(sizes))[:-1]
        self.ones_before_node = self._ones_before(self.starts)

    def _ones_before(self, positions: np.ndarray) -> np.ndarray:
        word_idx = positions >> 6
        low_mask = ~(~np.uint64(0) << (positions & 63).view(np.uint64))
        return self.ones_before_word[word_idx] + np.bitwise_count(
            self.words[word_idx] & low_mask
        )

    def rank(self, symbols: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Count the occurrences of each symbol before each position in its column of ``positions``."""
        ranks = np.empty_like(positions)
        query_idx = np.arange(len(symbols))
        nodes = np.zeros(len(symbols), np.int64)
        while len(query_idx):
            is_right = symbols >= self.splits[nodes]
            ones = (
                self._ones_before(self.starts[nodes] + positions)
                - self.ones_before_node[nodes]
            )
            positions = np.where(is_right, ones, positions - ones)
            nodes = self.children[2 * nodes + is_right]
            if (at_leaf := nodes < 0).any():
                ranks[:, query_idx[at_leaf]] = positions[:, at_leaf]
                active = np.flatnonzero(~at_leaf)
                query_idx = query_idx[active]
                nodes = nodes[active]
                symbols = symbols[active]
                positions = positions.take(active, 1)
        return ranks


class RangeMinimumTable:
    """Sparse table for range minimum queries. Stores the minimum of every range of power-of-two length."""

    def __init__(self, values: np.ndarray):
        self.table = np.zeros(
            (len(values).bit_length(), len(values)), np.min_scalar_type(values.max())
        )
        self.table[0] = values
        for level in range(1, len(self.table)):
            half = 1 << level - 1
            np.minimum(
                self.table[level - 1, :-half],
                self.table[level - 1, half:],
                out=self.table[level, :-half],
            )

    def over(self, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
        """Return the minimum of each range. Ranges must be non-empty."""
        levels = np.frexp(stops - starts)[1] - 1
        return np.minimum(
            self.table[levels, starts], self.table[levels, stops - (1 << levels)]
        )

    def nearest_below(self, positions: np.ndarray, limits: np.ndarray) -> np.ndarray:
        """Locate the nearest values below ``limits``, searching left from row 0 of ``positions`` and right from row 1.

        The first and last values in the table act as sentinels and must be below every limit.
        """
        left, right = positions
        for level in reversed(range(len(self.table))):
            minima, step = self.table[level], 1 << level
            left = left - step * (minima[np.maximum(left - step + 1, 0)] >= limits)
            right = right + step * (minima[right] >= limits)
        return np.stack([left, right])


def _build_suffix_array(
    symbols: np.ndarray, depth: int
) -> tuple[np.ndarray, np.ndarray]:
    """Sort rotations by at least their first ``depth`` symbols and return the suffix array and LCP array."""
    levels = [symbols.astype(np.int32)]
    while 1 << len(levels) - 1 < depth:
        rank_pairs = levels[-1].astype(np.int64) << 32 | np.roll(
            levels[-1], -(1 << len(levels) - 1)
        )
        order = np.argsort(rank_pairs)
        levels.append(np.empty(len(symbols), np.int32))
        levels[-1][order] = np.cumsum(flag_group_starts(rank_pairs[order]))
    lcp = np.zeros(len(symbols) - 1, np.int64)
    for level, ranks in reversed(list(enumerate(levels[:-1]))):
        is_equal = ranks.take(order[:-1] + lcp, mode="wrap") == ranks.take(
            order[1:] + lcp, mode="wrap"
        )
        lcp += is_equal << level
    return order, np.pad(lcp, 1)


class FMIndex:
    """FM-index over ``symbols`` that finds matches of up to ``max_match_length`` symbols.

    Symbol 0 terminates each passage, and all other symbols are dense ids from 1. ``doc_ranks`` holds
    the rank of the document at each position, with 0 for the earliest.
    """

    def __init__(
        self, symbols: np.ndarray, doc_ranks: np.ndarray, max_match_length: int
    ):
        suffix_array, lcp = _build_suffix_array(symbols, max_match_length + 1)
        self.reach = max_match_length
        self.below = lengths_to_offsets(np.bincount(symbols))
        self.transform = WaveletTree(symbols[suffix_array - 1], self.below)
        self.ages = RangeMinimumTable(doc_ranks[suffix_array])
        self.common = RangeMinimumTable(lcp)
        self.group_bounds = np.flatnonzero(lcp < max_match_length)

    def matching_statistics(
        self,
        symbols: np.ndarray,
        starts: np.ndarray,
        stops: np.ndarray,
        doc_ranks: np.ndarray,
    ) -> np.ndarray:
        """Return the length of the longest match in an earlier document from each position, capped at ``self.reach``.

        Runs a backward search over each range of ``symbols``, against documents with a lower rank than
        its own. A match that cannot be extended is shortened to the enclosing suffix interval
        (Ohlebusch et al., 2010), so a range takes at most two steps per symbol. Ranges may overlap.
        """
        statistics = np.zeros(len(symbols), np.int64)
        root_interval = np.array([[0], [self.below[-1]]])
        positions, lengths = stops - 1, np.zeros(len(stops), np.int64)
        intervals = root_interval.repeat(len(stops), axis=1)
        while len(positions):
            query_symbols = symbols[positions]
            extended = self.below[query_symbols] + self.transform.rank(
                query_symbols, intervals
            )
            found = extended[0] < extended[1]
            at_max_length = np.flatnonzero(found & (lengths == self.reach))
            group = np.searchsorted(
                self.group_bounds, extended[0, at_max_length], "right"
            )
            extended[:, at_max_length] = (
                self.group_bounds[group - 1],
                self.group_bounds[group],
            )
            found[found] = self.ages.over(*extended[:, found]) < doc_ranks[found]

            mismatched = np.flatnonzero(~found & (lengths > 0))
            should_advance = found | (lengths == 0)
            intervals = np.where(found, extended, intervals)
            lengths = np.minimum(lengths + found, self.reach)
            np.maximum.at(statistics, positions[found], lengths[found])
            if len(mismatched):
                parent_lcp = self.common.table[0, intervals[:, mismatched]].max(axis=0)
                parent_intervals = self.common.nearest_below(
                    intervals[:, mismatched], np.maximum(parent_lcp, 1)
                )
                intervals[:, mismatched], lengths[mismatched] = (
                    np.where(parent_lcp > 0, parent_intervals, root_interval),
                    parent_lcp,
                )

            positions = positions - should_advance
            if not (active := positions >= starts).all():
                positions, starts, doc_ranks, lengths = (
                    column[active] for column in (positions, starts, doc_ranks, lengths)
                )
                intervals = intervals[:, active]
        return statistics

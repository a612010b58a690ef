"""Exact substring deduplication across documents, using distributed prefix doubling.

Every byte in the corpus gets a global position, in document order. For a given length, the *rank* of a
position is the first position where the same substring starts. The initial rank is the 8-byte prefix
itself. Each round pairs a position's rank with the rank at an offset, Spark sorts these pairs with
their positions, and each pair's minimum position becomes the rank of the longer substring. The offset
doubles until the length threshold is reached or every rank is unique.

Three optimizations keep the sorts small. Suffixes with no shared anchor are known to be unique and are
filtered out up front. Each block of passages deduplicates its pairs before the shuffle, so a substring
that fills a third of the corpus still yields one row per block. Finally, two ranks that differ by exactly
the offset identify a contiguous first occurrence, so the new rank is known without sorting.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_max,
    bool_or,
    col,
    collect_list,
    lit,
    octet_length,
    pmod,
    sort_array,
    struct,
    xxhash64,
)

from tillwatch.llm.arrays import (
    make_binary_array,
    lengths_to_offsets,
    flag_group_starts,
    uint64_windows,
    fields,
    flatten_bytes,
    flatten_lists,
    make_list_array,
    ranges,
    reuse_freed_memory,
    find_true_runs,
    mix64,
    make_struct_array,
)
from tillwatch.llm.frames import (
    prepare,
    materialize_with_cleanup,
    materialize_with_metric,
    chunked_text_udf,
    expand_struct,
    with_prefix_sum,
)
from tillwatch.llm.passages import (
    ELEMENT_CHUNK_SIZE,
    SPANS_TYPE,
    WindowConfig,
    spans_to_mask,
    find_shared_passages,
    mask_to_spans,
    prepare_texts,
    with_subpartitions,
    join_removed_spans,
)
from tillwatch.operators.frames import union_by_name
from tillwatch.operators.joins import skew_safe_join

INITIAL_PREFIX_LENGTH = 8

# Ranks are stored as run-length encoded ``distances`` (position minus rank).
BLOCKS_SCHEMA = """block long, passages array<struct<doc: long, text_key: long, offset: long, position: long,
    doc_start: long, length: int>>, run_lengths array<int>, distances array<long>"""
REPEATS_SCHEMA = "doc long, text_key long, start long, end long"


@dataclass(frozen=True)
class _DoublingRound:
    """A round that extends ranked substrings from ``length`` to ``length + offset`` bytes."""

    length: int
    offset: int
    is_last: bool

    @property
    def waves(self) -> int:
        """Number of sort passes. The first sort is by far the largest, so it is split to save scratch space."""
        return 2 if self.length == INITIAL_PREFIX_LENGTH else 1

    @property
    def sort_keys(self) -> tuple[str, ...]:
        """Sort columns: the pair's hash (``mixed``) and its ``right`` rank, which together identify it uniquely.

        The first sort uses only the hash so that Spark can use radix sort. A collision there
        could only matter for two substrings whose remaining bytes are all equal.
        """
        return (
            ("mixed",)
            if self.length == INITIAL_PREFIX_LENGTH and not self.is_last
            else ("mixed", "right")
        )


class _Block:
    """One row of the blocks table. Before the first round it holds ``text`` instead of ranks."""

    def __init__(self, row: pa.RecordBatch):
        self.row = row
        self.passages = flatten_lists(row["passages"])[0]
        starts, self.lengths = fields(self.passages, "position", "length")
        self.bounds = lengths_to_offsets(self.lengths)
        self.positions = ranges(starts, self.lengths)

    def ranks(self) -> np.ndarray:
        if "text" in self.row.schema.names:
            return uint64_windows(flatten_bytes(self.row["text"])[0]).astype(np.int64)
        run_lengths, distances = (
            flatten_lists(self.row[name])[0].to_numpy()
            for name in ("run_lengths", "distances")
        )
        return self.positions - np.repeat(distances, run_lengths)

    def pairs(
        self, doubling_round: _DoublingRound
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the extended substrings' start indices, their rank pairs, and a mask of the pairs to sort."""
        ranks = self.ranks()
        indices = ranges(
            self.bounds[:-1],
            self.lengths - (doubling_round.length + doubling_round.offset) + 1,
        )
        pairs = np.stack(
            [ranks.take(indices), ranks[doubling_round.offset :].take(indices)]
        )
        return (
            indices,
            pairs,
            (pairs[1] - pairs[0] != doubling_round.offset)
            | (doubling_round.length == INITIAL_PREFIX_LENGTH),
        )


def _map_blocks(
    blocks: DataFrame, func: Callable[[_Block], pa.RecordBatch], schema: str
) -> DataFrame:
    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        reuse_freed_memory()
        return (
            func(_Block(batch.slice(row, 1)))
            for batch in batches
            for row in range(len(batch))
        )

    return blocks.mapInArrow(process_partition, schema)


def _hash_pairs(pairs: np.ndarray) -> np.ndarray:
    left, right = pairs.view(np.uint64)
    hashes = np.empty_like(left)
    for start in range(0, len(left), ELEMENT_CHUNK_SIZE):
        chunk = slice(start, start + ELEMENT_CHUNK_SIZE)
        hashes[chunk] = mix64(mix64(left[chunk]) + right[chunk])
    return hashes


def _first_equal_indices(pairs: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Map each pair to the index of its first occurrence in the block, which represents it in the sort.

    Pairs are grouped by hash. On a collision a pair maps to itself, and the global sort finds its
    duplicates. Passages are ordered by position, so a representative never comes after its duplicates.
    """
    index_bits = np.uint64(len(hashes).bit_length())
    keys = np.sort(
        hashes >> index_bits << index_bits | np.arange(len(hashes), dtype=np.uint64)
    )
    order = (keys & ~(~np.uint64(0) << index_bits)).view(np.int64)
    group_starts = np.flatnonzero(flag_group_starts(keys >> index_bits))
    first_indices = np.empty_like(order)
    first_indices[order] = np.repeat(
        order[group_starts], np.diff(group_starts, append=len(order))
    )
    collisions = np.flatnonzero(
        (pairs[0][first_indices] != pairs[0]) | (pairs[1][first_indices] != pairs[1])
    )
    first_indices[collisions] = collisions
    return first_indices


def _distinct_pairs(
    block: _Block, doubling_round: _DoublingRound, wave: int
) -> pa.RecordBatch:
    indices, pairs, needs_sort = block.pairs(doubling_round)
    hashes = _hash_pairs(pairs)
    selected = np.flatnonzero(
        needs_sort
        & ((hashes >> np.uint64(56)).astype(np.uint8) % doubling_round.waves == wave)
    )
    indices, pairs, hashes = (
        indices[selected],
        pairs.take(selected, axis=1),
        hashes[selected],
    )
    distinct_indices = np.flatnonzero(
        _first_equal_indices(pairs, hashes) == np.arange(len(indices))
    )
    return pa.record_batch(
        {
            **{
                name: values[distinct_indices]
                for name, values in zip(
                    doubling_round.sort_keys, (hashes.view(np.int64), pairs[1])
                )
            },
            "position": block.positions[indices[distinct_indices]],
            "block": pa.repeat(block.row["block"][0], len(distinct_indices)),
        }
    )


def _rerank(block: _Block, doubling_round: _DoublingRound) -> pa.RecordBatch:
    indices, pairs, needs_sort = block.pairs(doubling_round)
    selected_pairs = pairs.compress(needs_sort, axis=1)
    first_indices = _first_equal_indices(selected_pairs, _hash_pairs(selected_pairs))
    new_ranks = block.positions[indices[needs_sort]]
    distinct_indices = np.flatnonzero(first_indices == np.arange(len(first_indices)))
    rank_updates = flatten_lists(block.row["outranked"])[0]
    earlier_ranks = rank_updates.field("rank").take(
        pc.index_in(new_ranks[distinct_indices], rank_updates.field("position"))
    )
    new_ranks[distinct_indices] = pc.coalesce(
        earlier_ranks, new_ranks[distinct_indices]
    ).to_numpy()

    ranks = pairs[0]
    ranks[needs_sort] = new_ranks[first_indices]
    distances = np.zeros(len(block.positions), np.int64)
    distances[indices] = block.positions[indices] - ranks
    run_starts = np.flatnonzero(flag_group_starts(distances))
    list_offsets = np.array([0, len(run_starts)])
    return pa.record_batch(
        {
            "block": block.row["block"],
            "passages": block.row["passages"],
            "run_lengths": make_list_array(
                np.diff(run_starts, append=len(distances)).astype(np.int32),
                list_offsets,
            ),
            "distances": make_list_array(distances[run_starts], list_offsets),
        }
    )


def _run_doubling_round(
    blocks: DataFrame, doubling_round: _DoublingRound
) -> tuple[DataFrame, bool]:
    """Run one round and return the reranked blocks and whether any duplicate ranks remain."""
    pairs_schema = ", ".join(
        f"{name} long" for name in (*doubling_round.sort_keys, "position", "block")
    )
    rank = (
        F.min("position")
        .over(Window.partitionBy(*doubling_round.sort_keys))
        .alias("rank")
    )

    def compute_rank_updates(wave: int) -> DataFrame:
        pairs = _map_blocks(
            blocks,
            lambda block: _distinct_pairs(block, doubling_round, wave),
            pairs_schema,
        )
        return materialize_with_cleanup(
            pairs.select("block", "position", rank).filter(
                col("rank") < col("position")
            ),
            "ranks",
        )

    rank_updates = union_by_name(
        [compute_rank_updates(wave) for wave in range(doubling_round.waves)]
    )
    updates_by_block = rank_updates.groupBy("block").agg(
        collect_list(struct("position", "rank")).alias("outranked")
    )
    blocks_with_updates = blocks.join(updates_by_block, "block", "left")
    reranked = _map_blocks(
        blocks_with_updates, lambda block: _rerank(block, doubling_round), BLOCKS_SCHEMA
    )
    return materialize_with_metric(
        reranked, bool_or(array_max("distances") > 0), "blocks"
    )


def _repeated_spans(block: _Block, width: int) -> pa.RecordBatch:
    """Return the byte spans of substrings that first occur in an earlier document."""
    docs, text_keys, offsets, doc_starts = fields(
        block.passages, "doc", "text_key", "offset", "doc_start"
    )
    starts, stops = find_true_runs(
        block.ranks() < np.repeat(doc_starts, block.lengths), block.bounds
    )
    rows = np.searchsorted(block.bounds, starts, "right") - 1
    shift = offsets[rows] - block.bounds[rows]
    return pa.record_batch(
        {
            "doc": docs[rows],
            "text_key": text_keys[rows],
            "start": starts + shift,
            "end": stops + shift + width - 1,
        }
    )


def _build_initial_blocks(texts: DataFrame, width: int, block_bytes: int) -> DataFrame:
    """Assign global positions to candidate passages and pack them into blocks, co-located by ``home``."""
    passages, total_size = find_shared_passages(
        texts, WindowConfig(width, max(width * 5 // 8, INITIAL_PREFIX_LENGTH), False)
    )
    # Pad each text so that a rank pair cannot extend into the next one.
    key_cols = ["doc", "text_key"]
    extent = F.max(col("offset") + col("windows") + 2 * width).alias("extent")
    text_starts = with_prefix_sum(
        passages.groupBy(*key_cols).agg(extent), "text_start", col("extent"), key_cols
    )
    doc_starts = text_starts.groupBy("doc").agg(F.min("text_start").alias("doc_start"))
    positioned = skew_safe_join(
        with_subpartitions(passages, width, block_bytes // 2),
        skew_safe_join(text_starts, doc_starts, ["doc"]),
        key_cols,
    )

    position = (col("text_start") + col("offset")).alias("position")
    passage = struct(
        "doc",
        "text_key",
        "offset",
        position,
        "doc_start",
        octet_length("text").alias("length"),
    )
    block = pmod(xxhash64("home", "part"), lit(total_size // block_bytes + 1)).alias(
        "block"
    )
    sorted_passages = sort_array(
        collect_list(struct(position, passage.alias("passage"), "text"))
    )
    packed = positioned.groupBy(block).agg(sorted_passages.alias("all"))
    text = array_join(col("all.text").cast("array<string>"), "").cast("binary")
    return materialize_with_cleanup(
        packed.select(
            "block", col("all.passage").alias("passages"), text.alias("text")
        ),
        "blocks",
    )


def _remove_bytes(texts: pa.Array, spans: pa.Array) -> pa.Array:
    data, bounds = flatten_bytes(texts)
    is_removed = spans_to_mask(spans, bounds)
    kept_bounds = lengths_to_offsets(~is_removed)[bounds]
    return make_struct_array(
        n_bytes=np.diff(bounds),
        n_removed=np.diff(bounds - kept_bounds),
        removed_spans=mask_to_spans(is_removed, bounds),
        kept_bytes=make_binary_array(data[~is_removed], kept_bounds),
    )


def remove_repeated_bytes(
    docs: DataFrame,
    width: int = 50,
    block_bytes: int = 1 << 19,
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Remove every substring of ``width`` UTF-8 bytes that also occurs in a document with a smaller id.

    Adds ``n_bytes``, ``n_removed``, the maximal ``removed_spans`` (end-exclusive), and the remaining
    ``kept_bytes``, which may be cut in the middle of a character. Matches never cross document
    boundaries and are computed on the original input. Long texts are not truncated.

    Null text is treated as empty. Rows with the same id are not deduplicated against each other, and
    each gets the result for its own text. Rows with a null id have nothing removed and do not affect
    other rows. Empty input returns an empty result.

    Args:
        block_bytes: Approximate number of positions a task holds. Affects memory use, not the result.
    """
    if width <= INITIAL_PREFIX_LENGTH:
        raise ValueError(f"Strings must be longer than {INITIAL_PREFIX_LENGTH} bytes.")
    prepare(docs.sparkSession)
    blocks = _build_initial_blocks(
        prepare_texts(docs, doc_id, text), width, block_bytes
    )
    length = INITIAL_PREFIX_LENGTH
    has_duplicates = True
    while has_duplicates and length < width:
        doubling_round = _DoublingRound(
            length, min(length, width - length), is_last=2 * length >= width
        )
        blocks, has_duplicates = _run_doubling_round(blocks, doubling_round)
        length += doubling_round.offset

    spans = _map_blocks(
        blocks, lambda block: _repeated_spans(block, width), REPEATS_SCHEMA
    )
    docs_with_spans, struct_col = join_removed_spans(docs, spans, doc_id, text)
    remove_bytes_udf = chunked_text_udf(
        _remove_bytes,
        f"struct<n_bytes: long, n_removed: long, removed_spans: {SPANS_TYPE}, kept_bytes: binary>",
    )
    return expand_struct(
        docs_with_spans,
        remove_bytes_udf(col(text).cast("binary"), col(struct_col)["spans"]),
    ).drop(struct_col)

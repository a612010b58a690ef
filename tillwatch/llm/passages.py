"""Find candidate duplicate passages in a corpus, so that exact matching can skip all other text.

Every window of a text has an *anchor* (minimizer): the smallest hash among the shorter n-grams in it
(winnowing, Schleimer et al., 2003). Equal windows have equal anchors, and adjacent windows usually
share an anchor, so each text has few. A window whose anchor occurs in no other document cannot be a
duplicate. Every other window gets a partition key, ``home``, that identifies the segment of the
earliest document containing its anchor. Equal windows therefore have the same key, and consecutive
windows with the same key form a passage.

This module only generates candidates and does not verify them. Hash collisions only add false positives.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_set,
    lit,
    octet_length,
    pmod,
    struct,
    xxhash64,
)

from tillwatch.llm.arrays import (
    WordSpans,
    flag_group_starts,
    factorise,
    uint64_windows,
    excerpts,
    fields,
    flatten_bytes,
    flatten_lists,
    hash_ngrams,
    make_list_array,
    collect_lists_by_key,
    reuse_freed_memory,
    offsets_to_row_indices,
    find_true_runs,
    mix64,
    sliding_reduce,
    make_struct_array,
)
from tillwatch.llm.frames import (
    left_join_as_struct,
    materialize_with_cleanup,
    materialize_with_metric,
)
from tillwatch.operators.joins import skew_safe_join
from tillwatch.operators.skew import shuffle_partitions

# Target number of text bytes and anchors per UDF call.
BLOCK_BYTES = 2 << 20
ANCHORS_PER_BUCKET = 500_000

# Documents are split into segments of this many windows, which caps the length of a home segment and a passage.
SEGMENT_LENGTH = 8192

# Hash in chunks of this many elements so that the repeated passes over them stay in the CPU cache.
ELEMENT_CHUNK_SIZE = 1 << 15

PASSAGES_SCHEMA = "doc long, text_key long, offset long, windows int, home long, at_home boolean, text binary"
SPANS_TYPE = "array<struct<start: long, end: long>>"


@dataclass(frozen=True)
class WindowConfig:
    """Window size (``width``) and anchor n-gram size (``gram``) in words or bytes. Byte n-grams need at least 8."""

    width: int
    gram: int
    of_words: bool

    @property
    def bytes_per_anchor(self) -> float:
        """A low estimate of the number of text bytes per anchor."""
        return (self.width - self.gram + 2) / 2 * (4 if self.of_words else 1)


class _AnchorRuns(NamedTuple):
    """Runs of consecutive windows that share an anchor. ``first`` is the word or byte offset within ``row``."""

    anchor: np.ndarray
    row: np.ndarray
    first: np.ndarray
    windows: np.ndarray
    doc: np.ndarray
    stretch: np.ndarray


def _find_anchor_runs(block: pa.Table, config: WindowConfig) -> _AnchorRuns:
    reuse_freed_memory()
    if config.of_words:
        words = WordSpans.of(block["text"])
        values = words.hashes()
        bounds = words.bounds
        elements_per_value = 1
    else:
        data, bounds = flatten_bytes(block["text"])
        values = uint64_windows(data)
        elements_per_value = 8
    anchors = np.zeros(len(values), np.uint64)
    for start in range(0, len(values) - config.width + 1, ELEMENT_CHUNK_SIZE):
        chunk = values[start : start + ELEMENT_CHUNK_SIZE + config.width].copy()
        min_hashes = sliding_reduce(
            hash_ngrams(chunk, config.gram, elements_per_value),
            config.width - config.gram + 1,
            np.minimum,
        )
        anchors[start : start + len(min_hashes)] = min_hashes

    docs, offsets = fields(block, "doc", "offset")
    stops = np.maximum(bounds[1:] - config.width + 1, bounds[:-1])
    is_boundary = np.append(flag_group_starts(anchors), True)
    is_boundary[bounds] = is_boundary[stops] = True
    for row in np.flatnonzero(
        offsets % SEGMENT_LENGTH + stops - bounds[:-1] > SEGMENT_LENGTH
    ):
        is_boundary[
            bounds[row] + -offsets[row] % SEGMENT_LENGTH : stops[row] : SEGMENT_LENGTH
        ] = True
    run_bounds = np.flatnonzero(is_boundary)
    rows = np.searchsorted(bounds, run_bounds[:-1], "right") - 1
    is_valid = run_bounds[:-1] < stops[rows]
    starts = run_bounds[:-1][is_valid]
    rows = rows[is_valid]
    local_starts = starts - bounds[rows]
    segments = ((offsets[rows] + local_starts) // SEGMENT_LENGTH).astype(np.int32)
    return _AnchorRuns(
        mix64(anchors[starts]),
        rows,
        local_starts,
        np.diff(run_bounds)[is_valid],
        docs[rows],
        segments,
    )


def _find_first_occurrences(
    anchors: np.ndarray, docs: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Find each anchor in the earliest document that contains it.

    Returns the anchor id of each occurrence and, per anchor, the index of an occurrence in its earliest
    document and whether it also occurs in other documents.
    """
    anchor_ids, first_indices = factorise(anchors)
    first_docs = docs[first_indices]
    np.minimum.at(first_docs, anchor_ids, docs)
    in_first_doc = docs == first_docs[anchor_ids]
    first_indices[anchor_ids[in_first_doc]] = np.flatnonzero(in_first_doc)
    return (
        anchor_ids,
        first_indices,
        np.bincount(anchor_ids[~in_first_doc], minlength=len(first_indices)) > 0,
    )


def _compact_anchor_keys(anchors: np.ndarray, num_buckets: int) -> np.ndarray:
    """Pack a bucket id and 32 hash bits into a key, which keeps the collision rate independent of corpus size."""
    return (
        (anchors >> np.uint64(32)) % np.uint64(num_buckets) << np.uint64(32)
        | anchors.astype(np.uint32)
    ).view(np.int64)


def _distinct_block_anchors(
    block: pa.Table, config: WindowConfig, num_buckets: int
) -> pa.Table:
    """Deduplicate anchors across the documents of a block and group them by bucket."""
    runs = _find_anchor_runs(block, config)
    anchors = _compact_anchor_keys(runs.anchor, num_buckets)
    _, first_indices, is_shared = _find_first_occurrences(anchors, runs.doc)
    anchors = anchors[first_indices]
    by_bucket = collect_lists_by_key(
        "bucket",
        anchors >> 32,
        anchors=anchors.astype(np.int32),
        docs=runs.doc[first_indices],
        stretches=runs.stretch[first_indices],
        shared=is_shared,
    )
    return by_bucket.append_column(
        "block", pa.repeat(block["block"][0], len(by_bucket))
    )


def _assign_anchor_partitions(bucket: pa.Table) -> pa.Table:
    """Return, per block, the anchors that occur in multiple documents and their partition keys."""
    anchors, docs, segments, shared_in_block = (
        flatten_lists(bucket[name])[0].to_numpy(zero_copy_only=False)
        for name in ("anchors", "docs", "stretches", "shared")
    )
    anchor_ids, first_indices, is_shared = _find_first_occurrences(anchors, docs)
    is_shared[anchor_ids[shared_in_block]] = True
    is_candidate = is_shared[anchor_ids]
    home_indices = first_indices[anchor_ids[is_candidate]]
    return collect_lists_by_key(
        "block",
        bucket["block"].to_numpy()[
            offsets_to_row_indices(flatten_lists(bucket["anchors"])[1])[is_candidate]
        ],
        anchors=np.int64(bucket["bucket"][0].as_py() << 32)
        | anchors[is_candidate].view(np.uint32),
        homes=_partition_key(docs[home_indices], segments[home_indices]),
    )


def _partition_key(docs: np.ndarray, segments: np.ndarray) -> np.ndarray:
    return mix64(docs.view(np.uint64)).view(np.int64) + segments


def _extract_passages(
    block: pa.Table, anchor_partitions: pa.Table, config: WindowConfig, num_buckets: int
) -> pa.Table:
    runs = _find_anchor_runs(block, config)
    shared_anchors, partition_keys = (
        flatten_lists(anchor_partitions[name])[0] for name in ("anchors", "homes")
    )
    match_indices = (
        pc.index_in(_compact_anchor_keys(runs.anchor, num_buckets), shared_anchors)
        .fill_null(-1)
        .to_numpy()
    )
    _, rows, starts, window_counts, docs, segments = (
        column[match_indices >= 0] for column in runs
    )
    partition_keys = partition_keys.to_numpy()[match_indices[match_indices >= 0]]

    # Gaps and islands: a run's end minus the cumulative window count is constant across contiguous runs.
    first_runs = np.flatnonzero(
        flag_group_starts(
            rows,
            partition_keys,
            segments,
            starts + window_counts - np.cumsum(window_counts),
        )
    )
    rows, starts, docs, segments, partition_keys = (
        column[first_runs] for column in (rows, starts, docs, segments, partition_keys)
    )
    window_counts = np.add.reduceat(window_counts, first_runs)
    text_keys, offsets = fields(block, "text_key", "offset")
    return pa.table(
        {
            "doc": docs,
            "text_key": text_keys[rows],
            "offset": offsets[rows] + starts,
            "windows": window_counts.astype(np.int32),
            "home": partition_keys,
            "at_home": partition_keys == _partition_key(docs, segments),
            "text": _slice_texts(
                block["text"],
                rows,
                starts,
                window_counts + config.width - 1,
                config.of_words,
            ),
        }
    )


def _slice_texts(
    texts: pa.ChunkedArray,
    rows: np.ndarray,
    starts: np.ndarray,
    lengths: np.ndarray,
    by_words: bool,
) -> pa.Array:
    if by_words:
        words = WordSpans.of(texts)
        return words.excerpts(words.bounds[rows] + starts, lengths)
    data, bounds = flatten_bytes(texts)
    return excerpts(data, bounds[rows] + starts, bounds[rows] + starts + lengths)


def _row_keys(doc_id: str, text: str) -> dict[str, Column]:
    """Return the join key columns. The text hash distinguishes different texts that share an id."""
    return {"doc": col(doc_id).cast("long"), "text_key": xxhash64(col(text))}


def prepare_texts(docs: DataFrame, doc_id: str, text: str) -> DataFrame:
    """Build the input for :func:`find_shared_passages`, dropping rows with a null id or text."""
    keys = [value.alias(name) for name, value in _row_keys(doc_id, text).items()]
    return docs.select(
        *keys,
        lit(0).cast("long").alias("offset"),
        col(text).cast("binary").alias("text"),
    ).dropna()


def _limit_duplicate_rows(texts: DataFrame) -> tuple[DataFrame, int]:
    """Return the texts and their total bytes, deduplicating if any row's duplicates would fill a block.

    Identical rows hash to the same block. Deduplicating shuffles all texts and does not change the
    result, so it is done only when needed to avoid a skewed block.
    """
    text_bytes = octet_length("text")
    bytes_by_key = texts.groupBy("doc", "text_key", "offset").agg(
        F.sum(text_bytes).alias("all"), F.max(text_bytes).alias("one")
    )
    total_bytes, distinct_bytes, max_duplicate_bytes = bytes_by_key.agg(
        F.sum("all"), F.sum("one"), F.max(col("all") - col("one"))
    ).first()
    if not total_bytes or max_duplicate_bytes < BLOCK_BYTES:
        return texts, total_bytes or 0
    return (
        materialize_with_cleanup(
            texts.select("doc", "text_key", "offset", "text").distinct(), "texts"
        ),
        distinct_bytes,
    )


def find_shared_passages(
    texts: DataFrame, config: WindowConfig
) -> tuple[DataFrame, int]:
    """Return materialized passages covering every window that may occur in two documents, and their total length.

    ``texts`` has the columns ``doc``, ``text_key``, ``text`` and ``offset`` (the text's position in its
    document). The result adds ``windows`` (the window count), ``home`` (the partition key) and
    ``at_home`` (whether the passage lies in the segment that its key identifies).
    """
    texts, total_bytes = _limit_duplicate_rows(texts)
    num_blocks = max(
        total_bytes // BLOCK_BYTES, 4 * shuffle_partitions(texts.sparkSession)
    )
    num_buckets = int(total_bytes / config.bytes_per_anchor / ANCHORS_PER_BUCKET) + 1

    def assign_blocks() -> DataFrame:
        block = pmod(xxhash64("doc", "text_key", "offset"), lit(num_blocks))
        return texts.select("doc", "text_key", "offset", "text", block.alias("block"))

    block_anchors = (
        assign_blocks()
        .groupBy("block")
        .applyInArrow(
            lambda block: _distinct_block_anchors(block, config, num_buckets),
            "bucket long, anchors array<int>, docs array<long>, stretches array<int>, shared array<boolean>, block long",
        )
    )
    anchor_partitions = block_anchors.groupBy("bucket").applyInArrow(
        lambda bucket: _assign_anchor_partitions(bucket),
        "block long, anchors array<long>, homes array<long>",
    )
    passages = (
        assign_blocks()
        .groupBy("block")
        .cogroup(anchor_partitions.groupBy("block"))
        .applyInArrow(
            lambda block, partitions: _extract_passages(
                block, partitions, config, num_buckets
            ),
            PASSAGES_SCHEMA,
        )
    )
    materialized, total_length = materialize_with_metric(
        passages, F.sum(col("windows") + config.width - 1), "passages"
    )
    return materialized, total_length or 0


def with_subpartitions(
    passages: DataFrame, width: int, target_length: int
) -> DataFrame:
    """Salt each ``home`` by its total passage length, adding the subpartition count ``parts`` and index ``part``."""
    part_counts = passages.groupBy("home").agg(
        ceil(F.sum(col("windows") + width - 1) / target_length).alias("parts")
    )
    salt = pmod(xxhash64("doc", "text_key"), col("parts"))
    return skew_safe_join(passages, part_counts, ["home"]).withColumn("part", salt)


def join_removed_spans(
    docs: DataFrame, spans: DataFrame, doc_id: str, text: str
) -> tuple[DataFrame, str]:
    """Left join each row's spans (``doc``, ``text_key``, ``start``, ``end``) as ``<returned name>.spans``."""
    spans_by_row = spans.groupBy("doc", "text_key").agg(
        collect_set(struct("start", "end")).alias("spans")
    )
    return left_join_as_struct(docs, _row_keys(doc_id, text), spans_by_row)


def spans_to_mask(spans: pa.Array, bounds: np.ndarray) -> np.ndarray:
    """Return a boolean mask of the elements covered by any span of their row."""
    flat_spans, span_bounds = flatten_lists(spans)
    starts, ends = (
        positions + bounds[offsets_to_row_indices(span_bounds)]
        for positions in fields(flat_spans, "start", "end")
    )
    deltas = np.zeros(bounds[-1] + 1, np.int32)
    np.add.at(deltas, starts, 1)
    np.subtract.at(deltas, ends, 1)
    return np.cumsum(deltas[:-1], dtype=np.int32) > 0


def mask_to_spans(mask: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Return each row's maximal runs of true values as spans relative to the row's start."""
    starts, ends = find_true_runs(mask, bounds)
    span_bounds = np.searchsorted(starts, bounds)
    row_starts = bounds[offsets_to_row_indices(span_bounds)]
    return make_list_array(
        make_struct_array(start=starts - row_starts, end=ends - row_starts), span_bounds
    )

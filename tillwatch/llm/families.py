"""Blocking of documents into candidate groups (``family``), so that near-duplicates always share a group.

Each distinct document is a ``node``. Nodes that share a blocking key (``place``) are grouped together. The key
is initially an LSH forest prefix, or a rare shingle when a group has to be split further. Each task connects its
own nodes first and emits each key once, so a very large cluster of near-duplicates shuffles little data.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    col,
    count,
    lit,
    pmod,
    row_number,
    size,
    xxhash64,
)

from tillwatch.llm.arrays import (
    factorise,
    flatten_bytes,
    flatten_lists,
    hash_byte_ranges,
    collect_lists_by_key,
    ranges,
    offsets_to_row_indices,
    mix64,
)
from tillwatch.llm.components import components, find_connected_components
from tillwatch.llm.frames import materialize_with_cleanup, materialize_with_metric
from tillwatch.llm.lsh_forest import LSHForest
from tillwatch.operators.joins import skew_safe_join

BLOCKING_KEYS_SCHEMA = "node long, place long"

# Target number of shingles counted per UDF call.
SHINGLES_PER_PARTITION = 500_000

CENTRE_SAMPLE_SIZE = 15
FLOAT_TOLERANCE = 1e-12


def _build_blocking_keys(nodes: np.ndarray, keys: np.ndarray) -> pa.RecordBatch:
    """Deduplicate the blocking keys, preserving connectivity with one synthetic key per local component."""
    key_codes, first_indices = factorise(keys)
    representatives = nodes[first_indices][key_codes]
    members, roots = find_connected_components(
        nodes[nodes != representatives], representatives[nodes != representatives]
    )
    synthetic_keys = mix64(roots.view(np.uint64)).view(np.int64)
    return pa.record_batch(
        {
            "node": np.append(nodes[first_indices], members),
            "place": np.append(keys[first_indices], synthetic_keys),
        }
    )


def _build_candidate_groups(blocking_keys: DataFrame) -> DataFrame:
    """Assign a ``family`` to each ``node`` that shares a blocking key, by linking it to that key's smallest node."""
    blocking_keys = materialize_with_cleanup(blocking_keys, "places")
    representatives = blocking_keys.groupBy("place").agg(
        F.min("node").alias("b"), count("*").alias("nodes")
    )
    pairs = skew_safe_join(
        blocking_keys, representatives.filter(col("nodes") > 1), ["place"]
    ).select(col("node").alias("a"), "b")
    edges, edge_count = materialize_with_metric(
        pairs.filter(col("a") != col("b")).distinct(), count("*"), "meetings"
    )
    return components(edges, edge_count).toDF("node", "family")


def group_by_lsh_prefix(
    nodes: DataFrame, forest: LSHForest, prefix_length: int
) -> DataFrame:
    """Group the nodes whose ``signature`` shares its first ``prefix_length`` digits in any tree."""

    def emit_prefix_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            digits = flatten_bytes(batch["signature"])[0]
            label_starts = np.arange(0, len(digits), forest.depth)
            tree_ids = np.tile(np.arange(forest.trees), len(batch))
            keys = (
                hash_byte_ranges(
                    digits, label_starts, label_starts + prefix_length
                ).view(np.int64)
                + tree_ids
            )
            yield _build_blocking_keys(
                np.repeat(batch["node"].to_numpy(), forest.trees), keys
            )

    return _build_candidate_groups(
        nodes.select("node", "signature").mapInArrow(
            emit_prefix_keys, BLOCKING_KEYS_SCHEMA
        )
    )


def _count_shingles_in_partition(partition: pa.Table, num_buckets: int) -> pa.Table:
    shingles, doc_freqs = np.unique(
        flatten_lists(partition["shingles"])[0].to_numpy(), return_counts=True
    )
    bucketed_counts = collect_lists_by_key(
        "bucket", (shingles >> 32) % num_buckets, shingles=shingles, holders=doc_freqs
    )
    return bucketed_counts.append_column(
        "part", pa.repeat(partition["part"][0], len(bucketed_counts))
    )


def _count_shingles_in_bucket(bucket: pa.Table) -> pa.Table:
    """Return, per source partition, the global document frequency of its shingles that occur in multiple documents."""
    shingles, offsets = flatten_lists(bucket["shingles"])
    shingle_codes = factorise(shingles)[0]
    doc_freqs = np.bincount(
        shingle_codes, flatten_lists(bucket["holders"])[0].to_numpy()
    ).astype(np.int64)[shingle_codes]
    is_shared = doc_freqs > 1
    partition_ids = bucket["part"].to_numpy()[offsets_to_row_indices(offsets)]
    return collect_lists_by_key(
        "part",
        partition_ids[is_shared],
        shingles=shingles.to_numpy()[is_shared],
        holders=doc_freqs[is_shared],
    )


def _select_rarest_shingles(
    partition: pa.Table, counts: pa.Table, threshold: float
) -> pa.Table:
    shingles, offsets = flatten_lists(partition["shingles"])
    count_indices = pc.index_in(shingles, flatten_lists(counts["shingles"])[0])
    doc_freqs = (
        flatten_lists(counts["holders"])[0].take(count_indices).fill_null(1).to_numpy()
    )
    row_indices = offsets_to_row_indices(offsets)
    sizes = np.diff(offsets)
    # Shingle sets are already sorted and lexsort is stable, so every set breaks frequency ties in the same order.
    rarest = np.lexsort([doc_freqs, row_indices])[
        ranges(0, sizes) <= (sizes - np.floor(sizes * threshold))[row_indices]
    ]
    rarest = rarest[doc_freqs[rarest] > 1]
    return pa.table(
        _build_blocking_keys(
            partition["node"].to_numpy()[row_indices[rarest]],
            shingles.to_numpy()[rarest],
        )
    )


def group_by_rare_shingles(
    nodes: DataFrame, shingle_count: int, threshold: float
) -> DataFrame:
    """Group the nodes that share one of their rarest ``shingles``. This produces no false negatives.

    Each node selects one more shingle than a near-duplicate can be missing, so any two near-duplicates share
    one of them (prefix filtering, Chaudhuri et al., 2006). Boilerplate shingles are frequent, so they add no edges.
    """
    num_partitions = shingle_count // SHINGLES_PER_PARTITION + 1

    def group_by_partition() -> GroupedData:
        return nodes.select(
            "node",
            "shingles",
            pmod(xxhash64("node"), lit(num_partitions)).alias("part"),
        ).groupBy("part")

    partial_counts = group_by_partition().applyInArrow(
        lambda partition: _count_shingles_in_partition(partition, num_partitions),
        "bucket long, shingles array<long>, holders array<long>, part long",
    )
    global_counts = partial_counts.groupBy("bucket").applyInArrow(
        lambda bucket: _count_shingles_in_bucket(bucket),
        "part long, shingles array<long>, holders array<long>",
    )
    cogrouped = group_by_partition().cogroup(global_counts.groupBy("part"))
    return _build_candidate_groups(
        cogrouped.applyInArrow(
            lambda partition, counts: _select_rarest_shingles(
                partition, counts, threshold
            ),
            BLOCKING_KEYS_SCHEMA,
        )
    )


def _compute_centre(sample: pa.Table) -> pa.Table:
    shingles, doc_freqs = np.unique(
        flatten_lists(sample["shingles"])[0].to_numpy(), return_counts=True
    )
    centre = pa.array([shingles[2 * doc_freqs > len(sample)]], pa.list_(pa.int64()))
    return pa.table({"family": sample["family"][:1], "centre": centre})


def mark_central(members: DataFrame, threshold: float) -> DataFrame:
    """Add a ``central`` flag for members so close to their group's centre that they must be pairwise similar.

    Jaccard distance obeys the triangle inequality, so this holds within half the maximum distance of any fixed set.
    A good centre is the set of shingles found in most of the group's members, which a small sample is enough to estimate.
    """
    sample_rank = row_number().over(
        Window.partitionBy("family").orderBy(xxhash64("node"))
    )
    sample = members.select("family", "shingles", sample_rank.alias("drawn")).filter(
        col("drawn") <= CENTRE_SAMPLE_SIZE
    )
    centres = sample.groupBy("family").applyInArrow(
        lambda group: _compute_centre(group), "family long, centre array<long>"
    )
    intersection_size = size(array_intersect("shingles", "centre"))
    jaccard_distance = 1 - intersection_size / (
        col("size") + size("centre") - intersection_size
    )
    flagged = skew_safe_join(members, centres, ["family"]).withColumn(
        "central", jaccard_distance < (1 - threshold) / 2 - FLOAT_TOLERANCE
    )
    return flagged.drop("centre")

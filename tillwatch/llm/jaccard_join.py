"""Near-duplicate detection with a self-join on the Jaccard similarity of word shingles.

1. Compute a MinHash signature per document, and collapse identical shingle sets into one *node*.
2. Bucket the nodes by their shortest prefix in each tree of the LSH forest. Nodes that share any bucket
   belong to one *family*. Each bucket links its nodes to its first node rather than to each other.
3. Fetch shingles once, for family members only. Each task searches the tries of two tiles of a family
   for candidate pairs, then verifies them against their full shingle sets.

Boilerplate can chain unrelated documents into one huge family, so a family that spans several tiles is
split again by its rarest shingles. Any group that remains is a dense bucket of true near-duplicates.
Members close to its centre are guaranteed to be linked, so they are only counted. Each tile of the other
members is compared with every tile in the bucket, one task per pair of tiles.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    count,
    count_if,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    struct,
    when,
    xxhash64,
)

from tillwatch.llm.arrays import (
    make_binary_array,
    flatten_bytes,
    flatten_lists,
    make_list_array,
)
from tillwatch.llm.families import (
    group_by_lsh_prefix,
    group_by_rare_shingles,
    mark_central,
)
from tillwatch.llm.frames import (
    iter_chunks,
    prepare,
    temp_column_name,
    materialize_with_cleanup,
    materialize_with_metric,
    chunked_text_udf,
)
from tillwatch.llm.lsh_forest import LSHForest, intersection_sizes, shingle_sets
from tillwatch.llm.tiles import (
    TileComparator,
    compare_tiles,
    assign_components,
    join_groups,
)
from tillwatch.operators.joins import skew_safe_join

# A tile holds up to about ``tile_docs`` documents, or fewer if they average more shingles than this.
SHINGLES_PER_DOC = 500

SKETCHES = "id long, text_key long, digest binary, size long, signature binary"


def _compute_signatures(
    batches: Iterator[pa.RecordBatch], words: int, forest: LSHForest
) -> Iterator[pa.RecordBatch]:
    for chunk in iter_chunks(batches):
        shingles, offsets = shingle_sets(chunk["text"], words)
        rows = chunk.select(["id", "text_key"]).filter(np.diff(offsets) > 0)
        offsets = np.unique(offsets)
        digests = [
            hashlib.sha256(shingles[start:stop]).digest()[:16]
            for start, stop in pairwise(offsets)
        ]
        signatures = forest.signatures(shingles, offsets)
        yield pa.record_batch(
            {
                "id": rows["id"],
                "text_key": rows["text_key"],
                "digest": pa.array(digests, pa.binary()),
                "size": np.diff(offsets),
                "signature": make_binary_array(
                    signatures.ravel(), np.arange(len(rows) + 1) * signatures.shape[1]
                ),
            }
        )


def _tile_count(condition: Column, tile_docs: int) -> Column:
    """Return the number of tiles needed for the family members that satisfy ``condition``."""
    load = F.sum(greatest("size", lit(SHINGLES_PER_DOC)) * condition.cast("int")) / (
        tile_docs * SHINGLES_PER_DOC
    )
    return least(ceil(load), count_if(condition))


def _pack_tiles(
    members: DataFrame, tile: Column, first_partner: Column, last_partner: Column
) -> DataFrame:
    """Collect members into one row per tile. A single struct key stops Spark from reusing a join's partitioning by family."""
    partner_cols = [
        first_partner.alias("first_partner"),
        last_partner.alias("last_partner"),
    ]
    key = struct("family", tile.alias("tile"), *partner_cols)
    member_list = collect_list(struct("node", "copies", "signature", "shingles")).alias(
        "members"
    )
    return members.groupBy(key.alias("key")).agg(member_list).select("key.*", "members")


def _tile_dense_buckets(
    buckets_df: DataFrame, tile_docs: int
) -> tuple[DataFrame, DataFrame]:
    """Return tiles that compare ``central`` members only with non-central ones, and the link counts among central members."""
    is_central = col("central")
    bucket_stats_df = buckets_df.groupBy("family").agg(
        _tile_count(is_central, tile_docs).alias("central_tiles"),
        _tile_count(~is_central, tile_docs).alias("outer_tiles"),
        F.sum(when(is_central, col("copies"))).alias("central_copies"),
        F.min(when(is_central, col("node"))).alias("root"),
    )
    joined_df = skew_safe_join(buckets_df, bucket_stats_df, ["family"])
    central_links_df = joined_df.filter(is_central).select(
        "node", (col("central_copies") - col("copies")).alias("links"), "root"
    )

    node_hash = xxhash64("node")
    tile = when(is_central, -1 - pmod(node_hash, "central_tiles")).otherwise(
        pmod(node_hash, "outer_tiles")
    )
    first_partner = when(is_central, 0).otherwise(-col("central_tiles"))
    return (
        _pack_tiles(
            joined_df.filter(col("outer_tiles") > 0),
            tile,
            first_partner,
            col("outer_tiles") - 1,
        ),
        central_links_df,
    )


def _find_similarity_links(
    members: DataFrame, comparator: TileComparator, threshold: float, tile_docs: int
) -> DataFrame:
    num_tiles = _tile_count(lit(True), tile_docs)
    family_sizes_df = members.groupBy("family").agg(
        num_tiles.alias("tiles"), F.sum("size").alias("size")
    )
    large_families_df, shingle_count = materialize_with_metric(
        family_sizes_df.filter(col("tiles") > 1), F.sum("size"), "families"
    )
    tiles_df = _pack_tiles(
        skew_safe_join(members, large_families_df, ["family"], "left_anti"),
        lit(0),
        lit(0),
        lit(0),
    )
    if not shingle_count:
        return compare_tiles(tiles_df, comparator)

    regrouped_df = group_by_rare_shingles(
        skew_safe_join(members, large_families_df, ["family"], "left_semi"),
        shingle_count,
        threshold,
    )
    buckets_df = materialize_with_cleanup(
        mark_central(members.drop("family").join(regrouped_df, "node"), threshold),
        "crowds",
    )
    bucket_tiles_df, central_links_df = _tile_dense_buckets(buckets_df, tile_docs)
    return compare_tiles(tiles_df.unionByName(bucket_tiles_df), comparator).unionByName(
        central_links_df
    )


def _linked_pairs(
    members: pa.StructArray,
    split: int,
    forest: LSHForest,
    threshold: float,
    recall: float,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    shingles, offsets = flatten_lists(members.field("shingles"))
    signatures = flatten_bytes(members.field("signature"))[0].reshape(len(members), -1)
    sizes = np.diff(offsets)
    indices = np.arange(len(members))
    pair_mask = (
        indices[:, None] < indices
        if split == len(members)
        else (indices[:, None] < split) & (indices >= split)
    )
    min_sizes = np.floor(sizes * threshold).astype(np.int64)
    pair_mask &= (sizes[:, None] >= min_sizes) & (min_sizes[:, None] <= sizes)

    left_idx, right_idx = np.nonzero(
        forest.candidates(signatures, pair_mask, threshold, recall)
    )
    overlap = intersection_sizes(shingles.to_numpy(), offsets)[left_idx, right_idx]
    is_similar = overlap / (sizes[left_idx] + sizes[right_idx] - overlap) >= threshold
    yield left_idx[is_similar], right_idx[is_similar]


def mark_near_duplicates(
    docs: DataFrame,
    threshold: float = 0.8,
    words: int = 5,
    recall: float = 0.9999,
    forest: LSHForest = LSHForest(),
    tile_docs: int = 512,
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Link documents whose sets of ``words``-word shingles have a Jaccard similarity of at least ``threshold``.

    Adds ``n_links``, the number of other rows linked directly; ``class_id``, the smallest integer id in
    the connected component; and ``kept``, which is true for rows with that id. Words are split on
    ASCII whitespace and compared exactly. Texts are never truncated.

    A text with fewer than ``words`` words forms a single shingle. A row is kept, with no links, if its id is
    null or its text is null or has no words. Rows with identical shingle sets, including fully duplicate
    rows, are compared once and linked to each other. Empty input produces empty output.

    Args:
        recall: Minimum probability of finding a pair exactly at the threshold. It is much higher for
            more similar pairs, and pairs below the threshold are never linked.
        tile_docs: Approximate number of documents per tile. Affects memory usage, never the result.
    """
    if not 0 < threshold <= 1:
        raise ValueError("The threshold is above 0 and at most 1.")
    prepare(docs.sparkSession)
    join_keys = {"id": col(doc_id).cast("long"), "text_key": xxhash64(col(text))}
    key_cols = [expr.alias(name) for name, expr in join_keys.items()]
    texts_df = docs.select(*key_cols, col(text).cast("binary").alias("text")).dropna()
    sketches_df = materialize_with_cleanup(
        texts_df.mapInArrow(
            lambda batches: _compute_signatures(batches, words, forest), SKETCHES
        ),
        "sketches",
    )

    representative = F.min(
        struct(col("id").alias("first_id"), "text_key", "size", "signature")
    )
    distinct_df = sketches_df.groupBy("digest").agg(
        count("*").alias("copies"), representative.alias("first")
    )
    node_id = monotonically_increasing_id().alias("node")
    nodes_df = materialize_with_cleanup(
        distinct_df.select(node_id, "digest", "copies", "first.*"), "nodes"
    )

    candidates_df = nodes_df.join(
        group_by_lsh_prefix(
            nodes_df, forest, forest.shortest_prefix(threshold, recall)
        ),
        "node",
    )
    candidate_texts_df = skew_safe_join(
        texts_df, candidates_df.withColumnRenamed("first_id", "id"), list(join_keys)
    ).dropDuplicates(list(join_keys))
    shingles = chunked_text_udf(
        lambda column: make_list_array(*shingle_sets(column, words)), "array<long>"
    )("text")
    members = materialize_with_cleanup(
        candidate_texts_df.withColumn("shingles", shingles).drop(
            *join_keys, "text", "digest"
        ),
        "members",
    )

    # Within a family, shorter prefixes need no extra shuffle. Large families have so many pairs that they need the higher recall.
    family_recall = min(1 - (1 - recall) ** 2, forest.recall(threshold, 1))
    comparator = partial(
        _linked_pairs, forest=forest, threshold=threshold, recall=family_recall
    )
    links_df = _find_similarity_links(members, comparator, threshold, tile_docs)
    components_df = assign_components(
        nodes_df.select("node", "digest", "copies", "first_id"), links_df
    )
    doc_components_df = skew_safe_join(
        sketches_df.select(*join_keys, "digest").distinct(), components_df, ["digest"]
    )
    return join_groups(docs, join_keys, doc_components_df, doc_id, "class_id")


def drop_near_duplicates(
    docs: DataFrame, doc_id: str = "doc_id", text: str = "text", **kwargs
) -> DataFrame:
    """Keep exactly one row, unchanged and with the smallest id, from each :func:`mark_near_duplicates` cluster."""
    row_col = temp_column_name()
    packed_df = docs.select(doc_id, text, struct("*").alias(row_col))
    marked_df = mark_near_duplicates(packed_df, doc_id=doc_id, text=text, **kwargs)
    retained_df = materialize_with_cleanup(
        marked_df.filter("kept").select(
            row_col, "class_id", (col("n_links") > 0).alias("linked")
        ),
        "kept",
    )
    deduplicated_df = retained_df.filter(~col("linked")).unionByName(
        retained_df.filter("linked").dropDuplicates(["class_id"])
    )
    return deduplicated_df.select(f"{row_col}.*")

"""Exact top-k inner product search using the threshold algorithm (Fagin, Lotem and Naor, 2001).

The corpus is split into shards, each with one sorted list per dimension. A block of queries scans the
lists in lockstep, from the top where a query's component is positive and from the bottom where it is
negative, and computes the full score of each row it encounters. The values at the current depth give an
upper bound on the score of any unseen row. A query stops once that bound cannot beat its k-th result.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    count,
    desc,
    explode,
    floor,
    lit,
    pmod,
    row_number,
    sequence,
    struct,
    transform,
    when,
    xxhash64,
)

from tillwatch.llm.frames import prepare, materialize_with_metric
from tillwatch.llm.vectors import as_matrix, is_finite
from tillwatch.operators.skew import shuffle_partitions

# Candidates are scored in batches to bound the size of the score matrix.
SCORING_BATCH_SIZE = 1024


def quantize(vector: Column, scale: float = 256) -> Column:
    """Quantize each component to ``floor(scale * x)`` so that scores are exact integers.

    Returns null if the vector is null, has a null or non-finite component, or is so large that
    its inner product with itself would overflow a long.
    """
    scaled = transform(vector, lambda x: x.cast("double") * scale)
    fits_in_long = (
        aggregate(scaled, lit(0.0), lambda acc, x: acc + (F.abs(x) + 1) ** 2) < 2.0**63
    )
    return when(is_finite(vector) & fits_in_long, transform(scaled, lambda x: floor(x)))


def search_shard(
    queries: np.ndarray,
    query_ids: np.ndarray,
    rows: np.ndarray,
    row_ids: np.ndarray,
    k: int,
) -> tuple[np.ndarray, np.ndarray, np.ndarray, int]:
    """Find each query's top ``k`` among integer rows sorted by id, excluding rows with the query's own id.

    Returns the query index, row index and score of each result, and the depth to which the lists were scanned.
    """
    num_rows = len(rows)
    # Pack the score and row index into one sort key, so that ties go to the smaller index.
    key_limit = (
        int(np.abs(queries).max()) * int(np.abs(rows).max()) * rows.shape[1] + 2
    ) * num_rows
    exact_dtype = np.float64 if key_limit < 2**53 else object
    sorted_indices = np.argsort(rows, axis=0)
    queries = queries.astype(exact_dtype)
    rows = rows.astype(exact_dtype)
    sorted_values = np.take_along_axis(rows, sorted_indices, axis=0)

    top_keys = np.full((len(queries), k), -key_limit, exact_dtype)
    unseen = np.ones(num_rows, bool)
    active, depth = np.arange(len(queries)), 0
    while len(active) and unseen.any():
        active_queries = queries[active]
        next_depth = min(depth + depth // 2 + 1, num_rows)
        from_top = sorted_indices[::-1][
            depth:next_depth, (active_queries >= 0).any(axis=0)
        ]
        from_bottom = sorted_indices[depth:next_depth, (active_queries < 0).any(axis=0)]
        candidates = np.union1d(from_top, from_bottom)
        candidates = candidates[unseen[candidates]]
        unseen[candidates], depth = False, next_depth

        for start in range(0, len(candidates), SCORING_BATCH_SIZE):
            batch = candidates[start : start + SCORING_BATCH_SIZE]
            keys = active_queries @ rows[batch].T * num_rows + (
                num_rows - 1 - batch
            ).astype(exact_dtype)
            keys[query_ids[active, None] == row_ids[batch]] = -key_limit
            top_keys[active] = np.partition(
                np.hstack([top_keys[active], keys]), -k, axis=1
            )[:, -k:]
        upper_bound = (
            np.maximum(active_queries, 0) @ sorted_values[-depth]
            + np.minimum(active_queries, 0) @ sorted_values[depth - 1]
        )
        active = active[
            top_keys[active].min(axis=1)
            < upper_bound * num_rows + int(num_rows - 1 - unseen.argmax())
        ]

    query_indices, slots = np.nonzero(top_keys > -key_limit)
    keys = top_keys[query_indices, slots]
    return (
        query_indices,
        (num_rows - 1 - keys % num_rows).astype(np.int64),
        (keys // num_rows).astype(np.int64),
        depth,
    )


def _search_tile_pair(pair: pa.Table, k: int) -> pa.Table:
    corpus, queries = (tile.values for tile in pair.sort_by("asks")["members"])
    corpus = corpus.take(pc.sort_indices(corpus.field("id")))
    num_dims = max(
        1,
        *(
            pc.max(side.field("vector").value_lengths()).as_py()
            for side in (corpus, queries)
        ),
    )
    query_ids = queries.field("id").to_numpy()
    row_ids = corpus.field("id").to_numpy()
    query_matrix = as_matrix(queries.field("vector"), num_dims)
    corpus_matrix = as_matrix(corpus.field("vector"), num_dims)
    query_indices, row_indices, scores, _ = search_shard(
        query_matrix, query_ids, corpus_matrix, row_ids, k
    )
    return pa.table(
        {
            "query_id": query_ids[query_indices],
            "vec_id": row_ids[row_indices],
            "score": scores,
        }
    )


def _build_tiles(
    df: DataFrame, row_id: str, vector: str, tile_rows: int
) -> tuple[DataFrame, int]:
    """Hash-partition the distinct non-null rows into each ``tile``'s ``members``; return the tiles and their count."""
    vectors = df.select(
        col(row_id).cast("long").alias("id"),
        col(vector).cast("array<long>").alias("vector"),
    )
    distinct_vectors, num_rows = materialize_with_metric(
        vectors.dropna().distinct(), count("*"), "vectors"
    )
    num_tiles = num_rows // tile_rows + 1
    tile = pmod(xxhash64("id", "vector"), lit(num_tiles)).alias("tile")
    return (
        distinct_vectors.groupBy(tile).agg(
            collect_list(struct("id", "vector")).alias("members")
        ),
        num_tiles,
    )


def top_inner_products(
    queries: DataFrame,
    corpus: DataFrame,
    k: int = 5,
    shard_rows: int = 8192,
    block_queries: int = 2048,
    row_id: str = "vec_id",
    vector: str = "embedding",
) -> DataFrame:
    """Return each query's top ``k`` inner products as ``query_id``, ``rank`` (1-based), ``vec_id`` and ``score``.

    Both inputs hold integer ids and integer vectors, such as those from :func:`quantize`. A query never
    matches a row with its own id, ties go to the smaller id, and a query gets fewer than ``k`` results
    only if there are too few rows.

    Rows with a null id or vector are ignored, and shorter vectors are zero-padded. Exact duplicate
    rows count once. Different vectors with the same id are all candidates, and as queries they share
    one ranking. If either input is empty, so is the result.

    Args:
        shard_rows, block_queries: Target corpus rows and queries per search call. They affect memory use, not the result.
    """
    if k < 1:
        raise ValueError("k is 1 or more.")
    spark = prepare(corpus.sparkSession)
    shards, num_shards = _build_tiles(corpus, row_id, vector, shard_rows)
    blocks, num_blocks = _build_tiles(queries, row_id, vector, block_queries)

    def replicate_tiles(
        tiles: DataFrame, tile_col: str, partner_col: str, num_partners: int
    ) -> DataFrame:
        partner = explode(sequence(lit(0).cast("long"), lit(num_partners - 1))).alias(
            partner_col
        )
        return tiles.select(
            col("tile").alias(tile_col),
            partner,
            lit(tile_col == "block").alias("asks"),
            "members",
        )

    pairs = replicate_tiles(shards, "shard", "block", num_blocks).unionByName(
        replicate_tiles(blocks, "block", "shard", num_shards)
    )
    empty_result = pa.table(
        {name: pa.array([], pa.int64()) for name in ("query_id", "vec_id", "score")}
    )
    # Tiles are small but expensive to process, so repartition explicitly to stop AQE from coalescing by size.
    candidates = (
        pairs.repartition(shuffle_partitions(spark), "shard", "block")
        .groupBy("shard", "block")
        .applyInArrow(
            lambda pair: _search_tile_pair(pair, k) if len(pair) == 2 else empty_result,
            "query_id long, vec_id long, score long",
        )
    )
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return candidates.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        col("rank") <= k
    )

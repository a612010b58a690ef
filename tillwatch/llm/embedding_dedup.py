"""Exact near-duplicate detection for embeddings, using tiled comparison and principal component pruning.

Rotating unit vectors onto their principal axes preserves cosine similarity but concentrates it in the
leading dimensions, which are accumulated first. The remaining dimensions contribute at most the
product of the two suffix norms, so a vector is pruned as soon as its upper bound falls below the
threshold for all its candidates. Tiles are range partitions on the first component, so tiles that are
far apart on that axis are never compared.

Both optimisations work better the more structure the embeddings have. For vectors distributed uniformly
on the sphere, the number of tile pairs is quadratic in the input size, as with any known exact method.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    col,
    collect_list,
    count,
    exists,
    floor,
    lit,
    monotonically_increasing_id,
    size,
    struct,
    when,
)

from tillwatch.llm.arrays import fields
from tillwatch.llm.frames import (
    prepare,
    materialize_with_cleanup,
    materialize_with_metric,
    with_prefix_sum,
)
from tillwatch.llm.tiles import compare_tiles, assign_components, join_groups
from tillwatch.llm.vectors import as_matrix, is_finite

# Fractions of the dimensions after which the upper bound is checked.
PRUNING_FRACTIONS = (3 / 8, 1 / 2, 3 / 4)

# Per-dimension tolerance for rounding error, since upper bounds are computed in single precision.
FLOAT_TOLERANCE = 1e-6

# Tiles are paired by their extents, quantised to this many grid steps per unit. Tiles do not overlap, so
# the number of distinct extents is at most four times this value, regardless of the number of tiles.
GRID_RESOLUTION = 1000

# Comparing a strip of this many rows against a whole tile fits in the CPU cache.
STRIP_ROWS = 32

# A tile is shuffled once per tile it is paired with, so tiles are as large as possible while two still
# fit comfortably in a task's memory.
TILE_COMPONENTS = 1 << 19


def _rescale_vectors(vectors: pa.Array, dim: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the vectors and their norms after scaling by powers of two, which is exact and prevents overflow."""
    matrix = as_matrix(vectors, dim).astype(np.float64)
    matrix = np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])
    return matrix, np.linalg.norm(matrix, axis=1, keepdims=True)


def _compute_principal_axes(nodes: DataFrame, dim: int) -> np.ndarray:
    """Return the principal axes of the unit vectors as columns, by descending eigenvalue.

    The vectors are not mean-centred, because cosine similarity is not.
    """

    def compute_second_moments(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        moments = np.zeros((dim, dim))
        for batch in batches:
            unit_vectors = np.divide(*_rescale_vectors(batch["vector"], dim))
            moments += unit_vectors.T @ unit_vectors
        yield pa.record_batch(
            {"cell": np.arange(moments.size), "moment": moments.ravel()}
        )

    partial_moments = nodes.select("vector").mapInArrow(
        compute_second_moments, "cell long, moment double"
    )
    cells, sums = fields(
        partial_moments.groupBy("cell").agg(F.sum("moment").alias("sum")).toArrow(),
        "cell",
        "sum",
    )
    return np.linalg.eigh(np.bincount(cells, sums, dim * dim).reshape(dim, dim))[1][
        :, ::-1
    ]


def _linked_pairs(
    members: pa.StructArray, split: int, axes: np.ndarray, threshold: float
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    dim = len(axes)
    vectors, norms = _rescale_vectors(members.field("vector"), dim)
    rotated = (vectors / norms @ axes).astype(np.float32)
    prefix_ends = sorted({math.ceil(fraction * dim) for fraction in PRUNING_FRACTIONS})
    suffix_norms = [
        np.linalg.norm(rotated[:, end:], axis=1, keepdims=True) for end in prefix_ends
    ]
    # One matrix product per stage adds the next dimensions and the new suffix norm term, and subtracts the old one.
    stages = [
        (
            np.hstack([rotated[:, start:end], suffix_norm, prev_norm]),
            np.hstack([rotated[:, start:end], suffix_norm, -prev_norm]),
        )
        for start, end, suffix_norm, prev_norm in zip(
            [0, *prefix_ends],
            prefix_ends,
            suffix_norms,
            [suffix_norms[0] * 0, *suffix_norms],
        )
    ]

    for strip_start in range(0, split, STRIP_ROWS):
        rows = np.arange(strip_start, min(strip_start + STRIP_ROWS, split))
        columns = np.arange(
            split if split < len(members) else strip_start, len(members)
        )
        upper_bounds = np.float32(0)
        for left, right in stages:
            upper_bounds = left[rows] @ right[columns].T + upper_bounds
            is_candidate = upper_bounds >= threshold - FLOAT_TOLERANCE * dim
            active_rows = np.flatnonzero(is_candidate.any(axis=1))
            active_columns = np.flatnonzero(is_candidate.any(axis=0))
            rows = rows[active_rows]
            columns = columns[active_columns]
            upper_bounds = upper_bounds[active_rows][:, active_columns]
            if not len(rows):
                break
        else:
            cosines = (
                vectors[rows] @ vectors[columns].T / (norms[rows] * norms[columns].T)
            )
            match_rows, match_columns = np.nonzero(
                (cosines >= threshold) & (rows[:, None] < columns)
            )
            yield rows[match_rows], columns[match_columns]


def _partition_into_tiles(
    nodes: DataFrame, axes: np.ndarray, threshold: float, tile_rows: int
) -> DataFrame:
    """Range-partition the vectors into tiles along the first axis, and add each tile's range of candidate tiles."""

    def project_onto_first_axis(vectors: pa.Array) -> pa.Array:
        return pa.array(np.divide(*_rescale_vectors(vectors, len(axes))) @ axes[:, 0])

    projected = nodes.withColumn(
        "lead", arrow_udf(project_onto_first_axis, "double")("vector")
    )
    ranked = with_prefix_sum(projected, "place", lit(1), ["lead", "node"])
    tiles = ranked.groupBy(floor(col("place") / tile_rows).alias("tile")).agg(
        floor(F.min("lead") * GRID_RESOLUTION).alias("low"),
        floor(F.max("lead") * GRID_RESOLUTION).alias("high"),
        collect_list(struct("node", "copies", "vector")).alias("members"),
    )
    tiles = materialize_with_cleanup(tiles, "tiles")

    # Unit vectors whose cosine similarity meets the threshold are at most this far apart on any axis.
    max_distance = math.ceil(math.sqrt(2 - 2 * threshold) * GRID_RESOLUTION) + 1
    extents = tiles.groupBy("low", "high").agg(
        F.min("tile").alias("first"), F.max("tile").alias("last")
    )
    lows, highs, first_tiles, last_tiles = fields(
        extents.toArrow().sort_by("first"), "low", "high", "first", "last"
    )
    candidate_ranges = pa.table(
        {
            "low": lows,
            "high": highs,
            "first_partner": first_tiles[np.searchsorted(highs + max_distance, lows)],
            "last_partner": last_tiles[
                np.searchsorted(lows, highs + max_distance, "right") - 1
            ],
        }
    )
    tiles_with_ranges = tiles.join(
        broadcast(nodes.sparkSession.createDataFrame(candidate_ranges)), ["low", "high"]
    )
    return tiles_with_ranges.withColumn("family", lit(0))


def _is_valid_vector_row(row_id: Column, vector: Column) -> Column:
    return row_id.isNotNull() & is_finite(vector) & exists(vector, lambda x: x != 0)


def mark_similar_vectors(
    df: DataFrame,
    threshold: float = 0.9,
    tile_rows: int | None = None,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> DataFrame:
    """Mark near-duplicates by linking all vectors whose double-precision cosine similarity is at least ``threshold``.

    Adds ``n_links``, the number of other rows linked directly; ``component_id``, the smallest id in the
    row's connected component; and ``kept``, which is true for the rows with that id.

    A row has no links, and is kept, if its id is null or its vector is null, empty, zero or has a
    null or non-finite element. Shorter vectors are zero-padded. Identical vectors are compared only
    once and linked to each other, including in fully duplicated rows. Empty input gives empty output.

    Args:
        tile_rows: Distinct vectors per tile, by default derived from their dimension. Does not affect the result.
    """
    if not -1 <= threshold <= 1:
        raise ValueError("A cosine lies between -1 and 1.")
    prepare(df.sparkSession)
    join_key = when(_is_valid_vector_row(col(id_col), col(vector_col)), col(vector_col))
    valid_rows = df.select(col(id_col).alias("id"), join_key.alias("vector")).dropna()
    distinct_vectors = valid_rows.groupBy("vector").agg(
        count("*").alias("copies"), F.min("id").alias("first_id")
    )
    indexed_vectors = distinct_vectors.withColumn("node", monotonically_increasing_id())
    nodes, dim = materialize_with_metric(
        indexed_vectors, F.max(size("vector")), "vectors"
    )

    axes = _compute_principal_axes(nodes, dim or 1)
    tiles = _partition_into_tiles(
        nodes, axes, threshold, tile_rows or TILE_COMPONENTS // len(axes) + 1
    )
    matches = compare_tiles(
        tiles, lambda members, split: _linked_pairs(members, split, axes, threshold)
    )
    return join_groups(
        df,
        {"vector": join_key},
        assign_components(nodes, matches),
        id_col,
        "component_id",
    )

"""Tiled pairwise comparison, and clustering of the matches into near-duplicate groups.

A tile is one row holding a bounded list of ``members``. A task compares two tiles and emits, per
member, only a link count and one member it is connected to. Matching pairs never leave the task,
so even a huge near-duplicate group produces no more rows than its tiles have members.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    sequence,
)

from tillwatch.llm.arrays import fields
from tillwatch.llm.components import components, find_connected_components
from tillwatch.llm.frames import left_join_as_struct, materialize_with_metric
from tillwatch.operators.joins import skew_safe_join
from tillwatch.operators.skew import shuffle_partitions

# Takes the concatenated members of two tiles and the size of the first, and yields the indices of linked pairs
# in bounded batches. A tile compared with itself is passed once, and each of its pairs is yielded once.
TileComparator = Callable[
    [pa.StructArray, int], Iterator[tuple[np.ndarray, np.ndarray]]
]


def _compare_tile_pair(pair: pa.Table, comparator: TileComparator) -> pa.Table:
    tiles = [tile.values for tile in pair["members"]]
    members = pa.concat_arrays(tiles)
    nodes, copies = fields(members, "node", "copies")
    partner_is_empty = len(tiles) == 1 and pair["low"][0] != pair["high"][0]
    unique_nodes, roots = np.unique(nodes, return_inverse=True)
    link_counts = np.zeros(len(nodes))
    for left, right in () if partner_is_empty else comparator(members, len(tiles[0])):
        link_counts += np.bincount(left, copies[right], len(nodes)) + np.bincount(
            right, copies[left], len(nodes)
        )
        roots_differ = roots[left] != roots[right]
        root_mapping = np.arange(len(nodes))
        root_mapping.put(
            *find_connected_components(
                roots[left[roots_differ]], roots[right[roots_differ]]
            )
        )
        roots = root_mapping[roots]
    return pa.table(
        {
            "node": nodes,
            "links": link_counts.astype(np.int64),
            "root": unique_nodes[roots],
        }
    ).filter(link_counts > 0)


def compare_tiles(tiles: DataFrame, comparator: TileComparator) -> DataFrame:
    """Compare each ``tile`` with tiles ``first_partner`` through ``last_partner`` of the same ``family``.

    Partner ranges must be symmetric. Each member is a distinct item with a ``node`` id and a ``copies`` count.
    Each output row holds a ``node``, a partial count of its ``links``, and a ``root`` it is connected to.
    """
    with_partners = tiles.withColumn(
        "partner", explode(sequence("first_partner", "last_partner"))
    )
    pairs = with_partners.select(
        "family",
        least("tile", "partner").alias("low"),
        greatest("tile", "partner").alias("high"),
        "members",
    )
    # Tiles are small but expensive to process, so repartition explicitly to stop AQE from coalescing by size.
    repartitioned = pairs.repartition(
        shuffle_partitions(tiles.sparkSession), "family", "low", "high"
    )
    return repartitioned.groupBy("family", "low", "high").applyInArrow(
        lambda pair: _compare_tile_pair(pair, comparator),
        "node long, links long, root long",
    )


def assign_components(nodes: DataFrame, matches: DataFrame) -> DataFrame:
    """Add ``n_links`` and ``group``, the smallest ``first_id`` in the connected component, to each ``node``."""
    aggregated = matches.groupBy("node", "root").agg(F.sum("links").alias("links"))
    edges, num_edges = materialize_with_metric(aggregated, count("*"), "links")

    node_components = components(
        edges.select(col("node").alias("a"), col("root").alias("b")), num_edges
    )
    group_ids = (
        node_components.join(nodes, "node")
        .groupBy("component")
        .agg(F.min("first_id").alias("group"))
    )
    link_counts = edges.groupBy("node").agg(F.sum("links").alias("links"))
    linked_nodes = skew_safe_join(node_components, group_ids, ["component"]).join(
        link_counts, "node"
    )
    return nodes.join(linked_nodes, "node", "left").withColumns(
        {
            "n_links": col("copies") - 1 + coalesce("links", lit(0)),
            "group": coalesce("group", "first_id"),
        }
    )


def join_groups(
    df: DataFrame,
    join_keys: dict[str, Column],
    groups: DataFrame,
    row_id: str,
    group_col: str,
) -> DataFrame:
    """Add ``n_links``, the group id as ``group_col``, and ``kept``. Rows with no match in ``groups`` are singletons."""
    joined, struct_col = left_join_as_struct(
        df,
        join_keys,
        groups.filter(col("n_links") > 0).select(*join_keys, "n_links", "group"),
    )
    group_id = coalesce(col(struct_col)["group"], col(row_id))
    link_count = coalesce(col(struct_col)["n_links"], lit(0))
    return joined.withColumns(
        {
            "n_links": link_count,
            group_col: group_id,
            "kept": group_id.eqNullSafe(col(row_id)),
        }
    ).drop(struct_col)

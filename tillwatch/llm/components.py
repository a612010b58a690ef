"""Connected components of a similarity graph, computed locally within tasks as far as possible."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, pmod, xxhash64

from tillwatch.llm.arrays import fields
from tillwatch.llm.frames import materialize_with_cleanup
from tillwatch.operators.graphs import connected_components

EDGES_PER_TASK_SETTING = "spark.tillwatch.edgesPerTask"
EDGES_PER_TASK = 1_000_000


def find_connected_components(
    src: np.ndarray, dst: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted nodes of an edge list and the smallest node in each node's component."""
    nodes = np.sort(pa.array(np.concatenate([src, dst])).unique())
    src = np.searchsorted(nodes, src)
    dst = np.searchsorted(nodes, dst)
    roots = np.arange(len(nodes))
    while len(src):
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while (roots != (grandparents := roots[roots])).any():
            roots = grandparents
        unmerged = roots[src] != roots[dst]
        src = roots[src[unmerged]]
        dst = roots[dst[unmerged]]
    return nodes, nodes[roots]


def components(edges: DataFrame, edge_count: int) -> DataFrame:
    """Label each ``node`` of the edges (``a``, ``b``) with the smallest node in its ``component``, ignoring self-loops.

    Edges are hashed into partitions of bounded size, regardless of node skew, and each partition is contracted
    to star graphs. The distributed algorithm runs only to merge the stars of multiple partitions.
    """
    num_partitions = (
        edge_count
        // int(edges.sparkSession.conf.get(EDGES_PER_TASK_SETTING, str(EDGES_PER_TASK)))
        + 1
    )
    partitioned_edges = edges.filter(col("a") != col("b")).select(
        "a", "b", pmod(xxhash64("a", "b"), num_partitions).alias("share")
    )
    star_edges = partitioned_edges.groupBy("share").applyInArrow(
        lambda partition: pa.table(
            find_connected_components(*fields(partition, "a", "b")), ["a", "b"]
        ),
        "a long, b long",
    )
    return (
        materialize_with_cleanup(star_edges.toDF("node", "component"), "components")
        if num_partitions == 1
        else connected_components(star_edges)
    )

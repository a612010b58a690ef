"""Graph algorithms built from joins and aggregations. No step collects a node's full adjacency list.

Every iteration is materialized to shared storage, which truncates lineage and survives executor loss.
Undirected graphs are passed as ``edges`` with the columns ``a`` and ``b``.
"""

from __future__ import annotations

from collections import Counter

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    desc,
    greatest,
    inline,
    least,
    lit,
    struct,
    when,
)

from tillwatch.operators.frames import union_by_name
from tillwatch.operators.joins import count_by, skew_safe_join
from tillwatch.runtime import run_in_parallel, materialize, materialize_and_measure


def _to_directed_edges(edges: DataFrame) -> DataFrame:
    """Return every edge in both directions, as ``node`` and ``neighbour``."""
    a, b = col("a"), col("b")
    directions = [
        struct(src.alias("node"), dst.alias("neighbour"))
        for src, dst in ((a, b), (b, a))
    ]
    return edges.select(inline(array(*directions)))


def _large_star(edges: DataFrame) -> DataFrame:
    """Link each node's larger neighbours to the minimum of it and its neighbours. Invariant: ``a > b``."""
    min_neighbours = edges.groupBy(col("a").alias("b")).agg(
        F.min("b").alias("smallest")
    )
    return skew_safe_join(edges, min_neighbours, ["b"], "left").select(
        "a",
        coalesce("smallest", "b").alias("b"),
        col("smallest").isNotNull().alias("moved"),
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to its minimum neighbour."""
    min_neighbours = edges.groupBy("a").agg(F.min("b").alias("smallest"))
    is_min_neighbour = col("b") == col("smallest")
    return (
        skew_safe_join(edges, min_neighbours, ["a"])
        .groupBy(
            when(is_min_neighbour, col("a")).otherwise(col("b")).alias("a"),
            col("smallest").alias("b"),
        )
        .agg(bool_or(col("moved") | ~is_min_neighbour).alias("moved"))
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each non-isolated ``node`` with its ``component``, identified by the component's smallest node.

    Alternates large-star and small-star steps (Kiveris et al., 2014). Chains halve in length with
    every iteration, and the number of edges never grows.
    """
    oriented_edges = edges.select(
        greatest("a", "b").alias("a"), least("a", "b").alias("b")
    )
    star_edges, num_changed = materialize_and_measure(
        oriented_edges.filter(col("a") != col("b")), count("*")
    )
    while num_changed:
        star_edges, num_changed = materialize_and_measure(
            _small_star(_large_star(star_edges)), count_if("moved")
        )
    members = star_edges.select(col("a").alias("node"), col("b").alias("component"))
    return members.unionByName(members.withColumn("node", col("component")).distinct())


def _relax_edges(distances: DataFrame, weighted_edges: DataFrame) -> DataFrame:
    """Relax the outgoing edges of the nodes that improved in the previous iteration."""
    reached = skew_safe_join(
        weighted_edges, distances.filter("improved"), ["node"]
    ).select(
        col("neighbour").alias("node"),
        (col("distance") + col("length")).alias("distance"),
        "source",
    )
    candidates = union_by_name(
        [
            distances.withColumn("improved", lit(False)),
            reached.withColumn("improved", lit(True)),
        ]
    )
    best_candidate = F.min(struct("distance", "source", "improved"))
    return (
        candidates.groupBy("node")
        .agg(best_candidate.alias("winner"))
        .select("node", "winner.*")
    )


def _double_pointers(shortcuts: DataFrame) -> DataFrame:
    """Run one pointer-doubling step, extending each shortcut edge with the next one along its chain."""
    next_shortcuts = shortcuts.select(
        col("node").alias("neighbour"), struct(*shortcuts.columns).alias("onward")
    )
    return (
        shortcuts.join(next_shortcuts, "neighbour")
        .filter(col("onward.first_step") != col("last_step"))
        .select(
            "node",
            "first_step",
            "onward.last_step",
            "onward.neighbour",
            (col("length") + col("onward.length")).alias("length"),
        )
    )


def nearest_sources(edges: DataFrame, seeds: DataFrame) -> DataFrame:
    """Return each reachable ``node`` with its ``distance`` from the nearest seed and that seed's
    ``source``. Ties go to the smallest ``source``. ``seeds`` has the columns ``node`` and ``source``.

    A plain breadth-first search needs one iteration per edge of the longest chain. Here, nodes of
    degree two also get shortcut edges that double in length every iteration (pointer doubling), so
    a chain takes logarithmically many iterations, each of which adds two rows per chain node.
    """
    directed_edges = materialize(
        _to_directed_edges(edges).filter(col("node") != col("neighbour")).distinct()
    )
    unit_edges = directed_edges.withColumn("length", lit(1).cast("long"))
    chain_nodes = (
        count_by(directed_edges, ["node"], "degree")
        .filter(col("degree") == 2)
        .select("node")
    )
    initial_shortcuts = skew_safe_join(unit_edges, chain_nodes, ["node"]).withColumns(
        {"first_step": col("neighbour"), "last_step": col("node")}
    )
    initial_distances = seeds.groupBy("node").agg(
        lit(0).cast("long").alias("distance"),
        F.min("source").alias("source"),
        lit(True).alias("improved"),
    )

    def materialize_iteration(
        distances: DataFrame, shortcuts: DataFrame | None
    ) -> list[tuple]:
        return run_in_parallel(
            edges.sparkSession,
            lambda: materialize_and_measure(distances, count_if("improved")),
            lambda: (
                (None, 0)
                if shortcuts is None
                else materialize_and_measure(shortcuts, count("*"))
            ),
        )

    (distances, num_improved), (shortcuts, num_shortcuts) = materialize_iteration(
        initial_distances, initial_shortcuts
    )
    edge_dfs, shortcut_length = [unit_edges], 1
    while num_improved:
        # On a chain, the shortcut count exceeds the shortcut length unless the shortcuts wrap around a cycle.
        doubled_shortcuts = (
            _double_pointers(shortcuts) if num_shortcuts > shortcut_length else None
        )
        (distances, num_improved), (shortcuts, num_shortcuts) = materialize_iteration(
            _relax_edges(distances, union_by_name(edge_dfs)), doubled_shortcuts
        )
        if num_shortcuts:
            edge_dfs.append(shortcuts.select(*unit_edges.columns))
            shortcut_length *= 2
    return distances.select("node", "distance", "source")


def _update_core_estimates(
    estimates: DataFrame, directed_edges: DataFrame
) -> DataFrame:
    """Set each node's core estimate to the h-index of its neighbours' estimates.

    Neighbours are pre-aggregated by estimate, so window partitions stay small even for high-degree nodes.
    """
    neighbour_estimates = skew_safe_join(
        directed_edges,
        estimates.select(col("node").alias("neighbour"), "core"),
        ["neighbour"],
    )
    cumulative_neighbours = F.sum("neighbours").over(
        Window.partitionBy("node").orderBy(desc("core"))
    )
    return (
        count_by(neighbour_estimates, ["node", "core"], "neighbours")
        .withColumn("supported", least("core", cumulative_neighbours))
        .groupBy("node")
        .agg(F.sum("neighbours").alias("degree"), F.max("supported").alias("core"))
    )


def _count_nodes_per_core(estimates: DataFrame) -> Counter[int]:
    """Return the number of nodes per core estimate.

    Safe to collect: no estimate exceeds its node's degree, so m edges allow at most 2 * sqrt(m) distinct values.
    """
    return Counter(dict(count_by(estimates, ["core"], "nodes").collect()))


def _induced_subgraph(directed_edges: DataFrame, nodes: DataFrame) -> DataFrame:
    for endpoint in ("node", "neighbour"):
        directed_edges = skew_safe_join(
            directed_edges,
            nodes.select(col("node").alias(endpoint)),
            [endpoint],
            "left_semi",
        )
    return directed_edges


def core_numbers(edges: DataFrame) -> DataFrame:
    """Return each ``node`` with its ``degree`` and exact ``core`` number. Edges must be distinct.

    A node's estimate starts at its degree and is repeatedly set to the largest k such that k of its
    neighbours have an estimate of at least k (Montresor et al., 2013). Each iteration runs two such
    updates, which share one shuffle of the edges.

    Estimates never increase. If none dropped below some floor in an iteration, those up to the floor
    have converged and cannot support a higher estimate. Converged nodes are pruned whenever they make
    up at least half of the graph, so the many late iterations shuffle only the unconverged subgraph.
    """
    directed_edges = materialize(_to_directed_edges(edges))
    core = col("core")
    estimates = count_by(directed_edges, ["node"], "degree").withColumn(
        "core", col("degree")
    )
    converged_dfs, floor, prev_counts = [], 1, _count_nodes_per_core(estimates)
    while prev_counts:
        updated_estimates = _update_core_estimates(
            _update_core_estimates(estimates, directed_edges), directed_edges
        )
        estimates = materialize(
            updated_estimates.withColumn("core", greatest(core, lit(floor)))
        )
        new_counts = _count_nodes_per_core(estimates)
        # A node whose neighbours were all pruned produces no row, so count it at the floor.
        new_counts[floor] += prev_counts.total() - new_counts.total()
        if new_counts == prev_counts:
            break
        floor, prev_counts = min(new_counts - prev_counts), new_counts
        unconverged_counts = Counter(
            {
                estimate: num_nodes
                for estimate, num_nodes in new_counts.items()
                if estimate > floor
            }
        )
        if 2 * unconverged_counts.total() <= new_counts.total():
            converged_dfs.append(estimates.withColumn("core", least(core, lit(floor))))
            estimates = estimates.filter(core > floor)
            prev_counts = unconverged_counts
            directed_edges = materialize(_induced_subgraph(directed_edges, estimates))
    return (
        union_by_name([*converged_dfs, estimates])
        .groupBy("node")
        .agg(F.max("degree").alias("degree"), F.max(core).alias("core"))
    )

"""Compare the graph algorithms with pure-Python references on topologies that stress each algorithm."""

from __future__ import annotations

import random
from collections import defaultdict
from itertools import combinations, pairwise
from unittest.mock import patch

import pytest

from tests.helpers import make_df, collect_tuples, count_shuffled_rows
from tillwatch.operators import graphs
from tillwatch.schemas import LONG, schema_of

CHAIN = list(pairwise(range(150)))
CYCLE = [*pairwise(range(200, 209)), (208, 200)]
UNREACHABLE_CYCLE = [(210, 211), (211, 212), (212, 210)]
STAR = [(399, leaf) for leaf in range(300, 399)]
RANDOM_EDGES = [
    tuple(random.Random(n).choices(range(400, 440), k=2)) for n in range(60)
]
EDGES = CHAIN + CYCLE + UNREACHABLE_CYCLE + STAR + RANDOM_EDGES + CHAIN[:3]


def make_edges_df(spark, edges):
    return make_df(
        spark, [{"a": a, "b": b} for a, b in edges], schema_of(a=LONG, b=LONG)
    )


def build_adjacency(edges):
    adjacency = defaultdict(set)
    for a, b in edges:
        if a != b:
            adjacency[a].add(b)
            adjacency[b].add(a)
    return adjacency


def breadth_first_search(adjacency, sources):
    visited = frontier = {node: (0, source) for node, source in sources.items()}
    while frontier:
        candidates = defaultdict(list)
        for node, (distance, source) in frontier.items():
            for neighbour in adjacency[node] - visited.keys():
                candidates[neighbour].append((distance + 1, source))
        frontier = {
            node: min(node_candidates) for node, node_candidates in candidates.items()
        }
        visited = visited | frontier
    return visited


def reference_core_numbers(edges):
    remaining = build_adjacency(edges)
    degrees = {node: len(neighbours) for node, neighbours in remaining.items()}
    cores = {}
    level = 0
    while remaining:
        node = min(remaining, key=lambda candidate: len(remaining[candidate]))
        cores[node] = level = max(level, len(remaining[node]))
        for neighbour in remaining.pop(node):
            remaining[neighbour].remove(node)
    return {node: (degrees[node], core) for node, core in cores.items()}


@pytest.fixture
def passes():
    with patch.object(
        graphs, "materialize_and_measure", wraps=graphs.materialize_and_measure
    ) as spy:
        yield spy


def test_connected_components_converge_in_few_iterations_on_long_chain(spark, passes):
    adjacency = build_adjacency(EDGES)
    expected = {
        node: min(breadth_first_search(adjacency, {node: node}))
        for node in list(adjacency)
    }
    assert sorted(
        collect_tuples(graphs.connected_components(make_edges_df(spark, EDGES)))
    ) == sorted(expected.items())
    assert passes.call_count <= 12


def test_nearest_sources_converge_in_few_iterations_on_long_chain(spark, passes):
    sources = {0: 9, 20: 4, 200: 7, 204: 1, 300: 3, 400: 2, 401: 1, 999: 5}
    rows = [{"node": node, "source": source} for node, source in sources.items()]
    result_df = graphs.nearest_sources(
        make_edges_df(spark, EDGES),
        make_df(spark, rows, schema_of(node=LONG, source=LONG)),
    )
    assert {
        node: tuple(rest) for node, *rest in collect_tuples(result_df)
    } == breadth_first_search(build_adjacency(EDGES), sources)
    assert passes.call_count <= 25


def test_core_numbers_of_clique_with_tail(spark):
    edges = [
        *combinations(range(5), 2),
        *pairwise(range(4, 9)),
        *CYCLE,
        *STAR,
        (200, 0),
    ]
    result_df = graphs.core_numbers(make_edges_df(spark, edges))
    assert {
        node: tuple(rest) for node, *rest in collect_tuples(result_df)
    } == reference_core_numbers(edges)


def test_core_numbers_of_graph_that_converges_level_by_level(spark):
    leaf_edges = [(1000, leaf) for leaf in range(1001, 1200)]
    ring_edges = [*pairwise(range(100, 160)), (159, 100)]
    triangle_strip_edges = [(a, b) for a in range(20, 40) for b in (a + 1, a + 2)]
    edges = [
        *combinations(range(6), 2),
        *leaf_edges,
        *ring_edges,
        *triangle_strip_edges,
        (0, 20),
        (1, 20),
        (0, 100),
    ]
    result_df = graphs.core_numbers(make_edges_df(spark, edges))
    assert sorted(collect_tuples(result_df)) == sorted(
        (node, *rest) for node, rest in reference_core_numbers(edges).items()
    )


def test_later_iterations_do_not_shuffle_converged_nodes(spark):
    leaf_edges = [(0, leaf) for leaf in range(100, 2100)]

    def measure_shuffle(tail_length):
        edges_df = make_edges_df(
            spark,
            [
                *combinations(range(3), 2),
                *leaf_edges,
                *pairwise(range(2, 3 + tail_length)),
            ],
        )
        return count_shuffled_rows(
            spark, lambda: graphs.core_numbers(edges_df).collect()
        )

    assert 0 < measure_shuffle(10) - measure_shuffle(2) < len(leaf_edges)

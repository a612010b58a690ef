"""Tiled cosine similarity and the threshold algorithm must match brute-force all-pairs scoring."""

from __future__ import annotations

import math

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from hypothesis.extra.numpy import arrays
from pyspark.sql.functions import col

from tests.helpers import assert_same_rows, collect_tuples
from tests.llm.corpus import (
    collect_and_check_passthrough,
    brute_force_duplicate_groups,
    table,
)
from tillwatch.llm.embedding_dedup import mark_similar_vectors
from tillwatch.llm.threshold_search import quantize, search_shard, top_inner_products

VECTORS_SCHEMA = "vec_id long, embedding array<double>"


def vectors(seed):
    """Generate vectors clustered along a few dominant axes, with many cosines near 0.9, plus edge-case rows."""
    rng = np.random.default_rng(seed)
    centroids = rng.normal(size=(12, 16)) / np.arange(1, 17)
    points = (
        centroids[rng.integers(0, 12, 200)] + rng.normal(size=(200, 16)) * 0.09
    ).tolist()
    first = points[0]
    edge_cases = [
        None,
        [],
        [0.0] * 16,
        [None, *first[1:]],
        [math.nan, *first[1:]],
        [-math.inf, *first[1:]],
        first[:12],
    ]
    scaled = [[x * factor for x in first] for factor in (1, 1, 3, -1, 1e-200, 1e200)]
    return [*enumerate([*points, *edge_cases, *scaled]), (None, first), (5, points[5])]


def is_finite(vector):
    return vector is not None and all(
        x is not None and math.isfinite(x) for x in vector
    )


@pytest.mark.parametrize("tile_rows", [None, 16], ids=["one tile", "many tiles"])
def test_links_and_components_match_brute_force(spark, tile_rows):
    rows = vectors(tile_rows)
    unit_vectors = [
        (n, [x / math.hypot(*v) for x in v] if is_finite(v) and any(v) else [])
        for n, v in rows
    ]
    expected = brute_force_duplicate_groups(
        unit_vectors, lambda a, b: sum(x * y for x, y in zip(a, b)) >= 0.9
    )

    marked_rows = collect_and_check_passthrough(
        mark_similar_vectors(table(spark, rows, VECTORS_SCHEMA), tile_rows=tile_rows)
    )
    assert_same_rows(
        [
            (row["vec_id"], row["n_links"], row["component_id"], row["kept"])
            for row in marked_rows
        ],
        expected,
    )


def test_cosine_threshold_uses_double_precision(spark):
    boundary_vectors = [
        [cosine, sign * math.sqrt(1 - cosine**2)]
        for cosine, sign in ((0.9 + 1e-12, 1), (0.9 - 1e-12, -1))
    ]
    marked_df = mark_similar_vectors(
        table(spark, enumerate([[1.0, 0.0], *boundary_vectors]), VECTORS_SCHEMA)
    )
    assert sorted(collect_tuples(marked_df.select("vec_id", "component_id"))) == [
        (0, 0),
        (1, 0),
        (2, 2),
    ]


@pytest.mark.parametrize(("k", "shard_rows"), [(5, 8192), (5, 30), (300, 100)])
def test_top_k_scores_match_brute_force(spark, k, shard_rows):
    rows = [*vectors(k), (300, [1e6] * 16), (301, [1e6] * 15)]
    valid_rows = [
        (n, v)
        for n, v in rows
        if n is not None and is_finite(v) and sum(map(abs, v)) < 1e9
    ]
    quantized_rows = {(n, tuple(math.floor(256 * x) for x in v)) for n, v in valid_rows}
    expected = []
    for query_id, query in (row for row in quantized_rows if row[0] % 5 == 0):
        ranked = sorted(
            (-sum(x * y for x, y in zip(query, v)), n)
            for n, v in quantized_rows
            if n != query_id
        )
        expected += [
            (query_id, rank, n, -score) for rank, (score, n) in enumerate(ranked[:k], 1)
        ]

    corpus_df = table(spark, rows, VECTORS_SCHEMA).withColumn(
        "embedding", quantize(col("embedding"))
    )
    result_df = top_inner_products(
        corpus_df.filter("vec_id % 5 = 0"), corpus_df, k, shard_rows, block_queries=20
    )
    assert_same_rows(collect_tuples(result_df), expected)


@settings(deadline=None)
@given(
    arrays(
        np.int64,
        st.tuples(st.integers(1, 40), st.integers(1, 4)),
        elements=st.integers(-3, 3),
    )
)
def test_early_termination_is_exact_even_with_ties(embeddings):
    ids = np.arange(len(embeddings))
    query_indices, row_indices, scores, _ = search_shard(
        embeddings, ids, embeddings, ids, 3
    )
    for n in ids:
        expected = sorted(
            (-int(embeddings[n] @ embeddings[other]), other)
            for other in ids
            if other != n
        )[:3]
        assert (
            sorted(zip(-scores[query_indices == n], row_indices[query_indices == n]))
            == expected
        )


def test_search_terminates_early_on_correlated_dimensions():
    rng = np.random.default_rng(0)
    embeddings = rng.integers(0, 10_000, (5000, 1)) + rng.integers(0, 20, (5000, 8))
    *_, depth = search_shard(
        rng.integers(1, 9, (10, 8)), np.full(10, -1), embeddings, np.arange(5000), 5
    )
    assert depth < 50


def test_empty_input_returns_no_rows(spark):
    empty_df = table(spark, [], VECTORS_SCHEMA)
    single_row_df = table(spark, [(1, [1.0])], VECTORS_SCHEMA)
    assert collect_and_check_passthrough(mark_similar_vectors(empty_df)) == []
    assert (
        collect_tuples(top_inner_products(empty_df, single_row_df))
        == collect_tuples(top_inner_products(single_row_df, empty_df))
        == []
    )

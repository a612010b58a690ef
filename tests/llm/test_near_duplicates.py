"""Test that the LSH forest finds the same near-duplicate pairs as a brute-force all-pairs comparison."""

from __future__ import annotations

import random
from unittest.mock import patch

import numpy as np
import pytest

from tests.helpers import assert_same_rows, session_settings
from tests.llm.corpus import (
    collect_and_check_passthrough,
    documents,
    apply_random_edits,
    brute_force_duplicate_groups,
    random_text,
    make_corpus_with_duplicates,
)
from tillwatch.llm import jaccard_join
from tillwatch.llm.components import EDGES_PER_TASK_SETTING
from tillwatch.llm.jaccard_join import drop_near_duplicates, mark_near_duplicates
from tillwatch.llm.lsh_forest import LSHForest


def shingles(text):
    words = tuple((text or "").encode().split())
    return {
        words[start : start + 5] for start in range(max(len(words) - 4, bool(words)))
    }


def expected_groups(corpus):
    shingle_sets = [(doc_id, shingles(text)) for doc_id, text in corpus]
    return brute_force_duplicate_groups(
        shingle_sets, lambda a, b: a and 9 * len(a & b) >= 4 * (len(a) + len(b))
    )


@pytest.mark.parametrize(
    ("tile_docs", "edges"),
    [(512, "1000000"), (6, "50")],
    ids=["undivided", "finely divided"],
)
def test_link_counts_and_groups_match_brute_force(spark, tile_docs, edges):
    threshold_boundary_rows = [
        (600, "q r s t u v w x"),
        (601, "q r s t u v w x y"),
        (602, "q r s t u v w"),
    ]
    corpus = make_corpus_with_duplicates(tile_docs) + threshold_boundary_rows
    with session_settings(spark, {EDGES_PER_TASK_SETTING: edges}):
        rows = collect_and_check_passthrough(
            mark_near_duplicates(documents(spark, corpus), tile_docs=tile_docs)
        )
    actual = [
        (row["doc_id"], row["n_links"], row["class_id"], row["kept"]) for row in rows
    ]
    assert_same_rows(actual, expected_groups(corpus))
    assert {(601, 1, 600, False), (602, 0, 602, True)} <= set(actual)


def test_dense_cluster_is_counted_without_pairwise_comparison(spark):
    rng, num_docs = random.Random(0), 1500
    original = random_text(rng, 200)
    cluster_rows = [
        (n, f"{apply_random_edits(rng, original, 1)} {n}") for n in range(num_docs)
    ]
    with patch.object(jaccard_join, "_linked_pairs", lambda *_, **__: []):
        rows = collect_and_check_passthrough(
            mark_near_duplicates(documents(spark, cluster_rows))
        )
    assert [(row["n_links"], row["class_id"]) for row in rows] == [
        (num_docs - 1, 0)
    ] * num_docs


def test_keeps_one_unmodified_row_per_duplicate_group(spark):
    corpus = [
        (3, "same text"),
        *[(2, "same  text")] * 2,
        (4, "other"),
        (5, None),
        (6, None),
        (None, "other"),
    ]
    docs = documents(spark, corpus)
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    actual = [
        (row["doc_id"], row["kept"])
        for row in collect_and_check_passthrough(deduplicated_df)
    ]
    assert_same_rows(actual, [(n, "extra") for n in (2, 4, 5, 6, None)])


def test_empty_input_returns_no_rows(spark):
    assert (
        collect_and_check_passthrough(mark_near_duplicates(documents(spark, []))) == []
    )


@pytest.mark.parametrize("recall", [0.5, 0.9, 0.99])
def test_uses_longest_prefix_that_meets_target_recall(recall):
    forest = LSHForest(trees=4, depth=12)
    num_pairs = 400
    hashes = np.random.default_rng(0).integers(-(2**63), 2**63, (num_pairs, 100))
    # Sets 2n and 2n + 1 share 80 of the 100 shingles in their union (Jaccard similarity 0.8).
    shingle_sets = np.hstack([hashes[:, :90], hashes[:, 10:]]).ravel()
    signatures = forest.signatures(shingle_sets, 90 * np.arange(2 * num_pairs + 1))
    candidate_mask = forest.candidates(
        signatures, np.triu(np.ones((2 * num_pairs,) * 2, bool), 1), 0.8, recall
    )

    measured_recall = candidate_mask[::2, 1::2].diagonal().mean()
    prefix_length = forest.shortest_prefix(0.8, recall)
    assert (
        forest.recall(0.8, prefix_length + 1)
        < recall
        <= forest.recall(0.8, prefix_length)
    )
    assert measured_recall == pytest.approx(forest.recall(0.8, prefix_length), abs=0.06)
    assert candidate_mask.mean() < 0.02

"""Word- and byte-level substring deduplication must match a brute-force sliding-window reference."""

from __future__ import annotations

import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import (
    collect_and_check_passthrough,
    documents,
    random_text,
    brute_force_removal_masks,
    make_corpus_with_duplicates,
    mask_to_spans,
)
from tillwatch.llm.arrays import lengths_to_offsets
from tillwatch.llm.fm_index import FMIndex, WaveletTree
from tillwatch.llm.passages import (
    BLOCK_BYTES,
    WindowConfig,
    find_shared_passages,
    prepare_texts,
)
from tillwatch.llm.substring_dedup import remove_repeated_words
from tillwatch.llm.suffix_dedup import remove_repeated_bytes


def encode_utf8(row):
    return (row["text"] or "").encode()


@pytest.mark.parametrize(
    ("width", "shard_words"), [(50, 500_000), (50, 8000), (3, 20_000)]
)
def test_word_dedup_matches_brute_force(spark, width, shard_words):
    corpus = make_corpus_with_duplicates(width + shard_words)
    rows = collect_and_check_passthrough(
        remove_repeated_words(documents(spark, corpus), width, shard_words)
    )
    assert len(rows) == len(corpus)

    tokenized_docs = [(row["doc_id"], tuple(encode_utf8(row).split())) for row in rows]
    for row, (_, words), mask in zip(
        rows, tokenized_docs, brute_force_removal_masks(tokenized_docs, width)
    ):
        assert (row["n_words"], row["n_removed"], row["removed_spans"]) == (
            len(words),
            sum(mask),
            mask_to_spans(mask),
        )
        assert row["kept_text"].encode() == b" ".join(
            word for word, is_removed in zip(words, mask) if not is_removed
        )


@pytest.mark.parametrize(
    ("width", "block_bytes"), [(50, 1 << 19), (50, 4000), (13, 30_000)]
)
def test_byte_dedup_matches_brute_force(spark, width, block_bytes):
    corpus = make_corpus_with_duplicates(width + block_bytes)
    rows = collect_and_check_passthrough(
        remove_repeated_bytes(documents(spark, corpus), width, block_bytes)
    )
    assert len(rows) == len(corpus)

    for row, mask in zip(
        rows,
        brute_force_removal_masks(
            [(row["doc_id"], encode_utf8(row)) for row in rows], width
        ),
    ):
        assert (row["n_bytes"], row["n_removed"]) == (len(mask), sum(mask))
        assert row["removed_spans"] == mask_to_spans(mask)
        assert row["kept_bytes"] == bytes(
            byte for byte, is_removed in zip(encode_utf8(row), mask) if not is_removed
        )


@pytest.mark.parametrize("remove", [remove_repeated_words, remove_repeated_bytes])
@pytest.mark.parametrize(
    "rows", [[], [(1, None), (2, ""), (3, "short")]], ids=["no rows", "no windows"]
)
def test_removes_nothing_from_empty_or_short_input(spark, remove, rows):
    assert [
        row["n_removed"]
        for row in collect_and_check_passthrough(remove(documents(spark, rows)))
    ] == [0] * len(rows)


def make_skewed_corpus():
    """Return one document plus a copy with a higher ID, whose row is duplicated enough to fill two blocks."""
    text = random_text(random.Random(0), 1000)
    return [(1, text), *[(2, text)] * (2 * BLOCK_BYTES // len(text))]


def test_duplicate_rows_exceeding_block_size_are_searched_once(spark):
    passages_df, word_count = find_shared_passages(
        prepare_texts(documents(spark, make_skewed_corpus()), "doc_id", "text"),
        WindowConfig(50, 25, True),
    )
    assert (
        sorted(row.doc for row in passages_df.collect()) == [1, 2]
        and word_count == 2000
    )


@pytest.mark.parametrize(
    ("remove", "size"),
    [(remove_repeated_words, "n_words"), (remove_repeated_bytes, "n_bytes")],
)
def test_skewed_corpus_returns_a_result_for_every_duplicate_row(spark, remove, size):
    rows = collect_and_check_passthrough(remove(documents(spark, make_skewed_corpus())))
    assert len(rows) == len(make_skewed_corpus())
    assert all(
        row["n_removed"] == (row[size] if row["doc_id"] == 2 else 0) for row in rows
    )


@settings(deadline=None)
@given(
    st.lists(st.text("abc", min_size=1, max_size=25), min_size=1, max_size=6),
    st.integers(1, 9),
)
def test_matching_statistics_are_the_longest_matches_in_earlier_passages(
    passages, max_match_length
):
    symbols = np.unique(list("".join(passages)), return_inverse=True)[1] + 1
    lengths = np.array([len(passage) for passage in passages])
    ranks = np.arange(len(passages))
    offsets = lengths_to_offsets(lengths)
    index = FMIndex(
        np.insert(symbols, offsets[1:], 0),
        np.repeat(ranks, lengths + 1),
        max_match_length,
    )

    expected = [
        max(
            n
            for n in range(min(max_match_length, len(passage) - start) + 1)
            if passage[start : start + n] in " ".join(passages[:rank])
        )
        for rank, passage in enumerate(passages)
        for start in range(len(passage))
    ]
    assert (
        index.matching_statistics(symbols, offsets[:-1], offsets[1:], ranks).tolist()
        == expected
    )


def test_wavelet_tree_rank_is_correct_and_size_is_near_entropy():
    rng = np.random.default_rng(0)
    _, symbols, counts = np.unique(
        rng.zipf(1.6, 20_000), return_inverse=True, return_counts=True
    )
    tree = WaveletTree(symbols, lengths_to_offsets(counts))
    query_symbols = rng.integers(0, len(counts), 200)
    positions = rng.integers(0, len(symbols) + 1, (1, 200))
    assert tree.rank(query_symbols, positions)[0].tolist() == [
        (symbols[:n] == c).sum() for c, n in zip(query_symbols, positions[0])
    ]

    entropy = -(counts * np.log2(counts / len(symbols))).sum()
    assert (
        64 * len(tree.words)
        < entropy + 2 * len(symbols)
        < len(symbols) * np.log2(len(counts))
    )

"""Test that code lengths match a reference PPM coder and distinguish synthetic languages."""

from __future__ import annotations

import math
import random
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import collect_and_check_passthrough, documents, random_text
from tillwatch.llm.language import identify_language, train_language_model

SYLLABLES = {"aa": "ka lo mi ne pu", "bb": "ka lo sch ü ing", "cc": "жи да ne ло"}
RNG = random.Random(0)
TRAINING_ROWS = [
    (n, random_text(RNG, 40, SYLLABLES[lang]), lang)
    for n in range(30)
    for lang in SYLLABLES
]
EDGE_CASE_ROWS = [(None, None, "aa"), (1, "", "dd"), (2, "zzz", None), TRAINING_ROWS[0]]


@pytest.fixture(scope="module")
def model(spark):
    return train_language_model(documents(spark, TRAINING_ROWS + EDGE_CASE_ROWS))


def reference_bits(training_texts, text, order=3):
    def get_context_byte_pairs(input_text):
        padded = b"\xff" * order + input_text.encode()
        return [(padded[n - order : n], padded[n]) for n in range(order, len(padded))]

    counts_by_context = defaultdict(Counter)
    for context, byte in (
        pair
        for training_text in training_texts
        for pair in get_context_byte_pairs(training_text)
    ):
        for start in range(order + 1):
            counts_by_context[context[start:]][byte] += 1

    def compute_code_length(context, byte):
        bits, excluded = 0.0, set()
        for counts in filter(
            None, (counts_by_context[context[start:]] for start in range(order + 1))
        ):
            total = sum(
                n for symbol, n in counts.items() if symbol not in excluded
            ) + len(counts)
            if byte in counts:
                return bits + math.log2(total / counts[byte])
            bits, excluded = bits + math.log2(total / len(counts)), excluded | set(
                counts
            )
        return bits + math.log2(256 - len(excluded))

    return sum(compute_code_length(*pair) for pair in get_context_byte_pairs(text))


def test_code_lengths_match_reference_ppm_coder(model):
    texts = ["", "k", "kalo schü", "жиda? never seen 😀", "", random_text(RNG, 200)]
    expected = [
        [
            reference_bits(
                [
                    training_text or ""
                    for _, training_text, lang in TRAINING_ROWS + EDGE_CASE_ROWS
                    if lang == name
                ],
                text,
            )
            for name in SYLLABLES
        ]
        for text in texts
    ]
    assert model.code_lengths(pa.array(texts)) == pytest.approx(np.array(expected))


@pytest.mark.parametrize("max_grams", [10**6, 200], ids=["whole trees", "pruned trees"])
def test_next_byte_probabilities_sum_to_one(spark, max_grams):
    model = train_language_model(documents(spark, TRAINING_ROWS), max_grams=max_grams)
    assert (
        sum(len(level.grams) for tree in model.trees.values() for level in tree)
        <= max_grams
    )
    for prefix in (b"", b"ka", b"kalo s", b"???"):
        bits = model.code_lengths(
            pa.array([prefix, *(prefix + bytes([byte]) for byte in range(256))])
        )
        assert np.exp2(bits[0] - bits[1:]).sum(axis=0) == pytest.approx(1)


def test_classifies_unseen_texts_and_marks_letterless_texts_undetermined(spark, model):
    unseen_rows = [
        (num_words, random_text(RNG, num_words, SYLLABLES[lang]), lang)
        for num_words in (8, 30, 200_000)
        for lang in SYLLABLES
    ]
    letterless_rows = [(None, text, "und") for text in (None, None, "", " 12 … 😀")]
    rows = collect_and_check_passthrough(
        identify_language(documents(spark, unseen_rows + letterless_rows), model)
    )
    assert len(rows) == len(unseen_rows + letterless_rows)
    for row in rows:
        assert (row["lang_pred"], round(row["score"])) == (
            row["lang"],
            row["lang"] != "und",
        )


def test_ties_are_broken_alphabetically(spark):
    docs = documents(spark, [(1, "same", "zz"), (2, "same", "yy")])
    rows = collect_and_check_passthrough(
        identify_language(docs, train_language_model(docs))
    )
    assert {(row["lang_pred"], row["score"]) for row in rows} == {("yy", 0.5)}


def test_model_trained_on_empty_input_predicts_undetermined(spark):
    empty_docs = documents(spark, [])
    empty_model = train_language_model(empty_docs)
    assert (
        collect_and_check_passthrough(identify_language(empty_docs, empty_model)) == []
    )
    (row,) = collect_and_check_passthrough(
        identify_language(documents(spark, [(1, "a")]), empty_model)
    )
    assert row["lang_pred"] == "und"

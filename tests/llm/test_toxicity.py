"""Tests for toxicity detection on plain and obfuscated insults. All texts and obfuscations are synthetic."""

from __future__ import annotations

import random
from itertools import product

import pyarrow as pa
import pytest

from tests.llm.corpus import (
    collect_and_check_passthrough,
    documents,
    random_text,
    table,
)
from tillwatch.llm import deobfuscation
from tillwatch.llm.deobfuscation import deobfuscate_text
from tillwatch.llm.toxicity import drop_toxic, score_toxicity, train_toxicity_model

OBFUSCATIONS = {
    "idiot": [
        "IDIOT",
        "1d10t",
        "!d!0t",
        "i d i o t",
        "i.d.1.o.t",
        "idiiiiiot",
        "id-iot",
        "idiot$$$",
    ],
    "loser": ["l0$3r", "1oser", "l o s e r", "l000ser", "loooooserrrr"],
    "fool": ["f00l", "fooooool", "f_o_o_l"],
}
LABELS_SCHEMA = "doc_id long, toxic int"
RNG = random.Random(0)


def surround_with_filler(*words):
    return " ".join(f"{random_text(RNG, 10)} kalo {word} kalo" for word in words)


@pytest.fixture(scope="module")
def model(spark):
    texts = [
        (
            surround_with_filler(*RNG.choices(list(OBFUSCATIONS), k=1 + n % 3))
            if n % 4 == 0
            else random_text(RNG, 30)
        )
        for n in range(400)
    ]
    labels = [*((n, int(n % 4 == 0)) for n in range(410)), (None, 1), (1, None), (0, 1)]
    docs_df = documents(
        spark, [*enumerate([*texts, None, ""]), (None, "no id"), (0, texts[0])]
    )
    return train_toxicity_model(
        docs_df, table(spark, labels, LABELS_SCHEMA), max_examples=350
    )


def test_restores_obfuscated_words_and_preserves_plain_words(spark, model):
    expected = {
        variant: word for word, variants in OBFUSCATIONS.items() for variant in variants
    }
    expected |= {
        None: "",
        "": "",
        "Kalo, 2024: 字é!": "kalo 字é",
        "Unseen bookkeeper": "unseen bookkeeper",
    }
    rows = collect_and_check_passthrough(
        deobfuscate_text(documents(spark, enumerate(expected)), model.restorer)
    )
    assert {row["text"]: " ".join(row["restored"].split()) for row in rows} == expected


@pytest.mark.parametrize("stretch", ["1d!0t", "k4-l0", "m1.n3", "z7_u", "$1+0"])
def test_viterbi_finds_minimum_cost_decoding(model, stretch):
    restorer = model.restorer

    def get_candidates(character):
        if character in deobfuscation.LOOKALIKES:
            letters = [
                (letter, deobfuscation.LOOKALIKE_COST)
                for letter in deobfuscation.LOOKALIKES[character]
            ]
            return [*letters, (" ", deobfuscation.LITERAL_SYMBOL_COST)]
        if character in deobfuscation.SEPARATORS:
            return [
                ("", deobfuscation.SEPARATOR_SKIP_COST),
                (" ", deobfuscation.SEPARATOR_AS_SPACE_COST),
            ]
        return [(character, 0)]

    def word_cost(word):
        symbols = [0, 0, 0, *(ord(letter) - 96 for letter in word), 0]
        return sum(
            restorer.costs.reshape([32] * 4)[tuple(symbols[n : n + 4])]
            for n in range(len(word) + 1)
        )

    def score_path(path):
        words = "".join(letter for letter, _ in path).split()
        return sum(cost for _, cost in path) + sum(map(word_cost, words)), " ".join(
            words
        )

    assert (
        restorer.decode(stretch)
        == min(map(score_path, product(*map(get_candidates, stretch))))[1]
    )


def test_obfuscated_word_scores_same_as_plain_word(model):
    for word, variants in OBFUSCATIONS.items():
        scores = model.score(
            pa.array([f"kalo mine {form} pura" for form in (word, *variants)])
        ).to_pylist()
        assert scores == pytest.approx([scores[0]] * len(scores)) and scores[0] > 0.5


def test_scores_unseen_and_edge_case_texts_without_truncation(spark, model):
    long_text = random_text(RNG, 200_000)
    clean_texts = [
        None,
        None,
        "",
        " 1 2 3 ",
        "x" * 5000,
        long_text,
        *(random_text(RNG, 25) for _ in range(50)),
    ]
    toxic_texts = [
        surround_with_filler("1d10t"),
        surround_with_filler("f00l", "l o s e r"),
        f"{long_text} {surround_with_filler(*['idiot'] * 9000)}",
    ]
    docs_df = documents(
        spark,
        [
            *((None, text, "clean") for text in clean_texts),
            *((1, text, "toxic") for text in toxic_texts),
        ],
    )
    for row in collect_and_check_passthrough(score_toxicity(docs_df, model)):
        assert 0 <= row["score"] <= 1 and row["predicted"] == (row["lang"] == "toxic")

    filtered_df = drop_toxic(docs_df, model)
    assert filtered_df.columns == docs_df.columns and len(
        collect_and_check_passthrough(filtered_df)
    ) == len(clean_texts)


def test_model_trained_without_labels_predicts_non_toxic(spark):
    empty_df = documents(spark, [])
    untrained_model = train_toxicity_model(empty_df, table(spark, [], LABELS_SCHEMA))
    assert (
        collect_and_check_passthrough(score_toxicity(empty_df, untrained_model)) == []
    )
    assert [
        row["predicted"]
        for row in collect_and_check_passthrough(
            score_toxicity(documents(spark, [(1, "1d10t")]), untrained_model)
        )
    ] == [0]

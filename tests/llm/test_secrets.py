"""The secret scanner must match a pure-Python reference. All credentials here are fake test data."""

from __future__ import annotations

import math
import random
import string
from collections import Counter

import regex

from tests.llm.corpus import collect_and_check_passthrough, documents, mask_to_spans
from tillwatch.llm.secrets import (
    ALLOW_LIST,
    ASSIGNMENT_PATTERN,
    CHARACTER_CLASSES,
    redact_secrets,
    scan_secrets,
)

RNG = random.Random(0)
TOKEN = "Zk3vQ9xLm2Rt7YbWc5Hn8JpD4sGf6A"
HEX_TOKEN = "9f2c41e7b08d35a6c1f47e92d0b3a658"
FRAGMENTS = [
    *(
        "password=hunter22",
        "API_KEY' : 'abc.def-ghi",
        "Token=short",
        "secret=token=abcdefgh",
        "paſſword=abcdefgh",
    ),
    *(
        "secret=token: abcdefgh",
        "AKIA" + "Q7" * 6,
        "AKIA" + "Q" * 11,
        HEX_TOKEN,
        HEX_TOKEN[1:],
        HEX_TOKEN.upper(),
        "a" * 40,
        TOKEN,
    ),
    *(
        "apikey=" + HEX_TOKEN,
        "x" * 30 + TOKEN + "x" * 60 + TOKEN,
        "😀é",
        " ",
        "\n",
        " plain words ",
    ),
]
NON_SECRETS = [
    "123e4567-e89b-12d3-a456-426614174000",
    "/usr/local/share/quick-brown-fox/jumped_over",
    "quickBrownFoxJumpsOverTheLazyDog",
    "abcdefghijklmnopqrstuvwxyzABCDEF",
    TOKEN + "EXAMPLE",
]


def entropy(window):
    return -sum(
        n / len(window) * math.log2(n / len(window)) for n in Counter(window).values()
    )


def reference_scan(text):
    spans = [
        ("assign", *match.span())
        for match in regex.finditer(ASSIGNMENT_PATTERN, text, regex.ASCII)
        if len(match[2]) >= 8
    ]
    for kind, pattern, min_length in (
        ("access", "AKIA[A-Z0-9]+", 16),
        ("hex", "[0-9a-f]+", 32),
    ):
        spans += [
            (kind, *match.span())
            for match in regex.finditer(pattern, text)
            if len(match[0]) >= min_length
        ]
    for rule in CHARACTER_CLASSES:
        mask = [False] * len(text)
        for run in regex.finditer(f"{rule.characters}{{{rule.window},}}", text):
            if not any(regex.search(pattern, run[0]) for pattern in ALLOW_LIST):
                for start in range(run.start(), run.end() - rule.window + 1):
                    if (
                        entropy(text[start : start + rule.window])
                        >= rule.min_bits - 1e-9
                    ):
                        mask[start : start + rule.window] = [True] * rule.window
        spans += [
            (rule.kind, span["start"], span["end"]) for span in mask_to_spans(mask)
        ]
    return [
        dict(zip(("kind", "start", "end"), span))
        for span in sorted(spans, key=lambda span: span[1])
    ]


def test_spans_match_reference_scan(spark):
    mixed_texts = [
        "".join(RNG.choices(FRAGMENTS, k=count)) for count in [*[6] * 60, 1500]
    ]
    long_token = "".join(RNG.choices(string.ascii_letters + string.digits, k=20_000))
    texts = [None, "", *FRAGMENTS, *NON_SECRETS, *mixed_texts, long_token]
    rows = collect_and_check_passthrough(
        scan_secrets(
            documents(spark, [*enumerate(texts), (None, HEX_TOKEN), (None, HEX_TOKEN)])
        )
    )
    assert len(rows) == len(texts) + 2
    for row in rows:
        assert row["secrets"] == reference_scan(row["text"] or "")


def test_allow_list_suppresses_high_entropy_false_positives(spark):
    docs_df = documents(spark, enumerate(NON_SECRETS[1:]))
    assert not any(
        row["secrets"] for row in collect_and_check_passthrough(scan_secrets(docs_df))
    )
    assert all(
        row["secrets"]
        for row in collect_and_check_passthrough(scan_secrets(docs_df, allow_list=()))
    )


def test_redaction_merges_overlapping_secrets(spark):
    expected_by_text = {
        None: None,
        "": "",
        "clean": "clean",
        f"😀 apikey={HEX_TOKEN}, {TOKEN}": "😀 #, #",
        f"{HEX_TOKEN} é": "# é",
    }
    rows = collect_and_check_passthrough(
        redact_secrets(documents(spark, enumerate(expected_by_text)), "#")
    )
    assert {row["doc_id"]: row["text"] for row in rows} == dict(
        enumerate(expected_by_text.values())
    )


def test_scan_plan_has_no_python_udf_or_shuffle(spark, small_folder, capsys):
    scan_secrets(spark.read.parquet(f"{small_folder}/documents.parquet")).explain()
    assert not regex.search("Python|Arrow|Exchange", capsys.readouterr().out)


def test_empty_input_returns_no_rows(spark):
    assert (
        collect_and_check_passthrough(
            redact_secrets(scan_secrets(documents(spark, [])))
        )
        == []
    )

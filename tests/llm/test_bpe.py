"""Test that BPE encoding matches tiktoken and that decoding restores the original text."""

from __future__ import annotations

import random

import pyarrow as pa
import pytest
import regex
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import (
    collect_and_check_passthrough,
    documents,
    random_text,
    table,
)
from tillwatch.llm.bpe import Vocabulary, decode, encode, encode_texts
from tillwatch.llm.pieces import SPLIT_PATTERN, pretokenize

EDGE_CASE_FRAGMENTS = [
    "'",
    "'s",
    "t",
    "re",
    "ll",
    "l",
    "S",
    " ",
    "  ",
    "\n",
    "\xa0",
    "\x1c",
    "7",
    "٣",
    "é",
    "é",
    "!",
    "😀",
    "字",
]
TEXTS = st.lists(
    st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS), max_size=12).map("".join), max_size=8
)


@pytest.fixture(
    scope="module", params=["byte_bpe_50k.tiktoken", "byte_bpe_multi_50k.tiktoken"]
)
def vocabulary(request):
    return Vocabulary.load(request.param)


def make_reference_encoder(vocabulary):
    encoding = tiktoken.Encoding(
        "test",
        pat_str=SPLIT_PATTERN,
        mergeable_ranks=vocabulary.ranks,
        special_tokens={},
    )
    return encoding.encode_ordinary


def test_token_ids_match_tiktoken_and_round_trip(spark, vocabulary):
    rng = random.Random(0)
    pieces = [
        *("a" * n for n in (2, 3, 33, 512, 513, 30_000)),
        "ab" * 99,
        " " * 700,
        random_text(rng, 900).replace(" ", ""),
    ]
    edge_case_texts = [
        "".join(rng.choices(EDGE_CASE_FRAGMENTS, k=30)) for _ in range(200)
    ]
    texts = [
        None,
        "",
        "\0",
        "<|endoftext|>",
        "It's we'll they've.\r\n",
        random_text(rng, 250_000),
        *pieces,
        *edge_case_texts,
    ]
    docs = documents(spark, [*enumerate(texts), (None, "twice"), (None, "twice")])
    rows = collect_and_check_passthrough(decode(encode(docs, vocabulary), vocabulary))
    reference_encode = make_reference_encoder(vocabulary)
    assert len(rows) == len(texts) + 2
    for row in rows:
        assert row["token_ids"] == reference_encode(row["text"] or "")
        assert (row["n_tokens"], row["decoded"].decode()) == (
            len(row["token_ids"]),
            row["text"] or "",
        )


@settings(deadline=None)
@given(TEXTS | st.lists(st.text()))
def test_pretokenize_matches_split_pattern(vocabulary, texts):
    pieces, offsets = pretokenize(
        pa.array(texts, pa.string()), vocabulary.character_kinds
    )
    actual = [
        pieces[start:stop].cast(pa.string()).to_pylist()
        for start, stop in zip(offsets, offsets[1:])
    ]
    assert actual == [regex.findall(SPLIT_PATTERN, text) for text in texts]


def test_merge_can_enable_lower_rank_merge():
    tokens = [*(bytes([byte]) for byte in range(256)), b"aba", b"ab", b"bb", b"xyz"]
    vocabulary = Vocabulary.from_ranks(
        {token: rank for rank, token in enumerate(tokens)}
    )
    texts = ["abab", "bbb", "xyz", "xyzx", "ab" * 400 + "bbb"]
    assert encode_texts(pa.array(texts), vocabulary).to_pylist() == list(
        map(make_reference_encoder(vocabulary), texts)
    )


def test_decode_skips_null_and_unknown_ids(spark, vocabulary):
    token_id = vocabulary.ranks[b"a"]
    ids_df = table(
        spark,
        [(None,), ([],), ([token_id, None, -1, 10**6, token_id],)],
        "ids array<int>",
    )
    assert sorted(
        row["decoded"]
        for row in collect_and_check_passthrough(decode(ids_df, vocabulary, "ids"))
    ) == [b"", b"", b"aa"]
    assert (
        collect_and_check_passthrough(
            decode(encode(documents(spark, []), vocabulary), vocabulary)
        )
        == []
    )

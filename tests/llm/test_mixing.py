"""Test that source mixing is deterministic and meets its targets within the systematic sampling error bound."""

from __future__ import annotations

import math
import random
from collections import Counter

import pytest

from tests.helpers import session_settings
from tests.llm.corpus import collect_and_check_passthrough, documents
from tillwatch.llm.mixing import mix_sources, named_weights, plan_mix, cyclic_weights


def make_corpus():
    rng = random.Random(0)
    sources = ["hot"] * 40 + ["B", "a", "é", "😀", "￿"] * 9 + ["rare", None]
    rows = [
        (n, "w\t" * rng.randint(1, 30), None, rng.choice(sources)) for n in range(2000)
    ]
    edge_case_rows = [
        (-1, None, None, "a"),
        (-2, "", None, "void"),
        (None, "x y", None, None),
        (-3, "w " * 20_000, None, "hot"),
    ]
    return [*rows, rows[0], *edge_case_rows]


def reference_targets(sizes):
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = {source: 1 + index % 3 for index, source in enumerate(sorted_sources)}
    targets, remaining = {}, sum(sizes.values())
    while capped_sources := [
        s
        for s, weight in weights.items()
        if remaining * weight / sum(weights.values()) > 3 * sizes[s]
    ]:
        for source in capped_sources:
            targets[source] = 3 * sizes[source]
            remaining -= targets[source]
            del weights[source]
    return targets | {
        source: remaining * weight / sum(weights.values())
        for source, weight in weights.items()
    }


def test_sources_meet_targets_regardless_of_partitioning(spark):
    docs = documents(spark, make_corpus())
    rows = collect_and_check_passthrough(plan_mix(docs, cyclic_weights([1, 2, 3])))
    assert len(rows) == len(make_corpus())
    sizes, sampled_sizes = Counter(), Counter()
    for row in rows:
        assert row["size"] == len((row["text"] or "").split())
        sizes[row["source"]] += row["size"]
        sampled_sizes[row["source"]] += row["size"] * row["copies"]

    targets = reference_targets(sizes)
    assert targets["rare"] == 3 * sizes["rare"]
    for source, target in targets.items():
        source_rows = [row for row in rows if row["source"] == source]
        rate = target / max(sizes[source], 1)
        assert all(
            (row["source_size"], row["target"])
            == (sizes[source], pytest.approx(target))
            for row in source_rows
        )
        assert all(
            math.floor(rate) <= row["copies"] <= math.ceil(rate)
            for row in source_rows
            if row["size"]
        )
        assert abs(sampled_sizes[source] - target) <= max(
            row["size"] for row in source_rows
        )

    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        repartitioned_rows = collect_and_check_passthrough(
            plan_mix(docs.repartition(7), cyclic_weights([1, 2, 3]))
        )
    assert {row["doc_id"]: row["copies"] for row in repartitioned_rows} == {
        row["doc_id"]: row["copies"] for row in rows
    }


def test_mix_upsamples_and_downsamples_without_modifying_rows(spark):
    docs = documents(
        spark,
        [(n, "one two", None, ["up", "down", "out", None][n % 4]) for n in range(40)],
    )
    mixed_df = mix_sources(docs, named_weights({"up": 5, "down": 1, None: 2}))
    assert mixed_df.columns == docs.columns
    assert Counter(
        (row["source"], row["size"]) for row in collect_and_check_passthrough(mixed_df)
    ) == {
        ("up", "extra"): 25,
        ("down", "extra"): 5,
        (None, "extra"): 10,
    }


def test_empty_input_returns_no_rows(spark):
    assert (
        collect_and_check_passthrough(
            mix_sources(documents(spark, []), cyclic_weights([1]))
        )
        == []
    )

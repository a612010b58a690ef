"""Test the predefined corpus queries on the sample datasets, and the pipeline end to end."""

from __future__ import annotations

import hashlib
import random
import struct
import zlib

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tests.helpers import assert_same_rows, read_table, collect_tuples
from tests.llm.corpus import (
    collect_and_check_passthrough,
    documents,
    apply_random_edits,
    random_text,
    brute_force_removal_masks,
    mask_to_spans,
)
from tests.llm.test_bpe import make_reference_encoder
from tests.llm.test_secrets import reference_scan
from tillwatch.llm import queries, sql
from tillwatch.llm.bpe import Vocabulary, decode


def sha256(data):
    return hashlib.sha256(data).hexdigest()


def read_texts(folder):
    return [
        (row["doc_id"], row["text"] or "") for row in read_table(folder, "documents")
    ]


@pytest.mark.parametrize(
    "name",
    [
        "embedding_duplicates",
        "near_duplicate_classes",
        "repeated_word_runs",
        "top_neighbours",
    ],
)
def test_query_matches_sql(spark, small_folder, name):
    with duckdb.connect() as connection:
        for table in ("documents", "embeddings"):
            connection.register(table, pq.read_table(f"{small_folder}/{table}.parquet"))
        expected = connection.sql(getattr(sql, name.upper()))
        result = getattr(queries, name)(spark, small_folder)
        assert result.columns == expected.columns
        assert_same_rows(collect_tuples(result), expected.fetchall())


def test_repeated_byte_strings_match_brute_force(spark, small_folder):
    rows = [(doc_id, text.encode()) for doc_id, text in read_texts(small_folder)]
    expected = [
        (
            doc_id,
            len(data),
            sum(mask),
            len(mask_to_spans(mask)),
            sha256(bytes(b for b, is_removed in zip(data, mask) if not is_removed)),
        )
        for (doc_id, data), mask in zip(rows, brute_force_removal_masks(rows, 50))
    ]
    assert_same_rows(
        collect_tuples(queries.repeated_byte_strings(spark, small_folder)), expected
    )


def test_secret_findings_match_reference_scan(spark, sample_folder):
    expected = []
    for doc_id, text in read_texts(sample_folder):
        spans = ["{kind}:{start}:{end}".format(**span) for span in reference_scan(text)]
        counts = [
            sum(span.startswith(kind) for span in spans)
            for kind in ("assign", "access", "hex")
        ]
        non_entropy_spans = ",".join(
            span for span in spans if not span.startswith("entropy")
        )
        expected.append(
            (doc_id, *counts, sha256(non_entropy_spans.encode()), ",".join(spans))
        )
    assert_same_rows(
        collect_tuples(queries.secret_findings(spark, sample_folder)), expected
    )


def test_token_digests_match_reference_encoder(spark, small_folder):
    reference_encode = make_reference_encoder(Vocabulary.load(queries.VOCABULARY_FILE))
    encoded = [
        (doc_id, reference_encode(text), text.encode())
        for doc_id, text in read_texts(small_folder)
    ]
    expected = [
        (doc_id, len(ids), sha256(struct.pack(f"<{len(ids)}I", *ids)), sha256(data))
        for doc_id, ids, data in encoded
    ]
    assert_same_rows(
        collect_tuples(queries.token_round_trip(spark, small_folder)), expected
    )


def test_source_mix_targets_sum_to_total_word_count(spark, small_folder):
    rows = queries.source_mix(spark, small_folder).collect()
    assert sum(
        row.target * row.size / row.source_size for row in rows
    ) == pytest.approx(sum(row.size for row in rows))
    assert all(0 <= row.taken <= 3 * row.size for row in rows)


def test_language_accuracy_on_held_out_set(spark, sample_folder):
    true_labels = {
        row["doc_id"]: row["lang"] for row in read_table(sample_folder, "documents")
    }
    held_out = (
        queries.language_predictions(spark, sample_folder).filter("held_out").collect()
    )
    assert {row.doc_id for row in held_out} == {
        doc_id for doc_id in true_labels if zlib.crc32(str(doc_id).encode()) % 4 == 2
    }
    assert sum(
        row.lang_pred == true_labels[row.doc_id] for row in held_out
    ) >= 0.98 * len(held_out)


def test_toxicity_per_class_recall_on_held_out_set(spark, sample_folder):
    true_labels = {
        row["doc_id"]: row["toxic"] for row in read_table(sample_folder, "labels")
    }
    held_out = (
        queries.toxicity_scores(spark, sample_folder).filter("held_out").collect()
    )
    assert all(zlib.crc32(str(row.doc_id).encode()) % 5 == 0 for row in held_out)
    for label, min_recall in ((0, 0.95), (1, 0.75)):
        predicted = [
            row.predicted for row in held_out if true_labels.get(row.doc_id) == label
        ]
        assert predicted.count(label) >= min_recall * len(predicted) > 0


def write_corpus(folder, docs, labels):
    docs.write.parquet(f"{folder}/documents.parquet")
    columns = {
        "doc_id": pa.array(labels, pa.int64()),
        "toxic": pa.array(labels.values(), pa.int32()),
    }
    pq.write_table(pa.table(columns), f"{folder}/labels.parquet")
    return str(folder)


def test_each_pipeline_stage_produces_expected_output(spark, tmp_path):
    # The insults and the password are synthetic test data.
    rng = random.Random(0)
    clean_texts = {n: random_text(rng, 100) for n in range(60)}
    toxic_texts = {
        n: f"{random_text(rng, 50)} idiot {random_text(rng, 50)} idiot"
        for n in range(100, 130)
    }
    unlabeled_texts = {
        200: clean_texts[0],
        201: apply_random_edits(rng, clean_texts[1], 1),
        202: "kalo 1d10t",
    }
    unlabeled_texts |= {203: None, 204: "", 205: random_text(rng, 9000)}
    rows = [
        (n, text, None, "a")
        for n, text in (clean_texts | toxic_texts | unlabeled_texts).items()
    ]
    rows += [
        rows[2],
        (None, "no id", None, None),
        (300, "my password=hunter2hunter2 é", None, "b"),
    ]
    docs = documents(spark, rows).selectExpr("*", "bigint(length(text)) AS n_chars")
    folder = write_corpus(
        tmp_path, docs, dict.fromkeys(clean_texts, 0) | dict.fromkeys(toxic_texts, 1)
    )

    stage_outputs = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        stage(spark, docs, folder).write.parquet(f"{folder}/{name}")
        assert spark.read.parquet(f"{folder}/{name}").dtypes == docs.dtypes
        docs = spark.read.parquet(f"{folder}/{name}")
        stage_outputs[name] = [
            (row["doc_id"], row["text"], row["n_chars"])
            for row in collect_and_check_passthrough(docs)
        ]

    retained_ids = [*clean_texts, 203, 204, 205, None, 300]
    assert_same_rows(
        [row[:1] for row in stage_outputs["toxicity"]],
        [(n,) for n in [*retained_ids, 2, 200, 201]],
    )
    assert_same_rows(
        [row[:1] for row in stage_outputs["near_duplicates"]],
        [(n,) for n in retained_ids],
    )
    assert set(stage_outputs["secrets"]) - set(stage_outputs["near_duplicates"]) == {
        (300, "my [REDACTED] é", 15)
    }
    assert stage_outputs["mixing"].count((300, "my [REDACTED] é", 15)) == 3

    tokens_df = decode(
        corpus_pipeline.tokenized(spark, docs, folder),
        Vocabulary.load(queries.VOCABULARY_FILE),
    )
    decoded = [
        (row.doc_id, bytes(row.decoded).decode(), row.round_trip)
        for row in tokens_df.collect()
    ]
    assert_same_rows(
        decoded, [(doc_id, text, True) for doc_id, text, _ in stage_outputs["mixing"]]
    )


def test_pipeline_returns_no_rows_for_empty_input(spark, tmp_path):
    assert corpus_pipeline.run(
        spark, write_corpus(tmp_path, documents(spark, []), {})
    ).isEmpty()

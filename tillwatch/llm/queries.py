"""Predefined corpus queries. Each takes a SparkSession and the folder containing its input tables.

Queries return digests instead of texts and token lists, so that two runs are cheap to compare.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    sha2,
    size,
    transform,
)

from tillwatch.llm import bpe
from tillwatch.llm.embedding_dedup import mark_similar_vectors
from tillwatch.llm.jaccard_join import mark_near_duplicates
from tillwatch.llm.language import identify_language, train_language_model
from tillwatch.llm.mixing import plan_mix, cyclic_weights
from tillwatch.llm.secrets import scan_secrets
from tillwatch.llm.substring_dedup import remove_repeated_words
from tillwatch.llm.suffix_dedup import remove_repeated_bytes
from tillwatch.llm.threshold_search import quantize, top_inner_products
from tillwatch.llm.toxicity import score_toxicity, train_toxicity_model

VOCABULARY_FILE = "byte_bpe_50k.tiktoken"
SOURCE_WEIGHTS = (1, 2, 3)
PATTERN_KINDS = ("assign", "access", "hex")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def in_fold(num_folds: int, fold: int) -> Column:
    """Return whether a document is in the given fold. Uses CRC32 so that other tools can reproduce the split."""
    return crc32(col("doc_id").cast("string")) % num_folds == fold


def embedding_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Return each vector's neighbour count at cosine similarity >= 0.9, connected component and keep flag."""
    marked = mark_similar_vectors(
        read_table(spark, folder, "embeddings"), threshold=0.9
    )
    return marked.select("vec_id", "n_links", "component_id", "kept")


def repeated_word_runs(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize each document after removing 50-word sequences that occur in an earlier document."""
    deduplicated = remove_repeated_words(
        read_table(spark, folder, "documents"), width=50
    )
    return deduplicated.select(
        "doc_id", "n_words", "n_removed", sha2("kept_text", 256).alias("kept_sha256")
    )


def near_duplicate_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's cluster and neighbour count at Jaccard similarity >= 0.8 over five-word shingles."""
    marked = mark_near_duplicates(
        read_table(spark, folder, "documents"), threshold=0.8, words=5
    )
    return marked.select("doc_id", "class_id", "n_links", "kept")


def repeated_byte_strings(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize each document after removing 50-byte substrings that occur in an earlier document."""
    return remove_repeated_bytes(
        read_table(spark, folder, "documents"), width=50
    ).select(
        "doc_id",
        "n_bytes",
        "n_removed",
        size("removed_spans").cast("long").alias("n_spans"),
        sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def secret_findings(spark: SparkSession, folder: str) -> DataFrame:
    """Return counts and a digest of each document's regex-matched secrets, plus the spans of all its secrets."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        formatted = transform(
            spans, lambda span: concat_ws(":", span["kind"], span["start"], span["end"])
        )
        return array_join(formatted, ",")

    return scan_secrets(read_table(spark, folder, "documents")).select(
        "doc_id",
        *(
            size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in PATTERN_KINDS
        ),
        sha2(format_spans(filter_by_kind(*PATTERN_KINDS)), 256).alias("base_sha256"),
        format_spans(col("secrets")).alias("spans"),
    )


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Return the words sampled per document for a corpus-sized mix, with source weights cycling through 1, 2, 3."""
    docs = read_table(spark, folder, "documents")
    mix_plan = plan_mix(docs, cyclic_weights(SOURCE_WEIGHTS), share=1.0, max_repeats=3)
    sampled_words = (col("size") * col("copies")).alias("taken")
    return mix_plan.select(
        "doc_id", "size", "source_size", "target", sampled_words, "copies"
    )


def token_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's token count, with digests of its token ids and decoded bytes."""
    docs = read_table(spark, folder, "documents")
    return bpe.encode(
        docs, bpe.Vocabulary.load(VOCABULARY_FILE), packed=True, round_trip=True
    ).select(
        "doc_id",
        "n_tokens",
        sha2("token_ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document's toxicity with a model trained without the labels of a 20% holdout set."""
    docs = read_table(spark, folder, "documents")
    held_out = in_fold(5, 0)
    model = train_toxicity_model(
        docs, read_table(spark, folder, "labels").filter(~held_out)
    )
    return score_toxicity(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", "predicted"
    )


def top_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top five neighbours of every 50th vector by quantized inner product, excluding itself."""
    vectors = read_table(spark, folder, "embeddings").withColumn(
        "embedding", quantize(col("embedding"), 256)
    )
    return top_inner_products(vectors.filter(col("vec_id") % 50 == 0), vectors, k=5)


def language_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language with a model trained on all but a 25% holdout set."""
    docs = read_table(spark, folder, "documents").withColumn("held_out", in_fold(4, 2))
    model = train_language_model(docs.filter(~col("held_out")))
    return identify_language(docs, model).select(
        "doc_id", "held_out", "lang_pred", "score"
    )

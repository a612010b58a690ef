"""Convert raw documents to token ids for training: filter, deduplicate, redact, mix and tokenize.

    spark-submit --conf spark.checkpoint.dir=<shared folder> corpus_pipeline.py <tables> <output>

``<tables>`` contains ``documents.parquet`` and ``labels.parquet``. Each stage's output is materialized as
Parquet in the shared folder and read back by the next stage.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, length, lit

from tillwatch.llm import bpe
from tillwatch.llm.frames import materialize_with_cleanup
from tillwatch.llm.jaccard_join import drop_near_duplicates
from tillwatch.llm.mixing import mix_sources, cyclic_weights
from tillwatch.llm.queries import SOURCE_WEIGHTS, VOCABULARY_FILE, in_fold, read_table
from tillwatch.llm.secrets import redact_secrets
from tillwatch.llm.toxicity import drop_toxic, train_toxicity_model
from tillwatch.runtime import build_session


def without_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic. One fifth of the labels is held out to evaluate the filter."""
    train_labels = read_table(spark, sf_dir, "labels").filter(~in_fold(5, 0))
    return drop_toxic(docs, train_toxicity_model(docs, train_labels))


def without_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document in each group of exact and near duplicates. Documents with no words are all kept."""
    return drop_near_duplicates(docs, threshold=0.8, words=5)


def without_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each secret with a placeholder and recompute ``n_chars``. No documents are dropped."""
    return redact_secrets(docs).withColumn("n_chars", length("text").cast("long"))


def mixed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample sources with cyclic weights 1, 2, 3 and at most three copies per document. Drop texts with no words."""
    return mix_sources(docs, cyclic_weights(SOURCE_WEIGHTS), share=1.0, max_repeats=3)


def tokenized(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each row's text with token ids and flag whether they decode back to it. Null text yields no tokens."""
    vocabulary = bpe.Vocabulary.load(VOCABULARY_FILE)
    round_trip = col("decoded") == coalesce("text", lit("")).cast("binary")
    return bpe.encode(docs, vocabulary, round_trip=True).select(
        "doc_id",
        "lang",
        "source",
        "n_tokens",
        "token_ids",
        round_trip.alias("round_trip"),
    )


STAGES = [
    ("toxicity", without_toxic),
    ("near_duplicates", without_near_duplicates),
    ("secrets", without_secrets),
    ("mixing", mixed),
    ("tokens", tokenized),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build the tokenized training mix from a folder's documents, with one row per sampled copy."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize_with_cleanup(stage(spark, docs, sf_dir), name)
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=run.__doc__)
    parser.add_argument(
        "tables", help="the folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="a new folder for the token ids")
    arguments = parser.parse_args()
    run(build_session(), arguments.tables).write.parquet(arguments.output)

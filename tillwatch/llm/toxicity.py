"""Toxicity scoring of deobfuscated documents.

The model learns a lexicon from labelled documents: the words and word prefixes that are far more
frequent in toxic ones. A document's evidence is the sum of its word weights. Logistic regression
maps evidence and length to a probability. It is fitted on out-of-fold evidence, computed by lexicons
trained without the document, so that it is calibrated for unseen text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    broadcast,
    col,
    desc,
    lit,
    make_valid_utf8,
    pmod,
    when,
    xxhash64,
)

from tillwatch.llm.arrays import (
    WordSpans,
    factorise,
    uint64_windows,
    fields,
    flatten_lists,
    offsets_to_row_indices,
    row_sums,
    mix64,
    make_struct_array,
)
from tillwatch.llm.deobfuscation import Deobfuscator, train_deobfuscator
from tillwatch.llm.frames import (
    iter_chunks,
    prepare,
    materialize_with_cleanup,
    chunked_text_udf,
)
from tillwatch.llm.lsh_forest import shingle_sets

# Prefix lengths, in bytes, used as terms alongside the whole word to match inflected forms.
STEM_BYTES = (4, 5, 6, 7, 8)

# Log-likelihood ratio and toxic-to-clean rate ratio that a term needs to enter the lexicon.
MIN_SIGNIFICANCE = 6.0
MIN_RATE_RATIO = 8.0

NUM_FOLDS = 5
RIDGE_PENALTY = 0.1
DEDUP_SHINGLE_WORDS = 5
TOXICITY_THRESHOLD = 0.5


def _hash_terms(words: WordSpans) -> tuple[np.ndarray, np.ndarray]:
    """Return word ids and a row of term hashes per distinct word, with 0 for stems longer than the word."""
    hashes = words.hashes()
    word_ids, first_indices = factorise(hashes)
    starts = words.starts[first_indices]
    lengths = (words.stops - words.starts)[first_indices]
    prefixes = uint64_windows(words.data)[starts]
    stems = [
        mix64(prefixes << np.uint64(64 - 8 * size)) * (lengths >= size)
        for size in STEM_BYTES
    ]
    return word_ids, np.column_stack([hashes[first_indices], *stems]).view(np.int64)


@dataclass(frozen=True)
class Lexicon:
    """Hashed ``terms`` and their ``weights``. A word's weight is the maximum over its terms."""

    terms: np.ndarray
    weights: np.ndarray

    @classmethod
    def select(
        cls, terms: np.ndarray, counts: np.ndarray, class_shares: np.ndarray
    ) -> Lexicon:
        """Select terms by their clean and toxic ``counts``, given each class's share of all words."""
        expected = counts.sum(axis=1, keepdims=True) * class_shares
        significance = (
            counts
            * np.log(
                np.divide(counts, expected, out=np.ones_like(counts), where=counts > 0)
            )
        ).sum(axis=1)
        # Smooth with one pseudocount, split by class share, to shrink the ratio for rare terms.
        clean_rate, toxic_rate = (counts / class_shares + 1).T
        weights = np.log(toxic_rate / clean_rate / MIN_RATE_RATIO)
        selected = (weights > 0) & (significance >= MIN_SIGNIFICANCE)
        return cls(terms[selected], weights[selected])

    def evidence(self, restored: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the total word weight and the word count of each deobfuscated text."""
        words = WordSpans.of(restored)
        word_ids, terms = _hash_terms(words)
        term_indices = (
            pc.index_in(terms.ravel(), pa.array(self.terms)).fill_null(-1).to_numpy()
        )
        weights = (
            np.append(self.weights, 0)[term_indices].reshape(terms.shape).max(axis=1)
        )
        return row_sums(weights[word_ids], words.bounds), np.diff(words.bounds)


def _build_features(evidence: np.ndarray, word_counts: np.ndarray) -> np.ndarray:
    density = evidence / np.maximum(word_counts, 1)
    return np.column_stack(
        [
            np.ones(len(word_counts)),
            np.log1p(evidence),
            np.log1p(100 * density),
            np.log1p(word_counts),
        ]
    )


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(values / 2)) / 2


def _fit_logistic_regression(features: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Fit ridge logistic regression by Newton's method. Adds one clean, empty example so that an empty training set predicts clean."""
    features = np.vstack([features, _build_features(np.zeros(1), np.zeros(1))])
    labels = np.append(labels, 0)
    coefficients = np.zeros(features.shape[1])
    for _ in range(100):
        probabilities = _sigmoid(features @ coefficients)
        hessian = features.T * (
            probabilities * (1 - probabilities)
        ) @ features + RIDGE_PENALTY * np.eye(len(coefficients))
        step = np.linalg.solve(
            hessian,
            features.T @ (labels - probabilities) - RIDGE_PENALTY * coefficients,
        )
        coefficients += step / max(1, np.abs(step).max())
    return coefficients


@dataclass(frozen=True)
class ToxicityModel:
    """A trained scorer. Texts over ``most_words``, the training maximum, are scaled to that length at the same evidence density."""

    restorer: Deobfuscator
    lexicon: Lexicon
    coefficients: np.ndarray
    most_words: int

    def score(self, texts: pa.Array) -> pa.Array:
        """Return the probability that each text in the batch is toxic."""
        evidence, word_counts = self.lexicon.evidence(self.restorer.restore(texts))
        scale = self.most_words / np.maximum(word_counts, self.most_words)
        return pa.array(
            _sigmoid(
                _build_features(evidence * scale, word_counts * scale)
                @ self.coefficients
            )
            * (word_counts > 0)
        )


def _compute_term_frequencies(examples: pa.RecordBatch) -> pa.Table:
    """Compute each term's frequency per ``cell``, which encodes a fold and a class.

    Each word contributes the square root of its count in a document, so that one repetitive document
    cannot put a term in the lexicon. Different words with the same stem are counted separately.
    """
    words = WordSpans.of(examples["restored"])
    folds, labels = fields(examples, "fold", "toxic")
    word_ids, terms = _hash_terms(words)
    pair_keys, counts = np.unique(
        word_ids * np.int64(len(examples)) + offsets_to_row_indices(words.bounds),
        return_counts=True,
    )
    word_indices, example_indices = np.divmod(pair_keys, len(examples))
    pair_indices, term_columns = np.nonzero(terms[word_indices])
    frequencies = {
        "term": terms[word_indices[pair_indices], term_columns],
        "cell": (2 * folds + labels)[example_indices[pair_indices]],
        "uses": np.sqrt(counts)[pair_indices],
    }
    aggregated = (
        pa.table(frequencies)
        .group_by(["term", "cell"], use_threads=False)
        .aggregate([("uses", "sum")])
    )
    return aggregated.select(["term", "cell", "uses_sum"]).rename_columns(
        list(frequencies)
    )


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for examples in iter_chunks(batches, "restored"):
        yield from _compute_term_frequencies(examples).to_batches()


def _build_training_examples(
    docs: DataFrame, labels: DataFrame, deobfuscator: Deobfuscator, max_examples: int
) -> DataFrame:
    """Return deobfuscated training texts, deduplicated by minimum shingle hash, which near duplicates usually share."""

    def preprocess(texts: pa.Array) -> pa.Array:
        restored = deobfuscator.restore(texts)
        shingles, bounds = shingle_sets(restored, DEDUP_SHINGLE_WORDS)
        min_shingles = np.append(shingles, 0)[
            np.where(np.diff(bounds) > 0, bounds[:-1], -1)
        ]
        return make_struct_array(
            restored=restored,
            least_shingle=min_shingles,
            words=np.diff(WordSpans.of(restored).bounds),
        )

    labels_by_id = labels.dropna().groupBy("id").agg(bool_or("toxic").alias("toxic"))
    sampled = (
        labels_by_id.join(docs.select("id").distinct(), "id")
        .orderBy(xxhash64("id"), "id")
        .limit(max_examples)
    )
    texts = (
        docs.join(broadcast(sampled), "id")
        .groupBy("id", "toxic")
        .agg(F.min("text").alias("text"))
    )
    preprocess_udf = chunked_text_udf(
        preprocess, "struct<restored: string, least_shingle: long, words: long>"
    )
    grouped = texts.select("toxic", preprocess_udf("text").alias("it")).groupBy(
        "it.least_shingle", "toxic"
    )
    fold = pmod("least_shingle", lit(NUM_FOLDS)).cast("int").alias("fold")
    return materialize_with_cleanup(
        grouped.agg(F.min("it").alias("it")).select(
            "toxic", fold, "it.restored", "it.words"
        ),
        "examples",
    )


def _select_top_terms(
    examples: DataFrame, class_shares: np.ndarray, max_terms: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the terms whose toxic counts most exceed their scaled clean counts, with counts by fold and class."""
    by_term = examples.mapInArrow(
        _count_terms, "term long, cell int, uses double"
    ).groupBy("term")
    cell_counts = [
        F.sum(when(col("cell") == cell, col("uses")).otherwise(0.0))
        for cell in range(2 * NUM_FOLDS)
    ]
    # Use half the minimum ratio to retain terms that only reach it when a fold is held out.
    surplus = sum(cell_counts[1::2]) - sum(cell_counts[::2]) * float(
        class_shares[1] / class_shares[0] * MIN_RATE_RATIO / 2
    )
    term_stats = by_term.agg(
        array(*cell_counts).alias("uses"), F.round(surplus, 6).alias("surplus")
    )
    top_terms = (
        term_stats.filter(col("surplus") > 1)
        .orderBy(desc("surplus"), "term")
        .limit(max_terms)
        .toArrow()
    )
    return top_terms["term"].to_numpy(), flatten_lists(top_terms["uses"])[
        0
    ].to_numpy().reshape(-1, NUM_FOLDS, 2)


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 20_000,
    max_terms: int = 20_000,
    doc_id: str = "doc_id",
    text: str = "text",
    label: str = "toxic",
) -> ToxicityModel:
    """Train the deobfuscator's character model on all ``docs``, and the scorer on those listed in ``labels``.

    Null ids and null labels are ignored. An id with several labels is toxic if any of them is, and an id
    with several texts uses the minimum one. With no labelled documents, every text is predicted clean.

    Args:
        max_examples: Maximum number of documents used to train the scorer, sampled by id hash.
        max_terms: Maximum size of the lexicon, which is shipped to every task.
    """
    prepare(docs.sparkSession)
    deobfuscator = train_deobfuscator(docs, text)
    examples = _build_training_examples(
        docs.select(col(doc_id).alias("id"), make_valid_utf8(col(text)).alias("text")),
        labels.select(
            col(doc_id).alias("id"), col(label).cast("boolean").alias("toxic")
        ),
        deobfuscator,
        max_examples,
    )
    words_by_class = dict(examples.groupBy("toxic").agg(F.sum("words")).collect())
    class_sizes = np.array(
        [words_by_class.get(is_toxic, 0) + 1 for is_toxic in (False, True)]
    )
    class_shares = class_sizes / class_sizes.sum()
    terms, counts = _select_top_terms(examples, class_shares, max_terms)
    out_of_fold_lexicons = [
        Lexicon.select(terms, np.delete(counts, fold, axis=1).sum(axis=1), class_shares)
        for fold in range(NUM_FOLDS)
    ]

    def compute_out_of_fold_evidence(restored: pa.Array, folds: pa.Array) -> pa.Array:
        evidence = np.zeros(len(restored))
        for fold, lexicon in enumerate(out_of_fold_lexicons):
            in_fold = folds.to_numpy() == fold
            evidence[in_fold] = lexicon.evidence(restored.filter(in_fold))[0]
        return pa.array(evidence)

    with_evidence = examples.withColumn(
        "evidence",
        chunked_text_udf(compute_out_of_fold_evidence, "double")("restored", "fold"),
    )
    evidence, word_counts, targets = fields(
        with_evidence.drop("restored").toArrow(), "evidence", "words", "toxic"
    )
    lexicon = Lexicon.select(terms, counts.sum(axis=1), class_shares)
    return ToxicityModel(
        deobfuscator,
        lexicon,
        _fit_logistic_regression(_build_features(evidence, word_counts), targets),
        int(word_counts.max(initial=1)),
    )


def toxicity(model: ToxicityModel, text: Column) -> Column:
    """Return the probability that a text is toxic, based only on that text."""
    return chunked_text_udf(model.score, "double")(make_valid_utf8(text))


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, text: str = "text"
) -> DataFrame:
    """Add a ``score`` between 0 and 1, and ``predicted``, which is 1 if the score is at least 0.5 and 0 otherwise.

    Texts are deobfuscated and scored without truncation or a shuffle. Null, empty and wordless texts
    score 0. Rows are scored independently, so duplicates get equal results. Empty input returns an empty result.
    """
    prepare(docs.sparkSession)
    scored = docs.withColumn("score", toxicity(model, col(text)))
    return scored.withColumn(
        "predicted", (col("score") >= TOXICITY_THRESHOLD).cast("int")
    )


def drop_toxic(docs: DataFrame, model: ToxicityModel, text: str = "text") -> DataFrame:
    """Filter out the rows that :func:`score_toxicity` predicts to be toxic, leaving the rest unchanged."""
    prepare(docs.sparkSession)
    return docs.filter(toxicity(model, col(text)) < TOXICITY_THRESHOLD)

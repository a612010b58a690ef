"""Language identification using prediction by partial matching (PPM, escape method C with exclusions).

Each language has a tree of byte contexts with counts of the bytes that followed them. A byte is
encoded in the longest context where it was observed, after an escape from each longer context. Counts
are fixed after training, so a byte's code length depends only on the bytes just before it. The
predicted language is the one whose tree gives the whole text the shortest code.

An *n-gram* is a byte and its context, packed into an integer with the most recent byte lowest. Dropping
the low byte gives the context; dropping the high byte gives the parent in the tree.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    inline,
    lit,
    make_valid_utf8,
    struct,
)

from tillwatch.llm.arrays import (
    factorise,
    lookup_sorted,
    flatten_bytes,
    row_sums,
    make_struct_array,
)
from tillwatch.llm.frames import (
    prepare,
    materialize_with_metric,
    chunked_text_udf,
    expand_struct,
)
from tillwatch.operators.joins import skew_safe_join

UNDETERMINED = "und"

# Pads the context before the start of a text. This byte never occurs in valid UTF-8.
START_PADDING_BYTE = 0xFF

# A task flushes its buffered counts once it holds more than this many.
COUNTS_PER_TASK = 1_000_000


def _low_bytes_mask(num_bytes: int) -> int:
    return (1 << 8 * num_bytes) - 1


def _extract_ngrams(texts: pa.Array, order: int) -> tuple[np.ndarray, np.ndarray]:
    """Return every byte packed with the ``order`` bytes before it, and the offsets of the texts."""
    data, offsets = flatten_bytes(texts)
    ngrams, shifted = data.astype(np.int64), data
    for lag in range(1, order + 1):
        shifted = np.roll(shifted, 1)
        shifted[offsets[offsets < len(data)]] = START_PADDING_BYTE
        ngrams |= shifted.astype(np.int64) << 8 * lag
    return ngrams, offsets


@dataclass(frozen=True)
class ContextLevel:
    """All contexts of a given length in a language's context tree.

    Attributes:
        grams: Sorted observed n-grams, aligned with ``counts``.
        contexts: Sorted contexts of those n-grams.
        totals: Number of occurrences of each context.
        escapes: Number of distinct bytes that followed each context, used as its escape weight.
        excluded: Total count of those same bytes in the parent context, where they are excluded after an escape.
    """

    grams: np.ndarray
    counts: np.ndarray
    contexts: np.ndarray
    totals: np.ndarray
    escapes: np.ndarray
    excluded: np.ndarray


def _build_context_tree(
    orders: np.ndarray, ngrams: np.ndarray, counts: np.ndarray, max_order: int
) -> list[ContextLevel]:
    levels: list[ContextLevel] = []
    for length in range(max_order + 1):
        indices = np.flatnonzero(orders == length)
        indices = indices[np.argsort(ngrams[indices])]
        level_ngrams, level_counts = ngrams[indices], counts[indices]
        contexts, context_idx = np.unique(level_ngrams >> 8, return_inverse=True)
        parent_counts = np.ones(len(level_ngrams))
        if levels:
            parent_counts = levels[-1].counts[
                np.searchsorted(
                    levels[-1].grams, level_ngrams & _low_bytes_mask(length)
                )
            ]
        context_sums = (
            np.bincount(context_idx, weights)
            for weights in (level_counts, None, parent_counts)
        )
        levels.append(ContextLevel(level_ngrams, level_counts, contexts, *context_sums))
    return levels


def _code_lengths(tree: list[ContextLevel], ngrams: np.ndarray) -> np.ndarray:
    """Return the code length in bits of each n-gram's last byte, falling back to a uniform model over all 256 bytes."""
    bits = np.zeros(len(ngrams))
    excluded = np.zeros(len(ngrams))
    is_pending = np.ones(len(ngrams), bool)
    for length, level in reversed(list(enumerate(tree))):
        active = np.flatnonzero(is_pending)
        context_found, context_idx = lookup_sorted(
            level.contexts, ngrams[active] >> 8 & _low_bytes_mask(length)
        )
        active = active[context_found]
        ngram_found, ngram_idx = lookup_sorted(
            level.grams, ngrams[active] & _low_bytes_mask(length + 1)
        )
        weight = level.escapes[context_idx]
        weight[ngram_found] = level.counts[ngram_idx]
        bits[active] += np.log2(
            (level.totals[context_idx] - excluded[active] + level.escapes[context_idx])
            / weight
        )
        excluded[active] = level.excluded[context_idx]
        is_pending[active[ngram_found]] = False
    bits[is_pending] += np.log2(256 - excluded[is_pending])
    return bits


@dataclass(frozen=True)
class LanguageModel:
    """Static PPM model with one context tree per language, sorted by language name."""

    trees: dict[str, list[ContextLevel]]
    order: int

    def code_lengths(self, texts: pa.Array) -> np.ndarray:
        """Return the code length in bits of each text (rows) under each language (columns)."""
        ngrams, offsets = _extract_ngrams(texts, self.order)
        codes, first_idx = factorise(ngrams)
        unique_ngrams, inverse = np.unique(ngrams[first_idx], return_inverse=True)
        inverse = inverse[codes]
        bits = [
            row_sums(_code_lengths(tree, unique_ngrams)[inverse], offsets)
            for tree in self.trees.values()
        ]
        return np.column_stack(bits)

    def predict(self, texts: pa.Array) -> pa.Array:
        """Return a struct of ``lang_pred`` and ``score`` for each text in the batch."""
        labels = np.full(len(texts), UNDETERMINED, object)
        scores = np.zeros(len(texts))
        if self.trees:
            has_letters = (
                pc.match_substring_regex(texts, r"\pL")
                .fill_null(False)
                .to_numpy(zero_copy_only=False)
            )
            bits = self.code_lengths(texts)[has_letters]
            labels[has_letters] = np.array(list(self.trees), object)[
                bits.argmin(axis=1)
            ]
            scores[has_letters] = 1 / np.exp2(
                bits.min(axis=1, keepdims=True) - bits
            ).sum(axis=1)
        return make_struct_array(lang_pred=pa.array(labels, pa.string()), score=scores)


def _count_ngrams(
    batches: Iterator[pa.RecordBatch], order: int
) -> Iterator[pa.RecordBatch]:
    """Count the highest-order n-grams per language, pre-aggregating in each task to reduce the shuffle for large languages."""

    def merge_counts(partial_counts: list[pa.RecordBatch]) -> list[pa.RecordBatch]:
        totals = (
            pa.Table.from_batches(partial_counts)
            .group_by(["lang", "gram"], use_threads=False)
            .aggregate([("n", "sum")])
        )
        return (
            totals.select(["lang", "gram", "n_sum"])
            .rename_columns(["lang", "gram", "n"])
            .to_batches()
        )

    buffer: list[pa.RecordBatch] = []
    for batch in batches:
        for lang in batch["lang"].unique():
            texts = batch["text"].filter(pc.equal(batch["lang"], lang))
            ngrams, counts = np.unique(
                _extract_ngrams(texts, order)[0], return_counts=True
            )
            buffer.append(
                pa.record_batch(
                    {"lang": pa.repeat(lang, len(ngrams)), "gram": ngrams, "n": counts}
                )
            )
        if sum(map(len, buffer)) > COUNTS_PER_TASK:
            yield from merge_counts(buffer)
            buffer = []
    if buffer:
        yield from merge_counts(buffer)


def train_language_model(
    docs: DataFrame,
    order: int = 3,
    max_grams: int = 2_000_000,
    text: str = "text",
    lang: str = "lang",
) -> LanguageModel:
    """Train a PPM model by counting contexts of up to ``order`` bytes in all texts with a language label.

    Rows with a null language or a null or empty text are ignored. Duplicate rows are each counted.

    Args:
        max_grams: Caps the size of the model, which is sent to every task. If the corpus has more n-grams,
            those with the highest relative frequency in their language are kept and the rest use escapes.
    """
    if not 0 <= order <= 6:
        raise ValueError(
            "A byte and its context must fit into a signed 64-bit integer: order is 0 to 6."
        )
    prepare(docs.sparkSession)
    training_df = docs.select(
        col(lang).cast("string").alias("lang"), col(text).cast("binary").alias("text")
    ).dropna()
    max_order_df = training_df.mapInArrow(
        lambda batches: _count_ngrams(batches, order), "lang string, gram long, n long"
    )
    suffixes = [
        struct(
            lit(length).alias("order"),
            col("gram").bitwiseAND(_low_bytes_mask(length + 1)).alias("gram"),
        )
        for length in range(order + 1)
    ]
    grouped = max_order_df.select("lang", "n", inline(array(*suffixes))).groupBy(
        "lang", "order", "gram"
    )
    ngrams_df, ngram_count = materialize_with_metric(
        grouped.agg(F.sum("n").alias("n")), count("*"), "contexts"
    )
    if ngram_count > max_grams:
        # An n-gram is never more frequent than its parent and ties favour the parent, so pruning leaves a valid tree.
        lang_sizes_df = (
            ngrams_df.filter(col("order") == 0)
            .groupBy("lang")
            .agg(F.sum("n").alias("size"))
        )
        ranked_df = skew_safe_join(ngrams_df, lang_sizes_df, ["lang"]).orderBy(
            (col("n") / col("size")).desc(), "order", "lang", "gram"
        )
        ngrams_df = ranked_df.limit(max_grams)

    table = ngrams_df.toArrow()
    trees = {}
    for lang_name in sorted(table["lang"].unique().to_pylist()):
        lang_table = table.filter(pc.equal(table["lang"], lang_name))
        trees[lang_name] = _build_context_tree(
            *(lang_table[column].to_numpy() for column in ("order", "gram", "n")), order
        )
    return LanguageModel(trees, order)


def identify_language(
    docs: DataFrame, model: LanguageModel, text: str = "text"
) -> DataFrame:
    """Add ``lang_pred``, the language with the shortest code, and ``score``, its posterior probability.

    Assumes a uniform prior and breaks ties by language name. Texts are never truncated, and no shuffle
    is needed. A text that is null, empty or has no letters gets ``und`` and a score of 0, as does every
    text if the model has no languages. Rows are scored independently, so duplicates get identical
    results. Empty input produces empty output.
    """
    prepare(docs.sparkSession)
    predict_udf = chunked_text_udf(
        model.predict, "struct<lang_pred: string, score: double>"
    )
    return expand_struct(docs, predict_udf(make_valid_utf8(col(text))))

"""Remove word sequences that occur in an earlier document, using one FM-index per shard.

Searching every shard for every document would be quadratic in the corpus size. Instead, passages are
sharded by their ``home`` partition key, which co-locates them with all their possible matches. Each
shard indexes its passages, queries the index with them, and finds the duplicate windows from the
matching statistics.

A skewed key is salted across shards, and the text of its home segment is replicated to each. Windows
with no match in their subpartition could still match in another one, so they get a second pass that
uses the whole window as its anchor. The home segment then contains the window's first occurrence, so
the replicated text resolves it in any subpartition.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    explode,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from tillwatch.llm.arrays import (
    WordSpans,
    lengths_to_offsets,
    factorise,
    to_contiguous,
    fields,
    make_list_array,
    ranges,
    offsets_to_row_indices,
    find_true_runs,
    make_struct_array,
)
from tillwatch.llm.fm_index import FMIndex
from tillwatch.llm.frames import (
    prepare,
    materialize_with_metric,
    chunked_text_udf,
    expand_struct,
)
from tillwatch.llm.passages import (
    SPANS_TYPE,
    WindowConfig,
    spans_to_mask,
    find_shared_passages,
    mask_to_spans,
    prepare_texts,
    with_subpartitions,
    join_removed_spans,
)

# Long passages are split into overlapping lanes of this many windows, so that the vectorized search has no stragglers.
WINDOWS_PER_LANE = 200

SEARCH_RESULTS_SCHEMA = (
    "doc long, text_key long, offset long, windows long, repeated boolean, text binary"
)


def _flag_repeated_windows(
    texts: pa.Array, docs: np.ndarray, is_query: np.ndarray, width: int
) -> pa.Array:
    """Index all passages and, where ``is_query``, flag the words that start a window found in an earlier document."""
    words = WordSpans.of(texts)
    symbols = factorise(words.excerpts(np.arange(len(words.starts)), 1))[0] + 1
    lengths = np.diff(words.bounds)
    doc_ranks = np.unique(docs, return_inverse=True)[1]
    index = FMIndex(
        np.insert(symbols, words.bounds[1:], 0),
        np.repeat(doc_ranks, lengths + 1),
        width,
    )

    lane_counts = -((width - 1 - lengths) // WINDOWS_PER_LANE) * is_query
    rows = offsets_to_row_indices(lengths_to_offsets(lane_counts))
    starts = words.bounds[rows] + WINDOWS_PER_LANE * ranges(0, lane_counts)
    stops = np.minimum(starts + WINDOWS_PER_LANE + width - 1, words.bounds[rows + 1])
    return make_list_array(
        index.matching_statistics(symbols, starts, stops, doc_ranks[rows]) >= width,
        words.bounds,
    )


def _search_shard(shard: pa.Table, width: int, is_last_pass: bool) -> pa.Table:
    """Return the runs of ``repeated`` windows, plus the unresolved runs with their text for the next pass."""
    shard = shard.sort_by("doc")
    texts = to_contiguous(shard["text"])
    words = WordSpans.of(texts)
    docs, text_keys, offsets, window_counts = fields(
        shard, "doc", "text_key", "offset", "windows"
    )
    at_home, is_salted = fields(shard, "at_home", "divided")

    def flag_all_windows(row_mask: np.ndarray) -> np.ndarray:
        mask = np.zeros(len(words.starts), bool)
        mask[ranges(words.bounds[:-1][row_mask], window_counts[row_mask])] = True
        return mask

    # Deduplicate identical passages, keeping the earliest. A passage in its home segment has no earlier match to find.
    text_ids, first_indices = factorise(texts)
    matches = _flag_repeated_windows(
        texts.take(first_indices), docs[first_indices], ~at_home[first_indices], width
    )
    repeated = matches.take(text_ids).flatten().to_numpy(False) | flag_all_windows(
        docs > docs[first_indices][text_ids]
    )
    unresolved = flag_all_windows(is_salted & ~at_home & (not is_last_pass))

    def build_results(mask: np.ndarray, is_repeated: bool) -> pa.Table:
        starts, stops = find_true_runs(mask, words.bounds)
        rows = np.searchsorted(words.bounds, starts, "right") - 1
        text = (
            pa.nulls(len(rows), pa.binary())
            if is_repeated
            else words.excerpts(starts, stops - starts + width - 1)
        )
        return pa.table(
            {
                "doc": docs[rows],
                "text_key": text_keys[rows],
                "offset": offsets[rows] + starts - words.bounds[rows],
                "windows": stops - starts,
                "repeated": np.full(len(rows), is_repeated),
                "text": text,
            }
        )

    return pa.concat_tables(
        [build_results(repeated, True), build_results(unresolved & ~repeated, False)]
    )


def _run_search_pass(
    texts: DataFrame, config: WindowConfig, shard_words: int
) -> tuple[DataFrame, int]:
    """Run one search pass and return the materialized results and the number of rows that need another pass."""
    passages, total_words = find_shared_passages(texts, config)
    target_parts = when(col("at_home"), sequence(lit(0), col("parts") - 1)).otherwise(
        array("part")
    )
    salted = with_subpartitions(passages, config.width, shard_words // 4).withColumn(
        "part", explode(target_parts)
    )
    sharded = salted.select(
        pmod(xxhash64("home", "part"), lit(total_words // shard_words + 1)).alias(
            "shard"
        ),
        (col("parts") > 1).alias("divided"),
        *("doc", "text_key", "offset", "windows", "at_home", "text"),
    )
    results = sharded.groupBy("shard").applyInArrow(
        lambda shard: _search_shard(shard, config.width, config.gram == config.width),
        SEARCH_RESULTS_SCHEMA,
    )
    return materialize_with_metric(results, count_if(~col("repeated")), "matches")


def _remove_words(texts: pa.Array, spans: pa.Array) -> pa.Array:
    words = WordSpans.of(texts)
    is_removed = spans_to_mask(spans, words.bounds)
    kept_bounds = lengths_to_offsets(~is_removed)[words.bounds]
    kept_words = make_list_array(
        words.excerpts(np.flatnonzero(~is_removed), 1), kept_bounds
    )
    return make_struct_array(
        n_words=np.diff(words.bounds),
        n_removed=np.diff(words.bounds - kept_bounds),
        removed_spans=mask_to_spans(is_removed, words.bounds),
        kept_text=pc.binary_join(kept_words, pa.scalar(b" ")).view(pa.string()),
    )


def remove_repeated_words(
    docs: DataFrame,
    width: int = 50,
    shard_words: int = 500_000,
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Remove every word in a sequence of ``width`` words that also occurs in a document with a smaller id.

    Adds ``n_words``, ``n_removed``, ``removed_spans`` (word offsets with exclusive ends) and ``kept_text``
    (the remaining words joined by single spaces). Words are split on ASCII whitespace and compared
    exactly. Matching uses the original input, and texts are never truncated.

    Null or empty text has no words. Rows with the same id are not deduplicated against each other, and
    each gets the result for its own text. Rows with a null id have no words removed and cause no
    removals from other rows. Empty input yields empty output.

    Args:
        shard_words: Approximate number of words per index. Affects memory use but never the result.
    """
    if width < 1:
        raise ValueError("A run has at least one word.")
    prepare(docs.sparkSession)
    results, num_unresolved = _run_search_pass(
        prepare_texts(docs, doc_id, text),
        WindowConfig(width, -(-width // 2), True),
        shard_words,
    )
    if num_unresolved:
        second_pass_results, _ = _run_search_pass(
            results.filter(~col("repeated")),
            WindowConfig(width, width, True),
            shard_words,
        )
        results = results.unionByName(second_pass_results)

    end = col("offset") + col("windows") + width - 1
    spans = results.filter("repeated").select(
        "doc", "text_key", col("offset").alias("start"), end.alias("end")
    )
    docs_with_spans, struct_col = join_removed_spans(docs, spans, doc_id, text)
    remove_words_udf = chunked_text_udf(
        _remove_words,
        f"struct<n_words: long, n_removed: long, removed_spans: {SPANS_TYPE}, kept_text: string>",
    )
    return expand_struct(
        docs_with_spans,
        remove_words_udf(col(text).cast("binary"), col(struct_col)["spans"]),
    ).drop(struct_col)

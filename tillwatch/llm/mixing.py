"""Mix sources to target weights using systematic sampling.

Within a source, the documents' expected copy counts form consecutive intervals, shifted by a single
random offset. A document is sampled once for each integer that its interval crosses. Its copy count is
therefore its expectation rounded down or up, and the same holds for any run of adjacent documents. Since
adjacent documents are similar in size, a source misses its target by less than its longest document.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    coalesce,
    col,
    count,
    floor,
    inline,
    least,
    lit,
    map_from_arrays,
    pmod,
    regexp_count,
    struct,
    try_element_at,
    when,
    xxhash64,
)

from tillwatch.llm.frames import (
    left_join_as_struct,
    prepare,
    temp_column_name,
    materialize_with_cleanup,
    expand_struct,
    with_prefix_sum,
)
from tillwatch.operators.joins import skew_safe_join

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Decimal sums are order-independent, so the sample does not depend on how the rows are partitioned.
EXACT_DECIMAL_TYPE = "decimal(20, 12)"

# Takes a DataFrame of sources with ``source`` and ``source_size`` columns and adds a ``weight`` column.
WeightFunction = Callable[[DataFrame], DataFrame]


def named_weights(
    weights: Mapping[str | None, float], default: float = 0.0
) -> WeightFunction:
    """Return a weight function that looks up weights by source name. The key None matches a null source."""

    def add_weights(sources_df: DataFrame) -> DataFrame:
        weights_by_name = {
            name: float(weight) for name, weight in weights.items() if name is not None
        }
        weight_map = map_from_arrays(
            lit(list(weights_by_name)).cast("array<string>"),
            lit(list(weights_by_name.values())),
        )
        source_weight = coalesce(
            try_element_at(weight_map, "source"), lit(float(default))
        )
        null_source_weight = float(weights.get(None, default))
        return sources_df.withColumn(
            "weight",
            when(col("source").isNull(), null_source_weight).otherwise(source_weight),
        )

    return add_weights


def cyclic_weights(weights: Sequence[float]) -> WeightFunction:
    """Return a weight function that assigns ``weights`` round-robin to sources in code-point order, nulls last."""

    def add_weights(sources_df: DataFrame) -> DataFrame:
        indexed_df = with_prefix_sum(
            sources_df, "place", lit(1), [col("source").asc_nulls_last()]
        )
        weight = lit([float(weight) for weight in weights])[col("place") % len(weights)]
        return indexed_df.withColumn("weight", weight).drop("place")

    return add_weights


def _with_targets(sources_df: DataFrame, share: float, max_repeats: float) -> DataFrame:
    """Add ``target`` word counts by water-filling: raise the words per unit weight until uncapped sources absorb the excess."""
    size = col("source_size")
    weight = col("weight")
    cap = size * float(max_repeats)
    words_per_weight = 0.0
    while True:
        is_capped = cap <= weight * words_per_weight
        total_words, capped_words, uncapped_weight = sources_df.agg(
            F.sum(size),
            F.sum(when(is_capped, cap).otherwise(0.0)),
            F.sum(when(~is_capped, weight)),
        ).first()
        if (
            not uncapped_weight
            or (
                next_words_per_weight := (share * total_words - capped_words)
                / uncapped_weight
            )
            <= words_per_weight
        ):
            return sources_df.withColumn(
                "target", least(cap, weight * words_per_weight)
            )
        words_per_weight = next_words_per_weight


def _deterministic_uniform(*cols: Column) -> Column:
    """Hash the columns to a uniform value in [0, 1), so that reruns and task retries give the same result."""
    return (pmod(xxhash64(*cols), lit(10**9)) / 10**9).cast(EXACT_DECIMAL_TYPE)


def plan_mix(
    docs: DataFrame,
    weight_fn: WeightFunction,
    share: float = 1.0,
    max_repeats: int = 3,
    seed: int = 0,
    doc_id: str = "doc_id",
    text: str = "text",
    source: str = "source",
) -> DataFrame:
    """Add ``copies``, the number of times each row is sampled, along with the statistics used to compute it.

    ``size`` is the row's word count, ``source_size`` is its source's word count, and ``target`` is the number
    of words the source should contribute. Targets split ``share`` of all words by weight. Each is capped at
    ``max_repeats`` times its source's size, and the excess is redistributed to other sources with nonzero weight.

    A null source is treated as its own source, and a null id as an ordinary id. A null or empty text
    has no words and is never sampled. Texts are never truncated. Documents of equal size are ordered
    pseudo-randomly by ``seed``. Rows with the same id, text and source all count towards their source and
    are sampled as a unit, so each gets the same number of copies. Empty input produces empty output.
    """
    prepare(docs.sparkSession)
    # Wrap keys in structs for null-safe joins: structs compare equal even when their fields are null.
    source_key = struct(col(source).cast("string").alias("source"))
    doc_key = struct(
        col(doc_id).alias("id"),
        xxhash64(col(text)).alias("text"),
        source_key.alias("origin"),
    )
    word_count = coalesce(regexp_count(col(text), lit(WORD_PATTERN)), lit(0)).cast(
        "long"
    )
    counts_df = docs.groupBy(doc_key.alias("identity"), word_count.alias("size")).agg(
        count("*").alias("rows")
    )
    total_words = (col("size") * col("rows")).alias("words")
    sizes_df = materialize_with_cleanup(
        counts_df.select("identity", "identity.origin", "size", total_words), "sizes"
    )

    sources_df = materialize_with_cleanup(
        sizes_df.groupBy("origin.source").agg(F.sum("words").alias("source_size")),
        "sources",
    )
    targets_df = _with_targets(
        materialize_with_cleanup(weight_fn(sources_df), "weights"), share, max_repeats
    )
    doc_targets_df = skew_safe_join(
        sizes_df,
        targets_df.select(struct("source").alias("origin"), "source_size", "target"),
        ["origin"],
    )

    expected_copies = (
        when(col("size") > 0, col("target") / col("source_size"))
        .otherwise(0.0)
        .cast(EXACT_DECIMAL_TYPE)
    )
    order_by = ["words", xxhash64("identity", lit(seed)), "identity"]
    cumulative_df = with_prefix_sum(
        doc_targets_df.withColumn("expected", expected_copies),
        "before",
        col("expected"),
        order_by,
        ["origin"],
    )
    interval_start = col("before") + _deterministic_uniform(col("origin"), lit(seed))
    num_copies = (floor(interval_start + col("expected")) - floor(interval_start)).cast(
        "int"
    )

    plan_df = cumulative_df.select(
        "identity", "size", "source_size", "target", num_copies.alias("copies")
    )
    joined_df, plan_col = left_join_as_struct(docs, {"identity": doc_key}, plan_df)
    return expand_struct(joined_df, col(plan_col)).drop(plan_col)


def mix_sources(
    docs: DataFrame,
    weight_fn: WeightFunction,
    doc_id: str = "doc_id",
    text: str = "text",
    source: str = "source",
    **kwargs,
) -> DataFrame:
    """Return each input row, unchanged, repeated the number of times computed by :func:`plan_mix`."""
    row_col = temp_column_name()
    packed_df = docs.select(doc_id, text, source, struct("*").alias(row_col))
    plan_df = plan_mix(
        packed_df, weight_fn, doc_id=doc_id, text=text, source=source, **kwargs
    )
    return plan_df.select(inline(array_repeat(row_col, col("copies"))))

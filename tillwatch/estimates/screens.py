"""A blocked Bloom filter stored as a table, for compact membership tests with no false negatives.

Each value sets a few bits in one 64-bit word. Words are grouped into fixed-size pages, so the
filter is built by aggregation and probed with a join, and no task has to hold the whole filter.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    call_function,
    col,
    collect_list,
    count,
    floor,
    get,
    lit,
    pmod,
    sort_array,
    struct,
    when,
    xxhash64,
)

from tillwatch.functions.measures import is_true
from tillwatch.operators.joins import skew_safe_join
from tillwatch.runtime import (
    get_broadcast_threshold,
    materialize_and_measure,
    new_work_folder,
)
from tillwatch.sources.tables import SnapshotTable

# 2.5 bytes per value gives a false positive rate of about 0.2%.
BITS_PER_VALUE = 20
NUM_HASH_BITS = 7
WORDS_PER_PAGE = 512

# Keep a broadcast filter below Spark's threshold, leaving headroom for file headers.
BROADCAST_THRESHOLD_FRACTION = 0.75


def _word_index(value: Column, num_words: int) -> Column:
    return pmod(xxhash64(value), lit(num_words))


def _bit_mask(value: Column) -> Column:
    """Return a mask with up to NUM_HASH_BITS bits set. ``shiftleft`` uses only the shift's low six bits."""
    one = lit(1).cast("long")
    shifts = (F.hash(xxhash64(value), lit(n)) for n in range(NUM_HASH_BITS))
    return reduce(
        lambda acc, bit: acc.bitwiseOR(bit),
        (call_function("shiftleft", one, shift) for shift in shifts),
    )


def build_bloom_filter(
    bloom_table: SnapshotTable, values_df: DataFrame, max_bytes: float = math.inf
) -> None:
    """Overwrite the stored Bloom filter using a single-column DataFrame of distinct, non-null values.

    Capping the size at ``max_bytes`` raises the false positive rate but never causes false negatives.
    """
    materialized_df, num_values = materialize_and_measure(
        values_df.toDF("value"), count("*")
    )
    num_words = max(1, math.ceil(min(num_values * BITS_PER_VALUE / 64, max_bytes / 8)))
    value, word_no = col("value"), col("word_no")
    zero_words = materialized_df.sparkSession.range(num_words).select(
        "id", lit(0).cast("long")
    )
    pages = (
        materialized_df.select(
            _word_index(value, num_words).alias("word_no"),
            _bit_mask(value).alias("bits"),
        )
        .union(zero_words)
        .groupBy(word_no)
        .agg(bit_or("bits").alias("bits"))
        .groupBy(floor(word_no / WORDS_PER_PAGE).alias("page_no"))
        .agg(sort_array(collect_list(struct(word_no, "bits")))["bits"].alias("page"))
    )
    bloom_table.replace(pages, {"words": num_words})


def probe_bloom_filter(
    bloom_table: SnapshotTable, df: DataFrame, input_col: str, output_col: str
) -> DataFrame:
    """Add ``output_col``: true if the ``input_col`` value may be in the filter, false if it definitely is not."""
    value = col(input_col)
    word_no = _word_index(value, bloom_table.notes()["words"])
    mask = _bit_mask(value)
    word = get("page", pmod(word_no, lit(WORDS_PER_PAGE)).cast("int"))
    keyed_df = df.withColumn(
        "page_no", when(value.isNotNull(), floor(word_no / WORDS_PER_PAGE))
    )
    might_contain = is_true(word.bitwiseAND(mask) == mask).alias(output_col)
    return skew_safe_join(keyed_df, bloom_table.read(), ["page_no"], "left").select(
        *df.columns, might_contain
    )


def bloom_semi_join(df: DataFrame, lookup_df: DataFrame, join_key: str) -> DataFrame:
    """Return the exact left semi join of ``df`` with ``lookup_df`` on ``join_key``.

    A broadcast-sized Bloom filter drops most non-matching rows map-side first, so they are not
    shuffled even when ``lookup_df`` itself is too large to broadcast.
    """
    spark = df.sparkSession
    lookup_keys = lookup_df.select(join_key).dropna().distinct()
    if (threshold := get_broadcast_threshold(spark)) > 0:
        bloom_table = SnapshotTable(spark, new_work_folder(spark, "screen"))
        build_bloom_filter(
            bloom_table, lookup_keys, BROADCAST_THRESHOLD_FRACTION * threshold
        )
        df = (
            probe_bloom_filter(bloom_table, df, join_key, "_maybe")
            .filter("_maybe")
            .drop("_maybe")
        )
    return skew_safe_join(df, lookup_keys, [join_key], "left_semi")

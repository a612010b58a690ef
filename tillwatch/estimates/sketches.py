"""Distinct card counts, amount quantiles and heavy hitters computed from mergeable sketches."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    date_add,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    percentile_approx,
    sequence,
    when,
    xxhash64,
)

from tillwatch.operators.frames import union_by_name
from tillwatch.rules.places import with_known_city
from tillwatch.sources.tables import DailyTable

# A HyperLogLog sketch with 2**14 registers uses at most 16 KB and has a relative error of about 0.8%.
HLL_PRECISION = 14


def store_card_sketches(
    sketch_table: DailyTable, transactions: DataFrame, terminals: DataFrame
) -> None:
    """Write one HLL sketch of active cards per city and batch, overwriting those batches' existing sketches."""
    sketch_table.replace(
        with_known_city(transactions.filter(col("card_num").isNotNull()), terminals)
        .groupBy("terminal_city", "batch_date")
        .agg(
            count("*").alias("transactions"),
            hll_sketch_agg(xxhash64("card_num"), HLL_PRECISION).alias("sketch"),
        )
    )


def estimate_active_cards(sketches: DataFrame, window_days: int = 7) -> DataFrame:
    """Estimate distinct cards per city, daily and over the trailing ``window_days``, using only the sketches."""
    is_same_day = col("age") == 0
    return (
        sketches.withColumn("age", explode(sequence(lit(0), lit(window_days - 1))))
        .groupBy("terminal_city", date_add("batch_date", "age").alias("batch_date"))
        .agg(
            F.max(when(is_same_day, col("transactions"))).alias("transactions"),
            F.max(when(is_same_day, hll_sketch_estimate("sketch"))).alias("cards_1d"),
            hll_sketch_estimate(hll_union_agg("sketch")).alias(f"cards_{window_days}d"),
        )
        .filter(col("transactions").isNotNull())
    )


def estimate_amount_quantiles(
    transactions: DataFrame, accuracy: int = 10_000
) -> DataFrame:
    """Estimate amount quantiles per operation type and result, with a rank error of at most ``1 / accuracy``."""
    percentiles = (50, 90, 99)
    quantiles = percentile_approx(
        "amt", [percentile / 100 for percentile in percentiles], accuracy
    )
    return (
        transactions.filter(col("amt").isNotNull())
        .groupBy("oper_type", "oper_result")
        .agg(
            count("*").alias("row_count"),
            F.min("amt").alias("min_amt"),
            *(
                quantiles[i].alias(f"p{percentile}")
                for i, percentile in enumerate(percentiles)
            ),
            F.max("amt").alias("max_amt"),
        )
    )


def find_heavy_hitters(
    df: DataFrame, key_columns: Mapping[str, str], min_share: float = 0.005
) -> DataFrame:
    """For each ``key_type: column`` pair, find the values in at least ``min_share`` of the non-null rows.

    ``freqItems`` returns at most ``2 / min_share`` candidates, with no false negatives. A second
    pass counts only those candidates, which gives exact counts without aggregating every key.
    """

    def count_candidates(key_type: str, column: str) -> DataFrame:
        values_df = df.select(col(column).alias("key_value")).dropna()
        (candidates,) = values_df.freqItems(["key_value"], min_share / 2).first()
        grouped = values_df.groupBy(
            when(col("key_value").isin(candidates), col("key_value")).alias("key_value")
        )
        return grouped.agg(
            count("*").alias("key_rows"), lit(key_type).alias("key_type")
        )

    return (
        union_by_name(
            count_candidates(key_type, column)
            for key_type, column in key_columns.items()
        )
        .withColumn("all_rows", F.sum("key_rows").over(Window.partitionBy("key_type")))
        .filter(
            col("key_value").isNotNull()
            & (col("key_rows") / col("all_rows") >= min_share)
        )
        .select("key_type", "key_value", "key_rows", "all_rows")
    )

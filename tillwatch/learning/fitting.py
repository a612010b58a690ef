"""Shared helpers for reproducible model training and evaluation."""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, count_if, floor, lit, try_divide

NUM_SCORE_BINS = 10_000


def deterministic_sum(value: Column) -> Column:
    """Sum as decimals with six places so that, unlike a floating-point sum, the result is independent of row order."""
    return F.sum(value.cast("decimal(18,6)")).cast("double")


@contextmanager
def training_set(
    rows: DataFrame, row_count: int, key: str, features: Sequence[Column], *kept: Column
) -> Iterator[DataFrame]:
    """Yield a cached DataFrame with ``features`` as a vector column, partitioned and sorted by the unique
    ``key``. MLlib seeds apply per partition, so a reproducible fit needs this deterministic layout.
    """
    # Each partition adds overhead to every training iteration, so scale partition count and size together.
    num_partitions = math.ceil(math.sqrt(row_count) / 25)
    vectors = (
        rows.repartition(num_partitions, key)
        .sortWithinPartitions(key)
        .select(array_to_vector(array(*features)).alias("features"), *kept)
        .persist()
    )
    try:
        yield vectors
    finally:
        vectors.unpersist()


def compute_roc_auc(scored: DataFrame) -> DataFrame:
    """Return one row with the ``fraud`` and ``clean`` counts and the ROC AUC of a ``score`` between
    0 and 1. Scores are bucketed into ``NUM_SCORE_BINS`` bins to bound the size of the sort.
    """
    bins = scored.groupBy(floor(col("score") * NUM_SCORE_BINS).alias("bin")).agg(
        count_if("is_fraud").alias("fraud"), count_if(~col("is_fraud")).alias("clean")
    )
    negatives_below = F.sum("clean").over(Window.orderBy("bin")) - col("clean") / 2
    fraud_count, clean_count = (
        coalesce(F.sum(name), lit(0)) for name in ("fraud", "clean")
    )
    return bins.withColumn("pairs", col("fraud") * negatives_below).agg(
        fraud_count.alias("fraud"),
        clean_count.alias("clean"),
        try_divide(F.sum("pairs"), fraud_count.cast("double") * clean_count).alias(
            "area_under_roc"
        ),
    )

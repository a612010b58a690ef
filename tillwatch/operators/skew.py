"""Sampling and thresholds for detecting skewed keys and sizing the slices they are split into."""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

MIN_SLICE_ROWS_SETTING = "spark.tillwatch.minSliceRows"
MIN_SLICE_ROWS = 15_000

# Slices are hash-partitioned, so balancing the partitions takes many slices per partition.
SLICES_PER_PARTITION = 16

# A key is treated as skewed and split if it would fill at least this many slices.
SKEW_THRESHOLD_SLICES = 4
SAMPLES_PER_SLICE = 40


@dataclass(frozen=True)
class SkewSample:
    """A sample used to detect skew. It affects only partitioning, never results.

    Attributes:
        rows: The sampled rows.
        per_slice: The number of sampled rows that represent one slice.
    """

    rows: DataFrame
    per_slice: int

    @property
    def oversized(self) -> int:
        """The minimum sampled row count at which a key is treated as skewed."""
        return SKEW_THRESHOLD_SLICES * self.per_slice


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the initial number of shuffle partitions, before any AQE coalescing."""
    initial_partitions = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return int(initial_partitions or spark.conf.get("spark.sql.shuffle.partitions"))


def rows_per_slice(
    spark: SparkSession, row_count: int, max_slice_rows: float = math.inf
) -> int:
    """Return a slice size that balances rows across the shuffle partitions.

    Without ``max_slice_rows``, the partition count bounds the number of slices. With it, the slice
    size is capped instead, and the number of slices grows with the table.
    """
    balanced_size = row_count // (SLICES_PER_PARTITION * shuffle_partitions(spark))
    return max(
        int(spark.conf.get(MIN_SLICE_ROWS_SETTING, str(MIN_SLICE_ROWS))),
        min(balanced_size, max_slice_rows),
    )


def sample_for_skew(
    df: DataFrame, max_slice_rows: float = math.inf
) -> SkewSample | None:
    """Count and sample ``df``, or return None if it has too few rows for any key to be skewed."""
    row_count = df.count()
    slice_rows = rows_per_slice(df.sparkSession, row_count, max_slice_rows)
    if row_count < SKEW_THRESHOLD_SLICES * slice_rows:
        return None
    samples_per_slice = min(SAMPLES_PER_SLICE, slice_rows)
    return SkewSample(
        df.sample(samples_per_slice / slice_rows, seed=0), samples_per_slice
    )

"""Range-partition skewed keys into slices of bounded size, following each key's sort order.

The slice boundaries of a key form a tree, with each level materialized as a table. A node has at most
FANOUT children, so row, task and broadcast sizes do not grow with the key: one level supports a key of
1e8 rows, and three support 1e14. Assigning a row to its slice takes one join and one binary search per level.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence
from dataclasses import dataclass, field, replace

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    bool_or,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    lit,
    pmod,
    rand,
    row_number,
    sequence,
    size,
    sort_array,
    struct,
    try_element_at,
    when,
)

from tillwatch.operators.joins import count_by, skew_safe_join
from tillwatch.operators.skew import sample_for_skew
from tillwatch.runtime import materialize, materialize_and_measure

Transform = Callable[[DataFrame], DataFrame]

# Capped because a window function buffers an entire slice at a time.
MAX_SLICE_ROWS = 100_000

FANOUT_SETTING = "spark.tillwatch.cutFanout"
FANOUT = 1024


@dataclass(frozen=True)
class SliceBoundaries:
    """Range boundaries that split skewed keys into slices.

    Slice IDs increase with a key's sort order but are not contiguous. An unsplit key has only slice 0.

    Attributes:
        levels: One DataFrame per tree level, holding each ``key`` and slice that is split further
            and its sorted boundaries in ``_cuts``.
        columns: The sort columns that make up a boundary.
        most_cuts: The maximum number of boundaries per tree node.
        has_oversized_tie: Whether rows that tie on ``columns`` would exceed the slice size.
    """

    key: str
    columns: tuple[str, ...]
    most_cuts: int
    levels: tuple[DataFrame, ...] = ()
    has_oversized_tie: bool = False
    slice_column: str = field(default_factory=lambda: f"_slice_{uuid.uuid4().hex[:6]}")

    def assign(self, df: DataFrame) -> DataFrame:
        """Add the slice ID column, derived from the number of boundaries at or before the row on each level."""
        if self.slice_column in df.columns:
            return df

        def binary_search(joined_df: DataFrame) -> DataFrame:
            sort_key = when(col("_cuts").isNotNull(), struct(*self.columns))
            joined_df = joined_df.withColumns({"_point": sort_key, "_child": lit(0)})
            for bit in reversed(range(self.most_cuts.bit_length())):
                probe_index = col("_child") + (1 << bit)
                reaches_boundary = try_element_at("_cuts", probe_index) <= col("_point")
                joined_df = joined_df.withColumn(
                    "_child",
                    when(reaches_boundary, probe_index).otherwise(col("_child")),
                )
            return joined_df

        return self._descend(df, binary_search)

    def repeat(self, lookup_df: DataFrame) -> DataFrame:
        """Replicate each lookup row once per slice of its key."""
        child_indexes = explode(sequence(lit(0), coalesce(array_size("_cuts"), lit(0))))
        return self._descend(
            lookup_df, lambda joined_df: joined_df.withColumn("_child", child_indexes)
        )

    def _descend(self, df: DataFrame, choose_child: Transform) -> DataFrame:
        input_cols = df.columns
        slice_col = self.slice_column
        digit = when(col("_cuts").isNotNull(), col("_child") + 1).otherwise(0)
        df = df.withColumn(slice_col, lit(0).cast("long"))
        for depth, level_df in enumerate(self.levels):
            joined_df = skew_safe_join(
                df,
                level_df if depth else level_df.drop(slice_col),
                [self.key, slice_col][: depth + 1],
                "left",
            )
            df = choose_child(joined_df).select(
                *input_cols,
                (col(slice_col) * (self.most_cuts + 2) + digit).alias(slice_col),
            )
        return df


def _split_oversized_slices(
    boundaries: SliceBoundaries, sample_df: DataFrame, samples_per_slice: int
) -> SliceBoundaries:
    """Add a tree level that splits each oversized slice, first downsampling it to the rows its boundaries need."""
    node_keys = [boundaries.key, boundaries.slice_column]
    sliced_df = boundaries.assign(sample_df)
    oversized_df = count_by(sliced_df, node_keys, "_sampled").filter(
        col("_sampled") >= 2 * samples_per_slice
    )
    downsampled_df = skew_safe_join(sliced_df, oversized_df, node_keys).filter(
        col("_lot") * col("_sampled") <= boundaries.most_cuts * samples_per_slice
    )

    rank = row_number().over(
        Window.partitionBy(*node_keys).orderBy(*boundaries.columns)
    )
    level_df, has_ties = materialize_and_measure(
        downsampled_df.withColumn("_rank", rank)
        .filter(
            (pmod("_rank", lit(samples_per_slice)) == 0)
            & (col("_rank") <= boundaries.most_cuts * samples_per_slice)
        )
        .groupBy(*node_keys)
        .agg(
            sort_array(collect_set(struct(*boundaries.columns))).alias("_cuts"),
            count("*").alias("_wanted"),
        ),
        bool_or(size("_cuts") < col("_wanted")),
        "cuts",
    )
    levels = (*boundaries.levels, level_df.drop("_wanted"))
    return replace(
        boundaries,
        levels=levels,
        has_oversized_tie=boundaries.has_oversized_tie or bool(has_ties),
    )


def find_slice_boundaries(
    df: DataFrame, key: str, order_by: Sequence[str], prepare: Transform | None = None
) -> SliceBoundaries | None:
    """Compute evenly spaced slice boundaries for each skewed key from a sample, or return None if no key is skewed."""
    if not (sample := sample_for_skew(df, MAX_SLICE_ROWS)):
        return None
    sample_df = (
        (prepare(sample.rows) if prepare else sample.rows)
        .filter(col(key).isNotNull())
        .select(key, *order_by)
    )
    sample_df = materialize(sample_df.withColumn("_lot", rand(1)), "sample")
    skewed_keys_df = count_by(sample_df, [key], "_sampled").filter(
        col("_sampled") >= sample.oversized
    )
    (max_key_samples,) = skewed_keys_df.agg(F.max("_sampled")).first()
    if not max_key_samples:
        return None

    num_slices = max_key_samples // sample.per_slice
    boundaries = SliceBoundaries(
        key,
        tuple(order_by),
        min(num_slices, int(df.sparkSession.conf.get(FANOUT_SETTING, str(FANOUT)))),
    )
    sample_df = skew_safe_join(sample_df, skewed_keys_df, [key], "left_semi")
    while boundaries.most_cuts ** len(boundaries.levels) < num_slices:
        boundaries = _split_oversized_slices(boundaries, sample_df, sample.per_slice)
    return boundaries

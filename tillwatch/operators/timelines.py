"""Exact window functions over skewed keys that may be far too large for one task.

A Spark window sends all rows of a key to one task, and adaptive query execution cannot split it. One
corporate card can hold a third of a bank's transactions, so :class:`Timelines` splits such keys itself:

1. A sample identifies the skewed keys and their range boundaries in sort order.
2. The window is partitioned by key and *slice*. An unskewed key is a single slice, and slice size is bounded.
3. The state a slice needs from preceding slices (their last few rows, or their totals) is computed
   from the skewed keys only, and joined to the partition that holds the slice.

The sample only determines the boundaries. Results match a plain window wherever the boundaries fall,
and if no key is skewed the query plan is a plain window.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    desc,
    greatest,
    lit,
    map_from_entries,
    max_by,
    rank,
    row_number,
    struct,
    try_element_at,
    when,
    xxhash64,
)

from tillwatch.operators.cuts import SliceBoundaries, Transform, find_slice_boundaries
from tillwatch.operators.joins import skew_safe_join
from tillwatch.runtime import materialize


@dataclass(frozen=True)
class Timelines:
    """A skew-safe window, partitioned by a non-null ``key`` and sorted by ``order`` ascending, nulls first.

    Results may include a slice column for later calls to reuse; select the columns you need at the end.
    """

    key: str
    order: tuple[str, ...]
    cuts: SliceBoundaries | None

    @classmethod
    def plan(
        cls,
        df: DataFrame,
        key: str,
        order_by: Sequence[str],
        prepare: Transform | None = None,
    ) -> Timelines:
        """Compute slice boundaries. ``df`` may be any cheap DataFrame with the same distribution as the input.
        If the key or sort columns require a join, pass it as ``prepare`` to run it on the sample only.
        """
        return cls(
            key, tuple(order_by), find_slice_boundaries(df, key, order_by, prepare)
        )

    def then_by(
        self, df: DataFrame, *tie_breakers: str, prepare: Transform | None = None
    ) -> Timelines:
        """Append tie-breakers to the sort order. The boundaries, and any existing shuffle, are reused
        unless rows that tie on the original sort order would exceed the slice size."""
        order_by = (*self.order, *tie_breakers)
        if self.cuts and self.cuts.has_oversized_tie:
            return Timelines.plan(df, self.key, order_by, prepare)
        return replace(self, order=order_by)

    def slice_ends(
        self,
        df: DataFrame,
        max_offset: int,
        within: Sequence[str] = (),
        prepare: Transform = lambda df: df,
    ) -> DataFrame:
        """Materialize each slice's last rows as a small ``source_df`` for lags of up to ``max_offset`` rows.

        Several :meth:`lag` calls can then share one extra scan, even after :meth:`then_by`. ``within``
        must include every column that any of them partitions by. If they need columns from a join,
        pass it as ``prepare`` to run it on the skewed keys only.
        """
        if not self.cuts or self.cuts.has_oversized_tie:
            return prepare(df)
        ranked_df = prepare(self._oversized(df)).withColumn(
            "_from_end", rank().over(self._last_first(within))
        )
        return materialize(
            ranked_df.filter(col("_from_end") <= max_offset).drop("_from_end"),
            "slice-ends",
        )

    def lag(
        self,
        df: DataFrame,
        lags: Mapping[str, tuple[str, int]],
        within: Sequence[str] = (),
        source_df: DataFrame | None = None,
    ) -> DataFrame:
        """Add a lag column for each ``name: (column, offset)`` entry in ``lags``.

        The non-null columns in ``within`` further partition a key's rows into independent groups.
        If ``df`` only adds columns to a cheaper DataFrame, pass that as ``source_df`` to read the
        last rows of each slice from it instead.
        """
        window = self._window(within)
        df, source_df = self._distribute(df), df if source_df is None else source_df
        local_lags = {
            name: F.lag(column, offset).over(window)
            for name, (column, offset) in lags.items()
        }
        if not self.cuts:
            return df.withColumns(local_lags)

        position = col("_place")
        global_lags = [
            when(position > offset, col(name))
            .otherwise(try_element_at("_before", position - offset - 1)[column])
            .alias(name)
            for name, (column, offset) in lags.items()
        ]
        lagged_df = df.withColumns(local_lags | {"_place": row_number().over(window)})
        preceding_df = self._rows_before_slices(source_df, lags, within)
        return self._carry(lagged_df, preceding_df, within).select(
            *df.columns, *global_lags
        )

    def running(
        self,
        df: DataFrame,
        sums: Mapping[str, Column],
        maxima: Mapping[str, Column] | None = None,
        within: Sequence[str] = (),
    ) -> DataFrame:
        """Add running sums and maxima up to and including each row. Summed values must not be null."""
        maxima = maxima or {}
        aggregates = {name: (F.sum, value) for name, value in sums.items()}
        aggregates |= {name: (F.max, value) for name, value in maxima.items()}
        running_window = self._window(within).rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        local_totals_df = self._distribute(df).withColumns(
            {
                name: agg_fn(value).over(running_window)
                for name, (agg_fn, value) in aggregates.items()
            }
        )
        if not self.cuts:
            return local_totals_df

        preceding_window = self._across_slices(within).rowsBetween(
            Window.unboundedPreceding, -1
        )
        preceding_totals = struct(
            *(
                agg_fn(name).over(preceding_window).alias(name)
                for name, (agg_fn, _) in aggregates.items()
            )
        )
        carry_df = (
            self._oversized(df)
            .groupBy(self.key, self._slice, *within)
            .agg(
                *(
                    agg_fn(value).alias(name)
                    for name, (agg_fn, value) in aggregates.items()
                )
            )
            .select(self.key, self._slice, *within, preceding_totals.alias("_before"))
        )
        carry = col("_before")
        global_totals = {
            name: col(name) + coalesce(carry[name], lit(0)) for name in sums
        }
        global_totals |= {name: greatest(name, carry[name]) for name in maxima}
        return (
            self._carry(local_totals_df, carry_df, within)
            .withColumns(global_totals)
            .select(*local_totals_df.columns)
        )

    def number(
        self, df: DataFrame, output_col: str, within: Sequence[str] = ()
    ) -> DataFrame:
        """Add a consecutive 64-bit row number, starting at 1 for each key and ``within`` group."""
        return self.running(df, {output_col: lit(1)}, within=within)

    def join(
        self, df: DataFrame, lookup_df: DataFrame, how: str = "inner"
    ) -> DataFrame:
        """Join the result of another method to ``lookup_df`` on the key, without reshuffling that result.

        The slice acts as a salt: a skewed key's lookup rows are replicated for each slice.
        """
        if not self.cuts:
            return df.join(lookup_df, self.key, how)
        if self._slice not in df.columns:
            return skew_safe_join(df, lookup_df, [self.key], how)
        return df.join(self.cuts.repeat(lookup_df), [self.key, self._slice], how)

    @property
    def _slice(self) -> str:
        return self.cuts.slice_column

    def _window(self, within: Sequence[str]) -> WindowSpec:
        """Build the per-slice window spec. The leading hash only speeds up the sort: Spark compares the
        first eight bytes of the first column cheaply, and card numbers all share a prefix.
        """
        partition_cols = [self.key, self._slice] if self.cuts else [self.key]
        sort_prefix = xxhash64(*partition_cols, *within[:1])
        return Window.partitionBy(sort_prefix, *partition_cols, *within).orderBy(
            *self._order_within(within)
        )

    def _order_within(self, within: Sequence[str]) -> list[str]:
        return [column for column in self.order if column not in within]

    def _last_first(self, within: Sequence[str]) -> WindowSpec:
        return Window.partitionBy(self.key, self._slice, *within).orderBy(
            *map(desc, self._order_within(within))
        )

    def _across_slices(
        self, within: Sequence[str], *tie_breakers: Column
    ) -> WindowSpec:
        return Window.partitionBy(self.key, *within).orderBy(self._slice, *tie_breakers)

    def _distribute(self, df: DataFrame) -> DataFrame:
        """Repartition by key and slice only, so that later windows and the join reuse the shuffle."""
        if not self.cuts:
            return df.repartition(self.key)
        return self.cuts.assign(df).repartition(self.key, self._slice)

    def _oversized(self, df: DataFrame) -> DataFrame:
        """Filter to the rows of skewed keys and assign their slice IDs."""
        return self.cuts.assign(
            skew_safe_join(
                df, self.cuts.levels[0].select(self.key), [self.key], "left_semi"
            )
        )

    def _rows_before_slices(
        self, df: DataFrame, lags: Mapping[str, tuple[str, int]], within: Sequence[str]
    ) -> DataFrame:
        """Return the preceding rows that each slice needs for ``lags``. They may span several earlier slices."""
        max_offset = max(offset for _, offset in lags.values())
        lag_values = struct(*sorted({column for column, _ in lags.values()}))
        preceding_window = self._across_slices(within, desc("_from_end")).rowsBetween(
            -max_offset, -1
        )
        return (
            self._oversized(df)
            .withColumn("_from_end", row_number().over(self._last_first(within)))
            .filter(col("_from_end") <= max_offset)
            .withColumn("_before", collect_list(lag_values).over(preceding_window))
            .groupBy(self.key, self._slice, *within)
            .agg(max_by("_before", "_from_end").alias("_before"))
        )

    def _carry(
        self, df: DataFrame, carry_df: DataFrame, within: Sequence[str]
    ) -> DataFrame:
        """Add state from preceding slices as ``_before``, joined as one map per slice to avoid reshuffling ``df``."""
        group_key = struct(*within) if within else lit(0)
        carry_maps_df = carry_df.groupBy(self.key, self._slice).agg(
            map_from_entries(collect_list(struct(group_key, "_before"))).alias(
                "_before"
            )
        )
        joined_df = df.join(
            carry_maps_df.hint("shuffle_hash"), [self.key, self._slice], "left"
        )
        return joined_df.withColumn("_before", try_element_at("_before", group_key))

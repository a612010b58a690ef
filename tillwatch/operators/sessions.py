"""Sessionize events per key without sorting the raw events.

Bucket time into intervals as long as the session gap. Events in the same bucket are always less
than one gap apart, so they can be pre-aggregated. That leaves one row per key and bucket to sort,
which is bounded by the time range regardless of how many events the key has.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if

from tillwatch.functions.measures import is_true
from tillwatch.functions.times import is_gap_under


def extent(start_col: str = "started_at", end_col: str = "ended_at") -> list[Column]:
    """Return the aggregate expressions for a group's ``started_at`` and ``ended_at``."""
    return [F.min(start_col).alias("started_at"), F.max(end_col).alias("ended_at")]


def assign_session_numbers(
    intervals_df: DataFrame, key: str, gap_seconds: int
) -> DataFrame:
    """Add ``session_no`` to possibly overlapping intervals from ``started_at`` to ``ended_at``.

    An interval starts a new session if it begins at least ``gap_seconds`` after all earlier ones ended.
    """
    window = Window.partitionBy(key).orderBy("started_at", "ended_at")
    max_prev_end = F.max("ended_at").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_new_session = ~is_true(
        is_gap_under(max_prev_end, col("started_at"), gap_seconds)
    )
    flagged_df = intervals_df.withColumn("_opens", is_new_session)
    return flagged_df.select(
        *intervals_df.columns, count_if("_opens").over(window).alias("session_no")
    )

"""History tables built from the daily full snapshots of terminals and blacklisted passports.

Days without a snapshot are skipped: two snapshots are consecutive if none lies between them. Every
window here runs over one row per key and snapshot, so the number of days bounds the size of a window
partition, however many duplicates a snapshot contains.
"""

from __future__ import annotations

from datetime import date, timedelta
from itertools import pairwise

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    date_add,
    inline,
    lag,
    least,
    lit,
    max_by,
    struct,
    when,
)

from tillwatch.functions.measures import is_true
from tillwatch.functions.times import OPEN_END_TIMESTAMP, map_days
from tillwatch.operators.frames import distinct_days
from tillwatch.rules.places import get_latest_listings
from tillwatch.schemas import TERMINAL_DETAILS
from tillwatch.sources.tables import SnapshotTable


class SnapshotMergeTracker:
    """Tracks which snapshot dates a table has already merged and which dates in ``rows`` are new."""

    def __init__(self, table: SnapshotTable, rows: DataFrame):
        merged_days = [
            date.fromisoformat(day) for day in table.notes().get("lists", [])
        ]
        self.new = [day for day in distinct_days(rows) if day not in merged_days]
        if merged_days and self.new and self.new[0] < merged_days[-1]:
            raise ValueError(
                f"The list of {self.new[0]} comes after {merged_days[-1]} was merged into {table.path}."
            )
        self.days = merged_days + self.new
        self.latest = max(self.days, default=None)
        self.new_rows = rows.filter(col("batch_date").isin(*self.new))
        self.notes = {"lists": [str(day) for day in self.days]}


def _listings(terminals: DataFrame) -> DataFrame:
    return get_latest_listings(terminals, *TERMINAL_DETAILS).withColumnRenamed(
        "terminal", "terminal_id"
    )


def merge_terminal_history(history: SnapshotTable, terminals: DataFrame) -> DataFrame:
    """Merge any number of daily snapshots into an SCD Type 2 dimension, and return the stored table.

    A version spans consecutive snapshots in which the terminal's attributes are unchanged. Snapshots
    that were already merged are ignored.
    """
    tracker = SnapshotMergeTracker(history, terminals)
    if history.exists() and not tracker.new:
        return history.read()

    open_end_date = lit(OPEN_END_TIMESTAMP.date())
    valid_to_by_day = {
        day: next_day - timedelta(days=1) for day, next_day in pairwise(tracker.new)
    }
    periods_df = _listings(tracker.new_rows).select(
        "terminal_id",
        *TERMINAL_DETAILS,
        col("batch_date").alias("valid_from"),
        coalesce(map_days(col("batch_date"), valid_to_by_day), open_end_date).alias(
            "valid_to"
        ),
    )
    if history.exists():
        closed_valid_to = least("valid_to", lit(tracker.new[0] - timedelta(days=1)))
        periods_df = periods_df.unionByName(
            history.read()
            .withColumn("valid_to", closed_valid_to)
            .select(*periods_df.columns)
        )

    terminal_window = Window.partitionBy("terminal_id").orderBy("valid_from")
    details = struct(*TERMINAL_DETAILS)
    is_contiguous = date_add(lag("valid_to").over(terminal_window), 1) == col(
        "valid_from"
    )
    versions_df = (
        periods_df.withColumn(
            "starts",
            ~is_true(is_contiguous & (lag(details).over(terminal_window) == details)),
        )
        .withColumn("version_no", count_if("starts").over(terminal_window).cast("int"))
        .groupBy("terminal_id", "version_no", *TERMINAL_DETAILS)
        .agg(
            F.min("valid_from").alias("valid_from"), F.max("valid_to").alias("valid_to")
        )
        .withColumn("is_current", col("valid_to") == open_end_date)
    )
    return history.replace(versions_df, tracker.notes)


def diff_terminal_snapshots(terminals: DataFrame) -> DataFrame:
    """Return the terminals added, removed, moved or altered in each snapshot compared with the previous one."""
    days = distinct_days(terminals)
    batch_date = col("batch_date")
    details = struct(*TERMINAL_DETAILS)

    # Emit each row twice: as the new state on its own date and as the old state on the next snapshot date.
    comparison_sides = array(
        struct(batch_date.alias("day"), lit(True).alias("is_new")),
        struct(
            map_days(batch_date, dict(pairwise(days))).alias("day"),
            lit(False).alias("is_new"),
        ),
    )
    old, new = col("old"), col("new")
    change_type = (
        when(old.isNull(), "added")
        .when(new.isNull(), "removed")
        .when(~old["terminal_city"].eqNullSafe(new["terminal_city"]), "moved")
        .otherwise("altered")
    )
    return (
        terminals.filter(col("terminal_id").isNotNull())
        .select(
            "terminal_id", "row_no", details.alias("details"), inline(comparison_sides)
        )
        .filter(col("day").isin(*days[1:]))
        .groupBy(col("day").alias("batch_date"), "terminal_id")
        .agg(
            max_by("details", when(~col("is_new"), col("row_no"))).alias("old"),
            max_by("details", when(col("is_new"), col("row_no"))).alias("new"),
        )
        .filter(~old.eqNullSafe(new))
        .select(
            "batch_date",
            "terminal_id",
            change_type.alias("change_type"),
            *(
                col(f"{side}.{column}").alias(column.replace("terminal", side))
                for side in ("old", "new")
                for column in TERMINAL_DETAILS
            ),
        )
    )


def upsert_current_terminals(
    target_table: SnapshotTable, terminals: DataFrame
) -> DataFrame:
    """Upsert the latest record for each terminal. Snapshots may arrive out of order or more than once."""
    records_df = terminals.filter(col("terminal_id").isNotNull()).select(
        "terminal_id",
        *TERMINAL_DETAILS,
        col("batch_date").alias("first_listed"),
        col("batch_date").alias("last_listed"),
        "row_no",
    )
    if target_table.exists():
        records_df = records_df.unionByName(target_table.read().drop("is_active"))
    latest_record = F.max(struct("last_listed", "row_no", *TERMINAL_DETAILS))
    merged_df = (
        records_df.groupBy("terminal_id")
        .agg(latest_record.alias("newest"), F.min("first_listed").alias("first_listed"))
        .select("terminal_id", "first_listed", "newest.*")
        .select(*records_df.columns)
        .withColumn(
            "is_active",
            col("last_listed") == records_df.agg(F.max("last_listed")).scalar(),
        )
    )
    return target_table.replace(merged_df)


def merge_blacklist_register(
    register: SnapshotTable, blacklist: DataFrame
) -> DataFrame:
    """Merge any number of daily blacklist snapshots into one row per passport, and return the stored table.

    Delisted passports are kept and marked inactive, and ``spells`` counts how many times a passport
    was added to the blacklist. Snapshots that were already merged are ignored.
    """
    tracker = SnapshotMergeTracker(register, blacklist)
    if register.exists() and not tracker.new:
        return register.read()

    initial_count = lit(1).cast("long")
    periods_df = (
        tracker.new_rows.filter(col("passport_num").isNotNull())
        .groupBy("passport_num", col("batch_date").alias("first_listed"))
        .agg(F.min("entry_dt").alias("entry_dt"))
        .withColumns(
            {
                "last_listed": col("first_listed"),
                "lists": initial_count,
                "spells": initial_count,
            }
        )
    )
    if register.exists():
        periods_df = periods_df.unionByName(register.read().drop("is_active"))

    prev_last_listed = lag("last_listed").over(
        Window.partitionBy("passport_num").orderBy("first_listed")
    )
    is_contiguous = map_days(prev_last_listed, dict(pairwise(tracker.days))) == col(
        "first_listed"
    )
    merged_df = (
        periods_df.withColumn("continues", is_contiguous)
        .groupBy("passport_num")
        .agg(
            F.min("entry_dt").alias("entry_dt"),
            F.min("first_listed").alias("first_listed"),
            F.max("last_listed").alias("last_listed"),
            F.sum("lists").alias("lists"),
            (F.sum("spells") - count_if("continues")).alias("spells"),
        )
        .withColumn("is_active", col("last_listed") == lit(tracker.latest))
    )
    return register.replace(merged_df, tracker.notes)

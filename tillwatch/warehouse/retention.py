"""Data retention: expire old feed partitions and delete superseded versions, keeping the full report."""

from __future__ import annotations

import logging
from collections.abc import Iterable
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count_if, isnull, lit

from tillwatch.operators.frames import create_small_df, union_by_name
from tillwatch.runtime import WORK_FOLDER_PATTERN, get_shared_folder
from tillwatch.schemas import DATE, LONG, TEXT, schema_of
from tillwatch.sources.files import Folder
from tillwatch.sources.tables import DailyTable, VersionedStore
from tillwatch.warehouse.layout import Warehouse

log = logging.getLogger(__name__)


class StaleDirectory(NamedTuple):
    """A directory that is no longer referenced by any table."""

    kind: str
    path: str
    size_bytes: int


def _get_feed_tables(warehouse: Warehouse) -> dict[str, DailyTable]:
    return {
        "transactions": warehouse.transactions,
        "terminals": warehouse.terminals,
        "blacklist": warehouse.blacklist,
    }


def find_stale_directories(
    warehouse: Warehouse, stream_roots: Iterable[str] = (), scratch: bool = False
) -> list[StaleDirectory]:
    """List expired feeds, superseded versions, old state under ``stream_roots`` and, optionally, all scratch data.

    Call this only when no job is running: a running job's pending writes and scratch data also look stale.
    """
    spark = warehouse.spark
    stream_folders = [Folder(spark, root) for root in stream_roots]
    state_tables = [
        VersionedStore(spark, f"{root.path}/{name}")
        for root in stream_folders
        for name in root.names("")
    ]
    paths_by_kind = {
        "warehouse": warehouse.superseded_folders(),
        "stream state": [
            folder for table in state_tables for folder in table.superseded_folders()
        ],
    }
    if scratch:
        shared_folder = Folder(spark, get_shared_folder(spark))
        paths_by_kind["scratch"] = [
            f"{shared_folder.path}/{name}"
            for name in shared_folder.names("")
            if WORK_FOLDER_PATTERN.fullmatch(name)
        ]
    return [
        StaleDirectory(kind, path, Folder(spark, path).size())
        for kind, paths in paths_by_kind.items()
        for path in paths
    ]


def apply_retention(warehouse: Warehouse, keep_batches: int) -> list[StaleDirectory]:
    """Expire the feeds of all but the latest finished batches, and delete stale data written by ``warehouse`` itself.

    Expired batches stay finished and keep their rule hits. A feed's partitions are dropped and their row
    counts recorded in one commit before any file is deleted, so an interrupted cleanup is safe to rerun.
    Returns the stale directories left by other runs, which only their owner may delete.
    """
    if keep_batches < 0:
        raise ValueError("The number of batches to keep cannot be negative.")
    finished_batches = warehouse.ledger.finished()
    expired_batches = set(
        finished_batches[: max(len(finished_batches) - keep_batches, 0)]
    )
    for table in _get_feed_tables(warehouse).values():
        if days_to_purge := expired_batches & set(table.days()):
            row_counts = {
                str(day): row_count
                for day, row_count in table.read(days_to_purge)
                .groupBy("batch_date")
                .count()
                .collect()
            }
            table.forget(
                days_to_purge,
                {"purged_rows": table.notes().get("purged_rows", {}) | row_counts},
            )

    stale_before = find_stale_directories(warehouse)
    for table in warehouse.tables():
        table.release_own_copies()
    stale_after = find_stale_directories(warehouse)
    log.info(
        "Freed %d bytes.",
        sum(directory.size_bytes for directory in set(stale_before) - set(stale_after)),
    )
    return stale_after


def summarize_storage(warehouse: Warehouse) -> DataFrame:
    """Return ``stored_rows`` and ``purged_rows`` for each table, per finished batch for partitioned tables."""
    daily_tables = _get_feed_tables(warehouse) | {"report": warehouse.report}
    snapshot_tables = {
        name.removeprefix("bank_"): table for name, table in warehouse.bank.items()
    }
    snapshot_tables["cardholders"] = warehouse.cardholders

    expected_rows = [(name, None, 0) for name in snapshot_tables]
    for name, table in daily_tables.items():
        purged_counts = table.notes().get("purged_rows", {})
        expected_rows += [
            (name, day, purged_counts.get(str(day), 0))
            for day in warehouse.ledger.finished()
        ]
    expected_df = create_small_df(
        warehouse.spark,
        expected_rows,
        schema_of(table_name=TEXT, batch_date=DATE, purged_rows=LONG),
    )
    stored_dfs = [
        table.read().select(
            lit(name).alias("table_name"),
            *(["batch_date"] if name in daily_tables else []),
        )
        for name, table in (daily_tables | snapshot_tables).items()
        if table.exists()
    ]
    return (
        union_by_name([expected_df, *stored_dfs])
        .groupBy("table_name", "batch_date")
        .agg(
            count_if(isnull("purged_rows")).alias("stored_rows"),
            F.max("purged_rows").alias("purged_rows"),
        )
        .dropna(subset=["purged_rows"])
    )

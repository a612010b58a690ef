"""Client, account and card dimension loads: full refresh with primary key validation, or incremental sync."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, struct, when

from tillwatch.functions.measures import is_true
from tillwatch.operators.joins import count_by
from tillwatch.rules.holders import build_cardholders
from tillwatch.runtime import run_in_parallel
from tillwatch.schemas import BANK_TABLES
from tillwatch.sources.tables import PendingWrite, CsvExtractTable, SnapshotTable
from tillwatch.warehouse.erasure import conceal
from tillwatch.warehouse.layout import Warehouse


class DuplicateKeyError(Exception):
    """Raised when a refresh is rejected because it contains duplicate primary keys."""


@dataclass(frozen=True)
class StagedRefresh:
    """A staged, unpublished refresh and the result of its primary key validation."""

    draft: PendingWrite
    offered_rows: int
    repeated_keys: int

    @property
    def accepted(self) -> bool:
        return self.repeated_keys == 0


def get_duplicate_keys_table(table: SnapshotTable) -> SnapshotTable:
    """Return the table that lists the duplicate keys from the last rejected refresh of ``table``."""
    return SnapshotTable(table.spark, f"{table.path}_refused_keys")


def _stage_and_validate(table: SnapshotTable, rows: DataFrame) -> StagedRefresh:
    """Stage ``rows`` and check them for duplicate keys.

    Validation runs on the staged copy, so a live source is read once and cannot change after the check.
    """
    pending_write = table.draft(rows)
    key_counts_df = count_by(pending_write.rows, rows.columns[:1], "row_count")
    is_duplicate = (col("row_count") > 1) & col(rows.columns[0]).isNotNull()
    row_count, duplicate_key_count = key_counts_df.agg(
        F.sum("row_count"), count_if(is_duplicate)
    ).first()
    if duplicate_key_count:
        get_duplicate_keys_table(table).replace(key_counts_df.filter(is_duplicate))
    return StagedRefresh(pending_write, row_count or 0, duplicate_key_count)


def try_refresh_dimension(
    warehouse: Warehouse, table_name: str, rows: DataFrame
) -> DataFrame:
    """Overwrite one bank table with ``rows`` unless they have duplicate keys, and return a one-row summary."""
    table = warehouse.bank[table_name]
    refresh = _stage_and_validate(table, conceal(warehouse, rows))
    if refresh.accepted:
        refresh.draft.publish()
    return table.read().agg(
        lit(table_name).alias("source_table"),
        lit(refresh.offered_rows).cast("long").alias("offered_rows"),
        lit(refresh.repeated_keys).cast("long").alias("repeated_keys"),
        lit(refresh.accepted).alias("accepted"),
        count("*").alias("stored_rows"),
    )


def refresh_dimensions(warehouse: Warehouse, bank_dfs: Mapping[str, DataFrame]) -> None:
    """Overwrite all the given bank tables, or none of them if any has a duplicate key."""
    staging_tasks = [
        partial(_stage_and_validate, warehouse.bank[name], conceal(warehouse, df))
        for name, df in bank_dfs.items()
    ]
    refreshes = dict(zip(bank_dfs, run_in_parallel(warehouse.spark, *staging_tasks)))
    errors = [
        f"{name} has {refresh.repeated_keys} repeated keys, listed in {get_duplicate_keys_table(warehouse.bank[name]).path}"
        for name, refresh in refreshes.items()
        if not refresh.accepted
    ]
    if errors:
        raise DuplicateKeyError("; ".join(errors))
    for refresh in refreshes.values():
        refresh.draft.publish()


def refresh_bank(warehouse: Warehouse, bank_dfs: Mapping[str, DataFrame]) -> DataFrame:
    """Overwrite clients, accounts and cards, and rebuild the cardholder table from them.

    Returns the cardholders for the fraud rules. The rules also need erased clients' passports, so if
    there are erasures, the result is built from the source clients rather than the stored ones.
    """
    refresh_dimensions(warehouse, bank_dfs)
    clients_df, accounts_df, cards_df = (
        warehouse.bank[name].read() for name in BANK_TABLES
    )
    cardholders_df = warehouse.cardholders.replace(
        build_cardholders(clients_df, accounts_df, cards_df)
    )
    return (
        build_cardholders(bank_dfs["bank_clients"], accounts_df, cards_df)
        if warehouse.erasures.exists()
        else cardholders_df
    )


def extract_bank(
    spark: SparkSession, bank_dfs: Mapping[str, DataFrame], folder: str
) -> dict[str, DataFrame]:
    """Overwrite each table's CSV extract in ``folder``, and return the extracts as read back."""
    write_tasks = [
        partial(
            CsvExtractTable(spark, f"{folder}/{name}", BANK_TABLES[name]).replace, df
        )
        for name, df in bank_dfs.items()
    ]
    return dict(zip(bank_dfs, run_in_parallel(spark, *write_tasks)))


def sync_dimension_changes(
    table: SnapshotTable, source_df: DataFrame, sync_date: date
) -> DataFrame:
    """Incrementally update a dimension from the rows created or updated since its last sync.

    The source's first column is its key, and ``create_dt`` and ``update_dt`` are its audit dates.
    Rows with a null ``create_dt`` and rows missing from the table are always loaded. Keys removed from
    the source are soft-deleted and keep their last values; ``sync_action`` records each row's change.
    The sync date is committed atomically with the rows, so the high-water mark never gets ahead of the data.
    """
    key_column, *value_columns = source_df.columns
    metadata = {"synced_on": str(sync_date)}
    if not table.exists():
        return table.replace(
            source_df.withColumn("sync_action", lit("inserted")), metadata
        )

    last_sync_date = date.fromisoformat(table.notes()["synced_on"])
    stored_df = table.read().select(
        key_column, struct(*value_columns).alias("stored"), "sync_action"
    )
    incoming_df = source_df.select(key_column, struct(*value_columns).alias("offered"))
    is_deleted = col("offered").isNull()
    is_new_key = ~is_true(col("sync_action") != "deleted")
    is_updated = is_true(col("offered.update_dt") >= last_sync_date)
    is_created = ~is_true(col("offered.create_dt") < last_sync_date)
    current_values = when(
        ~is_deleted & (is_new_key | is_updated | is_created), col("offered")
    ).otherwise(col("stored"))
    sync_action = (
        when(is_deleted, "deleted")
        .when(is_new_key, "inserted")
        .when(is_updated, "updated")
        .otherwise("unchanged")
    )
    merged_df = stored_df.join(incoming_df, key_column, "full").select(
        key_column,
        *(current_values[name].alias(name) for name in value_columns),
        sync_action.alias("sync_action"),
    )
    return table.replace(merged_df, metadata)

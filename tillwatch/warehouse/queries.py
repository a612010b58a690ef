"""Predefined loads and merges over a folder of staged tables.

Each load or merge writes to a new directory in the shared folder and returns the table as read back.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tillwatch.functions.times import DEFAULT_RUN_TIME
from tillwatch.operators.frames import distinct_days, split_by_batch_range
from tillwatch.rules.holders import staged_inputs
from tillwatch.runtime import new_work_folder
from tillwatch.schemas import BANK_TABLES, TERMINAL_DETAILS
from tillwatch.sources.extracts import UTF_8, WINDOWS_1251
from tillwatch.sources.inbox import (
    BLACKLIST_FEED,
    TERMINAL_FEED,
    TRANSACTION_FEED,
    Inbox,
    list_batches,
)
from tillwatch.sources.staged import StagedTables
from tillwatch.sources.tables import DailyTable, CsvExtractTable, SnapshotTable
from tillwatch.warehouse import enrichment, histories
from tillwatch.warehouse.dimensions import refresh_dimensions
from tillwatch.warehouse.layout import Warehouse
from tillwatch.warehouse.redeliveries import merge_transactions


def _load_through_extract(
    spark: SparkSession, folder: str, table_name: str, charset: str
) -> DataFrame:
    root = new_work_folder(spark, "warehouse")
    extract_table = CsvExtractTable(
        spark, f"{root}/extracts/{table_name}", BANK_TABLES[table_name], charset
    )
    warehouse = Warehouse(spark, root)
    refresh_dimensions(
        warehouse,
        {
            table_name: extract_table.replace(
                StagedTables(spark, folder).bank[table_name]
            )
        },
    )
    return warehouse.bank[table_name].read()


def load_clients(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the clients in Windows-1251 and refresh their dimension from that extract."""
    return _load_through_extract(spark, folder, "bank_clients", WINDOWS_1251)


def load_accounts(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the accounts and refresh their dimension from that extract."""
    return _load_through_extract(spark, folder, "bank_accounts", UTF_8)


def load_cards(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the cards and refresh their dimension from that extract, preserving whitespace padding."""
    return _load_through_extract(spark, folder, "bank_cards", UTF_8)


def batch_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """List the batches in the inbox with their missing feeds, and flag the next batch to load."""
    return list_batches(Inbox(StagedTables(spark, folder).inbox_files).files)


def terminal_history_merge(spark: SparkSession, folder: str) -> DataFrame:
    """Build the SCD Type 2 terminal dimension from the earlier snapshots, then merge in the later ones."""
    history = SnapshotTable(spark, new_work_folder(spark, "terminal-history"))
    for snapshots_df in split_by_batch_range(StagedTables(spark, folder).terminals, 2):
        histories.merge_terminal_history(history, snapshots_df)
    return history.read()


def terminal_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Return the terminals added, removed, moved or altered between consecutive daily snapshots."""
    return histories.diff_terminal_snapshots(StagedTables(spark, folder).terminals)


def blacklist_register_merge(spark: SparkSession, folder: str) -> DataFrame:
    """Build the passport blacklist register from the earlier snapshots, then merge in the later ones."""
    register = SnapshotTable(spark, new_work_folder(spark, "blacklist-register"))
    for snapshots_df in split_by_batch_range(StagedTables(spark, folder).blacklist, 2):
        histories.merge_blacklist_register(register, snapshots_df)
    return register.read()


def transactions_merge(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert the latest record for each transaction: merge the earlier batches, then the later ones,
    then the last batch again to simulate a job retry."""
    transactions_df = StagedTables(spark, folder).transactions
    fact_table = DailyTable(spark, new_work_folder(spark, "merged-transactions"))
    days = distinct_days(transactions_df)
    retried_batch_df = transactions_df.filter(col("batch_date").isin(*days[-1:]))
    for batches_df in [
        *split_by_batch_range(transactions_df, 2, days),
        retried_batch_df,
    ]:
        merge_transactions(fact_table, batches_df)
    return fact_table.read()


def transactions_enriched(spark: SparkSession, folder: str) -> DataFrame:
    """Write transactions enriched with cardholder, terminal and document status, partitioned by batch."""
    table = DailyTable(spark, new_work_folder(spark, "enriched-transactions"))
    enrichment.write_enriched_transactions(table, staged_inputs(spark, folder))
    return table.read()


def transactions_terminal_asof(spark: SparkSession, folder: str) -> DataFrame:
    """Join each transaction to its terminal's last known location as of the transaction date."""
    staged = StagedTables(spark, folder)
    return enrichment.join_terminals_as_of(staged.transactions, staged.terminals)

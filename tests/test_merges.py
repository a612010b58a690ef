"""Tests that merges are idempotent and independent of how the input is batched."""

from __future__ import annotations

import pytest
from pyspark.sql.functions import concat, lit

from tests.helpers import assert_matches_sql
from tillwatch.operators.frames import split_by_batch_range
from tillwatch.sources.staged import StagedTables
from tillwatch.sources.tables import DailyTable, SnapshotTable
from tillwatch.warehouse import sql
from tillwatch.warehouse.histories import (
    merge_blacklist_register,
    merge_terminal_history,
)
from tillwatch.warehouse.redeliveries import merge_transactions


@pytest.mark.parametrize(
    ("merge", "feed", "expected"),
    [
        (merge_terminal_history, "terminals", sql.TERMINAL_HISTORY_MERGE),
        (merge_blacklist_register, "blacklist", sql.BLACKLIST_REGISTER_MERGE),
    ],
    ids=["terminals", "blacklist"],
)
@pytest.mark.parametrize("merges", [1, 5])
def test_snapshot_merge_is_idempotent_and_independent_of_batching(
    spark, awkward_folder, tmp_path, merge, feed, expected, merges
):
    table = SnapshotTable(spark, str(tmp_path))
    increments = split_by_batch_range(
        getattr(StagedTables(spark, awkward_folder), feed), merges
    )
    for snapshots_df in [*increments, increments[-1]]:
        merge(table, snapshots_df)
    assert_matches_sql(table.read(), awkward_folder, expected)


def test_rejects_out_of_order_snapshot(spark, awkward_folder, tmp_path):
    history = SnapshotTable(spark, str(tmp_path))
    earlier_df, later_df = split_by_batch_range(
        StagedTables(spark, awkward_folder).terminals, 2
    )
    merge_terminal_history(history, later_df)
    with pytest.raises(ValueError, match="comes after"):
        merge_terminal_history(history, earlier_df)


def test_transaction_merge_is_independent_of_batch_order(
    spark, awkward_folder, tmp_path
):
    fact_table = DailyTable(spark, str(tmp_path))
    transactions_df = StagedTables(spark, awkward_folder).transactions
    early_df, _, late_df = split_by_batch_range(transactions_df, 3)
    for increment_df in (late_df, early_df, transactions_df):
        merge_transactions(fact_table, increment_df)
    assert_matches_sql(fact_table.read(), awkward_folder, sql.TRANSACTIONS_MERGE)


def test_partitions_without_redelivered_ids_are_not_rewritten(
    spark, awkward_folder, tmp_path
):
    fact_table = DailyTable(spark, str(tmp_path))
    early_df, late_df = split_by_batch_range(
        StagedTables(spark, awkward_folder).transactions, 2
    )
    merge_transactions(fact_table, early_df)
    initial_folders = set(fact_table.current_folders())
    merge_transactions(
        fact_table, late_df.withColumn("trans_id", concat(lit("new"), "trans_id"))
    )
    assert initial_folders < set(fact_table.current_folders())

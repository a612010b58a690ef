"""Tests for physical plan properties that only affect performance at scale."""

from __future__ import annotations

import re
from datetime import date

from tests.helpers import session_settings
from tillwatch.operators.frames import distinct_days
from tillwatch.operators.skew import MIN_SLICE_ROWS_SETTING
from tillwatch.rules.queries import fraud_account
from tillwatch.sources.inbox import TRANSACTION_FEED, Inbox
from tillwatch.sources.staged import StagedTables
from tillwatch.steps.queries import (
    filter_account_expired,
    filter_passport_expired,
    join_account_card,
    join_transaction_terminal,
    project_report_row,
)
from tillwatch.warehouse.queries import transactions_enriched

NO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


def capture_plan(df, capsys, mode="simple"):
    df.explain(mode)
    return capsys.readouterr().out


def find_table_scans(formatted_plan, table):
    return [
        node for node in formatted_plan.split("\n\n") if f"/{table}.parquet" in node
    ]


def test_all_four_rules_share_one_scan_and_one_shuffle_by_card(
    spark, small_folder, capsys
):
    with session_settings(spark, NO_BROADCAST_CONF):
        plan = capture_plan(project_report_row(spark, small_folder), capsys)
    assert len(re.findall(r"FileScan parquet \[trans_id", plan)) == 1
    # One exchange for the transactions and one for the cardholders.
    assert len(re.findall(r"Exchange hashpartitioning\(card_num", plan)) == 2
    assert not re.search("Python|Cartesian|NestedLoop|SinglePartition", plan)


def test_single_rule_prunes_unused_columns_and_windows(spark, small_folder, capsys):
    plan = capture_plan(fraud_account(spark, small_folder), capsys)
    assert not re.search("terminal|amt|oper_result|entry_dt|Window", plan)


def test_skewed_card_adds_no_scan_or_broadcast(spark, small_folder, capsys):
    with session_settings(spark, NO_BROADCAST_CONF | {MIN_SLICE_ROWS_SETTING: "50"}):
        plan = capture_plan(
            project_report_row(spark, small_folder), capsys, "formatted"
        )
    assert "slice-ends" in plan and "Broadcast" not in plan
    assert (
        len(find_table_scans(plan, "card_transactions"))
        == len(find_table_scans(plan, "terminal_snapshots"))
        == 1
    )


def test_key_filters_are_pushed_down_to_lookup_scans(spark, small_folder, capsys):
    single_day_df = join_transaction_terminal(spark, small_folder).filter(
        "batch_date = DATE '2023-12-05'"
    )
    (terminals_scan,) = find_table_scans(
        capture_plan(single_day_df, capsys, "formatted"), "terminal_snapshots"
    )
    single_client_df = join_account_card(spark, small_folder).filter("client_id = '7'")
    (clients_scan,) = find_table_scans(
        capture_plan(single_client_df, capsys, "formatted"), "bank_clients"
    )
    assert (
        "EqualTo(batch_date" in terminals_scan and "EqualTo(client_id" in clients_scan
    )


def test_batch_filter_is_pushed_down_to_inbox_scan(spark, small_folder, capsys):
    files_df = Inbox(StagedTables(spark, small_folder).inbox_files).delivered(
        TRANSACTION_FEED, batches=[date(2024, 1, 2)]
    )
    (scan,) = find_table_scans(
        capture_plan(files_df, capsys, "formatted"), "inbox_files"
    )
    assert "StringEndsWith(path,transactions_02012024.txt)" in scan


def test_expiry_steps_do_not_scan_blacklist(spark, small_folder, capsys):
    for step in (filter_account_expired, filter_passport_expired):
        assert not find_table_scans(
            capture_plan(step(spark, small_folder), capsys, "formatted"),
            "passport_blacklist",
        )


def test_writes_one_file_per_day_without_partition_coalescing(spark, small_folder):
    with session_settings(
        spark,
        NO_BROADCAST_CONF | {"spark.sql.adaptive.coalescePartitions.enabled": "false"},
    ):
        enriched_df = transactions_enriched(spark, small_folder)
    assert len(enriched_df.inputFiles()) == len(distinct_days(enriched_df))

"""End-to-end tests for the daily job and the backfill."""

from __future__ import annotations

import json
import time
from dataclasses import replace
from datetime import date, timezone
from pathlib import Path

import pytest

from tests.awkward_bank import BATCHES, INBOX_BATCHES
from tests.helpers import (
    assert_matches_sql,
    assert_same_rows,
    read_table,
    collect_tuples,
    unpack_inbox,
    make_workbook,
    write_tables,
)
from tests.plain_loaders import SHEET_COLUMNS, read_inbox
from tillwatch.cli import main
from tillwatch.functions.times import DEFAULT_RUN_TIME
from tillwatch.plans.backfill import Backfill
from tillwatch.rules.holders import staged_inputs
from tillwatch.rules.queries import fraud_report
from tillwatch.rules.report import RUSSIAN_LABELS, replace_batches
from tillwatch.rules.settings import DOCUMENT_RULES, RuleConfig
from tillwatch.rules.sql import FRAUD_REPORT
from tillwatch.schemas import BANK_TABLES
from tillwatch.sources.staged import StagedTables
from tillwatch.steps.queries import fn_run_timestamp
from tillwatch.warehouse.layout import Warehouse

FEED_TABLES = {
    "card_transactions": "transactions",
    "passport_blacklist": "passport_blacklist",
    "terminal_snapshots": "terminals",
}


def stage_inbox(source_folder, batch_dates, target_folder):
    """Stage a copy of the bank tables together with the given inbox batches, parsed without Spark."""
    feeds, _ = read_inbox(read_table(source_folder, "inbox_files"))
    rows_by_table = {
        table: [row for row in feeds[feed] if row["batch_date"] in batch_dates]
        for table, feed in FEED_TABLES.items()
    }
    return write_tables(
        target_folder,
        **{name: read_table(source_folder, name) for name in BANK_TABLES},
        **rows_by_table,
    )


def write_office_batch(office_folder, transactions=("1",), day=2, **overrides):
    """Write one office's synthetic batch for a day in January, blacklisting every passport in the edge-case dataset."""
    lines = [f"{trans_id};2024-01-02 10:00:00;5;C2" for trans_id in transactions]
    files = {
        "transactions": "\n".join(["header", *lines]).encode(),
        "passport_blacklist": make_workbook(
            [["passport", "date"], *([f"P{n}"] for n in range(14))]
        ),
        "terminals": make_workbook([SHEET_COLUMNS["terminals"]]),
    }
    office_folder.mkdir(parents=True, exist_ok=True)
    for feed, content in (files | overrides).items():
        (
            office_folder
            / f"{feed}_{day:02}012024.{'txt' if feed == 'transactions' else 'xlsx'}"
        ).write_bytes(content)


def test_missing_run_time_uses_one_current_utc_timestamp_for_all_rows(
    spark, awkward_folder
):
    assert spark.conf.get("spark.sql.session.timeZone") != "UTC"
    start_time = int(time.time())
    (timestamp,) = {
        row.report_dt
        for row in fn_run_timestamp(spark, awkward_folder, run_time=None).collect()
    }
    assert (
        start_time <= timestamp.replace(tzinfo=timezone.utc).timestamp() <= time.time()
    )


def test_resumed_backfill_does_not_rewrite_finished_batches(
    spark, awkward_folder, tmp_path
):
    warehouse = Warehouse(spark, str(tmp_path))
    backfill = Backfill(
        StagedTables(spark, awkward_folder), warehouse, DEFAULT_RUN_TIME
    )
    first_batches = backfill.run(most_batches=2)
    initial_folders = (
        warehouse.transactions.current_folders() + warehouse.report.current_folders()
    )
    remaining_batches = backfill.run()

    assert first_batches + remaining_batches == [
        day for day, is_complete in backfill.batches().items() if is_complete
    ]
    assert set(initial_folders) < set(
        warehouse.transactions.current_folders() + warehouse.report.current_folders()
    )
    assert backfill.run() == []
    assert_same_rows(
        collect_tuples(fraud_report(spark, str(tmp_path))),
        collect_tuples(warehouse.finished_report()),
    )


def test_redelivery_replaces_only_its_own_batch(spark, awkward_folder, tmp_path):
    report = Warehouse(spark, str(tmp_path)).report
    inputs = staged_inputs(spark, awkward_folder)
    rules, (redelivered_batch, withdrawn_batch) = (
        RuleConfig(DOCUMENT_RULES),
        BATCHES[-2:],
    )
    replace_batches(report, inputs, BATCHES, DEFAULT_RUN_TIME, rules)
    rows_before = collect_tuples(report.read())

    redelivery = replace(
        inputs, transactions=inputs.of_batches([redelivered_batch]).transactions
    )
    replace_batches(
        report,
        redelivery,
        [redelivered_batch, withdrawn_batch],
        DEFAULT_RUN_TIME,
        rules,
    )
    assert {redelivered_batch, withdrawn_batch} < {row[-1] for row in rows_before}
    assert_same_rows(
        collect_tuples(report.read()),
        [row for row in rows_before if row[-1] != withdrawn_batch],
    )
    with pytest.raises(ValueError, match="across batches"):
        replace_batches(
            report, inputs, BATCHES, DEFAULT_RUN_TIME, RuleConfig(across_batches=True)
        )


def test_cli_builds_report_from_inbox_files(spark, awkward_folder, tmp_path):
    inbox_path = unpack_inbox(awkward_folder, tmp_path / "inbox")
    warehouse_path = str(tmp_path / "warehouse")
    Path(tmp_path, "rules.json").write_text(json.dumps({"enabled": ["city_hop"]}))
    daily_args = [
        "daily",
        "--inbox",
        inbox_path,
        "--staged",
        awkward_folder,
        "--rules",
        f"{tmp_path}/rules.json",
    ]

    # The third batch has a corrupt workbook, so --catch-up processes two batches and then exits with an error.
    assert (
        main(
            [
                *daily_args,
                "--warehouse",
                warehouse_path,
                "--run-time",
                str(DEFAULT_RUN_TIME),
                "--catch-up",
            ]
        )
        == 1
    )
    assert (
        main(
            [
                "report",
                "--warehouse",
                warehouse_path,
                "--russian",
                "--output",
                f"{tmp_path}/report",
            ]
        )
        == 0
    )
    city_hop_sql = f"{FRAUD_REPORT} WHERE event_type = 'city_hop'"
    assert_matches_sql(
        spark.read.parquet(f"{tmp_path}/report"),
        stage_inbox(awkward_folder, INBOX_BATCHES[:2], tmp_path / "expected"),
        f"SELECT * REPLACE ('{RUSSIAN_LABELS['city_hop']}' AS event_type) FROM ({city_hop_sql})",
    )


def test_cli_lists_and_runs_queries(spark, awkward_folder, capsys):
    assert (
        main(["list"]) == main(["query", "next_batch", "--tables", awkward_folder]) == 0
    )
    stdout = capsys.readouterr().out
    assert (
        "fraud_report: Apply all four rules" in stdout
        and str(INBOX_BATCHES[0]) in stdout
    )


def test_cli_report_fails_on_nonexistent_warehouse_path(spark, tmp_path):
    assert main(["report", "--warehouse", f"{tmp_path}/typo"]) == 1

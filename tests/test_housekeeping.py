"""Retention and erasure delete files written by the same process and only list files written by others."""

from __future__ import annotations

from pathlib import Path
from unittest.mock import patch

import pyarrow.parquet as pq
import pytest
from tests.helpers import assert_matches_sql
from tillwatch.cli import main
from tillwatch.functions.times import DEFAULT_RUN_TIME
from tillwatch.plans.backfill import Backfill
from tillwatch.plans.sql import WAREHOUSE_RETENTION
from tillwatch.runtime import run_in_parallel, materialize, own_scratch
from tillwatch.schemas import TEXT
from tillwatch.sources.files import ManagedFolder
from tillwatch.sources.staged import StagedTables
from tillwatch.sources.tables import SnapshotTable
from tillwatch.warehouse.layout import Warehouse
from tillwatch.warehouse.retention import apply_retention, summarize_storage


def data_files(folder):
    return set(Path(folder).rglob("*.parquet"))


def test_retention_deletes_only_own_files_and_resumes_after_failure(
    spark, awkward_folder, tmp_path
):
    warehouse = Warehouse(spark, str(tmp_path))
    backfill = Backfill(
        StagedTables(spark, awkward_folder), warehouse, DEFAULT_RUN_TIME
    )
    backfill.run()
    initial_files = data_files(tmp_path)

    listed_folders = apply_retention(Warehouse(spark, str(tmp_path)), keep_batches=1)
    assert (
        listed_folders
        and all(folder.size_bytes for folder in listed_folders)
        and data_files(tmp_path) == initial_files
    )

    with patch.object(ManagedFolder, "remove", side_effect=OSError), pytest.raises(
        OSError
    ):
        apply_retention(warehouse, keep_batches=1)
    assert apply_retention(warehouse, keep_batches=1) == []
    current_folders = [
        folder for table in warehouse.tables() for folder in table.current_folders()
    ]
    assert (
        data_files(tmp_path)
        == set().union(*map(data_files, current_folders))
        < initial_files
    )
    assert backfill.run() == []
    assert_matches_sql(
        summarize_storage(warehouse), awkward_folder, WAREHOUSE_RETENTION
    )


def test_run_deletes_only_its_own_scratch_data(spark):
    outer_df = materialize(spark.range(3))
    with own_scratch(spark):
        (scratch_files,) = run_in_parallel(
            spark, lambda: materialize(spark.range(3)).inputFiles()
        )
    assert scratch_files and not any(
        Path(file.removeprefix("file:")).exists() for file in scratch_files
    )
    assert outer_df.count() == 3


def test_cli_lists_superseded_stream_state_and_scratch_data(spark, tmp_path, capsys):
    state_table = SnapshotTable(spark, f"{tmp_path}/stream/current")
    for _ in range(2):
        state_table.replace(materialize(spark.range(1), "leftover"))
    assert (
        main(
            [
                "superseded",
                "--warehouse",
                f"{tmp_path}/warehouse",
                "--streams",
                f"{tmp_path}/stream",
            ]
        )
        == 0
    )
    lines = [line.split("\t") for line in capsys.readouterr().out.splitlines()]
    assert (
        [path for kind, path, _ in lines if kind == "stream state"]
        == state_table.superseded_folders()
        != []
    )
    assert (
        sum(kind == "scratch" and "/leftover-" in path for kind, path, _ in lines) == 2
    )


def test_erase_and_expire_from_another_process_only_list_superseded_files(
    spark, awkward_folder, tmp_path, capsys
):
    root = f"{tmp_path}/warehouse"
    Backfill(
        StagedTables(spark, awkward_folder), Warehouse(spark, root), DEFAULT_RUN_TIME
    ).run()
    initial_files = data_files(root)
    report = Warehouse(spark, root).report
    client_id = report.traced().dropna().first().client_id
    Path(tmp_path, "departed.txt").write_text(f"{client_id}\n")

    assert (
        main(["erase", "--warehouse", root, "--clients", f"{tmp_path}/departed.txt"])
        == 0
    )
    assert {
        hit.fio for hit in report.traced().collect() if hit.client_id == client_id
    } == {None}
    listed_tables = {
        folder.removeprefix(root).split("/")[1]
        for folder in capsys.readouterr().out.splitlines()
    }
    assert listed_tables == {"bank_clients", "cardholders", "fraud_report"}

    assert main(["expire", "--warehouse", root, "--keep-batches", "1"]) == 0
    assert len(
        Warehouse(spark, root).transactions.days()
    ) == 1 and initial_files < data_files(root)

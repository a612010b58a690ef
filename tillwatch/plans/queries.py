"""Entry points that run each job end to end, from a directory of staged tables into a new warehouse."""

from __future__ import annotations

import logging
import math
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwatch.functions.times import DEFAULT_RUN_TIME
from tillwatch.operators.frames import create_small_df
from tillwatch.plans.backfill import Backfill
from tillwatch.plans.restatement import compare_reports, restate_report
from tillwatch.rules.holders import staged_inputs
from tillwatch.rules.report import format_report
from tillwatch.rules.screening import find_hits
from tillwatch.runtime import run_in_parallel, new_work_folder
from tillwatch.schemas import DATE, TEXT, schema_of
from tillwatch.sources.inbox import Inbox
from tillwatch.sources.staged import StagedTables
from tillwatch.warehouse.layout import Warehouse
from tillwatch.warehouse.retention import apply_retention, summarize_storage

log = logging.getLogger(__name__)


def _stored_totals(warehouse: Warehouse, statuses: list[tuple[date, str]]) -> DataFrame:
    status_df = create_small_df(
        warehouse.spark, statuses, schema_of(batch_date=DATE, status=TEXT)
    )
    return warehouse.with_stored_totals(status_df)


def history_backfill(
    spark: SparkSession, staging_dir: str, run_time: datetime = DEFAULT_RUN_TIME
) -> DataFrame:
    """Backfill half of the complete batches, resume from stored state, and return the stored totals per batch."""
    warehouse_dir = new_work_folder(spark, "warehouse")
    staged = StagedTables(spark, staging_dir)
    partial_backfill = Backfill(staged, Warehouse(spark, warehouse_dir), run_time)
    batches = partial_backfill.batches()
    partial_backfill.run(most_batches=sum(batches.values()) // 2)
    Backfill(staged, Warehouse(spark, warehouse_dir), run_time).run()

    warehouse = Warehouse(spark, warehouse_dir)
    finished_dates = warehouse.ledger.finished()
    return _stored_totals(
        warehouse,
        [
            (batch_date, "done" if batch_date in finished_dates else "skipped")
            for batch_date in batches
        ],
    )


def report_restatement(
    spark: SparkSession, staging_dir: str, run_time: datetime = DEFAULT_RUN_TIME
) -> DataFrame:
    """Write the original and restated reports, and return the rule hits to add or retract."""
    warehouse = Warehouse(spark, new_work_folder(spark, "warehouse"))
    inputs = staged_inputs(spark, staging_dir)
    run_in_parallel(
        spark,
        lambda: warehouse.report.replace(format_report(find_hits(inputs), run_time)),
        lambda: restate_report(warehouse.restated_report, inputs, run_time),
    )
    return compare_reports(warehouse.report.read(), warehouse.restated_report.read())


def warehouse_retention(
    spark: SparkSession,
    staging_dir: str,
    run_time: datetime = DEFAULT_RUN_TIME,
    keep_batches: int = 1,
    num_runs: int = 3,
) -> DataFrame:
    """Backfill over several runs, applying retention after each, and return the stored and purged row counts."""
    warehouse = Warehouse(spark, new_work_folder(spark, "warehouse"))
    backfill = Backfill(StagedTables(spark, staging_dir), warehouse, run_time)
    batches_per_run = math.ceil(sum(backfill.batches().values()) / num_runs)
    for _ in range(num_runs):
        backfill.run(most_batches=batches_per_run)
        apply_retention(warehouse, keep_batches)
    return summarize_storage(warehouse)

"""Predefined queries that replay a folder of staged tables through the streaming jobs.

Each query feeds a whole table in several micro-batches, stops and restarts the job between them, and
returns the job's final stored output.
"""

from __future__ import annotations

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, percentile_approx

from tillwatch.functions.measures import total
from tillwatch.functions.times import DEFAULT_RUN_TIME, epoch_seconds
from tillwatch.operators.frames import split_by_batch_range, union_by_name
from tillwatch.rules.holders import staged_inputs
from tillwatch.rules.settings import AMOUNT_GUESSING, CITY_HOP, RuleConfig
from tillwatch.runtime import new_work_folder
from tillwatch.sources.staged import StagedTables
from tillwatch.streaming.alerts import FraudReportJob, PassportAlertsJob
from tillwatch.streaming.deliveries import StreamJob, replay_feeds
from tillwatch.streaming.inbox import BatchReadinessJob, TransactionIngestJob
from tillwatch.streaming.late_rows import (
    CardSessionsJob,
    TerminalRejectWindowsJob,
    SequenceAlertsJob,
)
from tillwatch.streaming.tables import TerminalUpsertJob, TransactionDeduplicationJob

NUM_DELIVERIES = 3


def _replay_inbox(job: StreamJob, folder: str) -> DataFrame:
    files_df = StagedTables(job.spark, folder).inbox_files
    arrival_seconds = epoch_seconds(col("arrived_at"))
    (quantiles,) = files_df.agg(
        percentile_approx(
            arrival_seconds, [n / NUM_DELIVERIES for n in range(1, NUM_DELIVERIES)]
        )
    ).first()
    micro_batch_index = sum(
        ((arrival_seconds > quantile).cast("int") for quantile in quantiles or []),
        lit(0),
    )
    return replay_feeds(
        job, [files_df.filter(micro_batch_index == n) for n in range(NUM_DELIVERIES)]
    )


def _replay_transactions(job: StreamJob, folder: str) -> DataFrame:
    return replay_feeds(
        job,
        split_by_batch_range(
            StagedTables(job.spark, folder).transactions, NUM_DELIVERIES
        ),
    )


def _replay_rule(
    spark: SparkSession, folder: str, rule: str, run_time: datetime
) -> DataFrame:
    load_static_inputs = partial(staged_inputs, spark, folder)
    job = SequenceAlertsJob(
        spark,
        new_work_folder(spark, rule),
        load_static_inputs,
        RuleConfig((rule,)),
        run_time,
    )
    return _replay_transactions(job, folder)


def stream_ingest_once(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest each transaction file exactly once and return per-file totals."""
    ingested_df = _replay_inbox(
        TransactionIngestJob(spark, new_work_folder(spark, "ingest")), folder
    )
    return ingested_df.groupBy("path", "batch_date").agg(
        count("*").alias("landed_rows"),
        total("amt").alias("amt_total"),
        F.min("trans_date").alias("first_event"),
        F.max("trans_date").alias("last_event"),
    )


def stream_batch_gate(spark: SparkSession, folder: str) -> DataFrame:
    """Mark each office's batch ready once all its feeds arrive, reporting the wait time and the last feed."""
    return _replay_inbox(
        BatchReadinessJob(spark, new_work_folder(spark, "batch-gate")), folder
    )


def stream_fraud_report(
    spark: SparkSession, folder: str, run_time: datetime = DEFAULT_RUN_TIME
) -> DataFrame:
    """Apply all four rules to each arriving batch and append the hits to the cumulative report."""
    job = FraudReportJob(
        spark,
        new_work_folder(spark, "fraud-report"),
        partial(staged_inputs, spark, folder),
        run_time,
    )
    return _replay_transactions(job, folder)


def stream_passport_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Raise blacklist alerts from two streams, with the blacklist first lagging and then leading the transactions."""
    staged = StagedTables(spark, folder)
    first_blacklist_df, *middle_blacklist_dfs, last_blacklist_df = split_by_batch_range(
        staged.blacklist, 6
    )
    job = PassportAlertsJob(
        spark,
        new_work_folder(spark, "passport-alerts"),
        partial(staged_inputs, spark, folder),
    )
    return replay_feeds(
        job,
        split_by_batch_range(staged.transactions, 3),
        [first_blacklist_df, union_by_name(middle_blacklist_dfs), last_blacklist_df],
    )


def stream_city_hop(
    spark: SparkSession, folder: str, run_time: datetime = DEFAULT_RUN_TIME
) -> DataFrame:
    """Detect city hops across batches as they arrive, allowing three days for late rows."""
    return _replay_rule(spark, folder, CITY_HOP, run_time)


def stream_amount_guessing(
    spark: SparkSession, folder: str, run_time: datetime = DEFAULT_RUN_TIME
) -> DataFrame:
    """Detect amount guessing across batches as they arrive, allowing three days for late rows."""
    return _replay_rule(spark, folder, AMOUNT_GUESSING, run_time)


def stream_first_deliveries(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate redelivered transactions so that downstream jobs process each one once."""
    return _replay_transactions(
        TransactionDeduplicationJob(spark, new_work_folder(spark, "first-deliveries")),
        folder,
    )


def stream_terminal_reject_windows(spark: SparkSession, folder: str) -> DataFrame:
    """Return the 20-minute sliding windows in which a terminal had three or more rejects."""
    return _replay_transactions(
        TerminalRejectWindowsJob(spark, new_work_folder(spark, "reject-bursts")), folder
    )


def stream_card_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Sessionize each card's transactions, merging sessions when a late row closes the gap between them."""
    return _replay_transactions(
        CardSessionsJob(spark, new_work_folder(spark, "card-sessions")), folder
    )


def stream_terminal_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert daily snapshots into the current terminal table, replaying the middle ones last (out of order)."""
    early_df, middle_df, late_df = split_by_batch_range(
        StagedTables(spark, folder).terminals, 3
    )
    return replay_feeds(
        TerminalUpsertJob(spark, new_work_folder(spark, "current-terminals")),
        [early_df, late_df, middle_df],
    )

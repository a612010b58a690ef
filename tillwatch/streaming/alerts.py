"""Streaming jobs that apply the fraud rules to each batch independently, as the daily job does."""

from __future__ import annotations

import logging
from collections.abc import Callable
from dataclasses import replace
from datetime import date, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import DataStreamWriter

from tillwatch import schemas
from tillwatch.functions.times import utc_now
from tillwatch.operators.frames import union_by_name
from tillwatch.operators.joins import skew_safe_join
from tillwatch.rules.holders import RuleInputs
from tillwatch.rules.report import screen_batches
from tillwatch.rules.settings import RuleConfig
from tillwatch.runtime import run_in_parallel, materialize
from tillwatch.schemas import DATE, LONG, TEXT, TIMESTAMP, schema_of
from tillwatch.sources.tables import DailyTable
from tillwatch.streaming.deliveries import IncrementalBatchJob
from tillwatch.warehouse.receipts import find_pending_parts, list_ingested_batches

log = logging.getLogger(__name__)

MIN_BATCH_DATE = date(1000, 1, 1)

ALERTS_SCHEMA = schema_of(
    batch_date=DATE,
    row_no=LONG,
    client_id=TEXT,
    passport=TEXT,
    trans_id=TEXT,
    trans_date=TIMESTAMP,
    card_num=TEXT,
)


class FraudReportJob(IncrementalBatchJob):
    """Updates the cumulative report with each incoming batch of transactions.

    Transactions are stored so that the whole batch can be reprocessed when another part of it arrives.
    ``load_static_inputs`` loads the cardholders, terminals and blacklists. It is called per micro-batch so a
    running job sees each day's reference data. Without a ``run_time``, rows are stamped with processing time.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        load_static_inputs: Callable[[], RuleInputs],
        run_time: datetime | None = None,
        rules: RuleConfig = RuleConfig(),
    ):
        super().__init__(spark, root)
        self.at_rest = load_static_inputs
        self.run_time = run_time
        self.rules = rules
        self.report = DailyTable(spark, f"{root}/fraud_report", schemas.REPORT)
        self.transactions = DailyTable(
            spark, f"{root}/transactions", schemas.TRANSACTIONS
        )

    def process(self, micro_batch_df: DataFrame) -> None:
        pending = find_pending_parts(self.report, micro_batch_df)
        if pending.batches:
            self.transactions.append(
                self.transactions.lacking(pending.rows, pending.batches), compact=False
            )
            inputs = replace(
                self.at_rest(), transactions=self.transactions.read(pending.batches)
            )
            hits_df = screen_batches(
                inputs, pending.batches, self.run_time or utc_now(), self.rules
            )
            self.report.replace(hits_df, pending.batches, pending.receipt)

    def result(self) -> DataFrame:
        return self.report.read()


def build_blacklist_alerts(
    transactions: DataFrame, blacklist: DataFrame, holders: DataFrame
) -> DataFrame:
    """Return one row per transaction and client whose passport is on the blacklist for that batch."""
    passports_df = blacklist.select("passport_num", "batch_date").distinct()
    blacklisted_cards_df = skew_safe_join(
        holders.select("card_num", "client_id", "passport_num"),
        passports_df,
        ["passport_num"],
    )
    alerts_df = skew_safe_join(
        transactions,
        materialize(blacklisted_cards_df.distinct(), "barred-cards"),
        ["batch_date", "card_num"],
    )
    return alerts_df.withColumnRenamed("passport_num", "passport").select(
        *ALERTS_SCHEMA.names
    )


class PassportAlertsJob(IncrementalBatchJob):
    """Joins a transaction stream to a blacklist stream, both arriving in batch order.

    Whichever stream is ahead is buffered in a table. Once both have reached a batch date, its alerts are
    written and its buffered rows are evicted. Late rows for a finalized date are quarantined in ``set_aside``
    with a warning. ``load_static_inputs`` loads the cardholders.
    """

    FEEDS = {"transactions": schemas.TRANSACTIONS, "blacklist": schemas.BLACKLIST}

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        load_static_inputs: Callable[[], RuleInputs],
    ):
        super().__init__(spark, root)
        self.at_rest = load_static_inputs
        self.alerts = DailyTable(spark, f"{root}/alerts", ALERTS_SCHEMA)
        self.waiting, self.set_aside = (
            {
                feed: DailyTable(spark, f"{root}/{prefix}_{feed}", schema)
                for feed, schema in self.FEEDS.items()
            }
            for prefix in ("waiting", "set_aside")
        )

    def writer(self, *streams: DataFrame) -> DataStreamWriter:
        tagged_streams = (
            df.withColumn("feed", lit(feed))
            for feed, df in zip(self.FEEDS, streams, strict=True)
        )
        return super().writer(union_by_name(tagged_streams))

    def process(self, micro_batch_df: DataFrame) -> None:
        batch_date = col("batch_date")
        last_finalized = date.fromisoformat(
            self.alerts.notes().get("last_batch", str(MIN_BATCH_DATE))
        )

        def buffer_feed(feed: str) -> date:
            buffer_table = self.waiting[feed]
            quarantine_table = self.set_aside[feed]
            pending = find_pending_parts(
                buffer_table,
                micro_batch_df.filter(col("feed") == feed).select(
                    self.FEEDS[feed].names
                ),
            )
            if pending.batches and pending.batches[0] <= last_finalized:
                late_parts = find_pending_parts(
                    quarantine_table, pending.rows.filter(batch_date <= last_finalized)
                )
                quarantine_table.append(late_parts.rows, late_parts.receipt)
                log.warning(
                    "Rows came for the settled batch of %s; see %s",
                    pending.batches[0],
                    quarantine_table.path,
                )
            if pending.batches:
                buffer_table.append(
                    pending.rows.filter(batch_date > last_finalized),
                    pending.receipt,
                    compact=False,
                )
            return max(list_ingested_batches(buffer_table), default=MIN_BATCH_DATE)

        watermark = min(
            run_in_parallel(
                self.spark, *(partial(buffer_feed, feed) for feed in self.FEEDS)
            )
        )
        if watermark > last_finalized:
            ready_dfs = {
                feed: table.read().filter(
                    (batch_date > last_finalized) & (batch_date <= watermark)
                )
                for feed, table in self.waiting.items()
            }
            alerts_df = build_blacklist_alerts(
                **ready_dfs, holders=self.at_rest().holders
            )
            self.alerts.replace(alerts_df, notes={"last_batch": str(watermark)})
        for table in self.waiting.values():
            table.forget(batch for batch in table.days() if batch <= watermark)

    def result(self) -> DataFrame:
        return self.alerts.read()

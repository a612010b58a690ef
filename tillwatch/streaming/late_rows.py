"""Streams that follow event time across batches and allow rows to be some days late.

Lateness is measured from a row's own batch, not by a watermark, so it doesn't depend on how
batches are grouped into deliveries. Results are stored at once and revised while late rows can
still change them; nothing has to wait for the allowance to run out, or for the stream to end.
"""

from __future__ import annotations

from abc import abstractmethod
from collections.abc import Callable
from dataclasses import replace
from datetime import date, datetime, time, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    to_date,
    window,
)

from tillwatch.functions.measures import (
    days_late,
    is_true,
    rejected,
    successful_amount,
    total,
)
from tillwatch.functions.times import date_range, moment, time_bucket, span, utc_now
from tillwatch.operators.frames import union_by_name
from tillwatch.operators.joins import count_by
from tillwatch.operators.sessions import extent, assign_session_numbers
from tillwatch.rules.holders import RuleInputs
from tillwatch.rules.report import format_report
from tillwatch.rules.screening import find_hits
from tillwatch.rules.settings import RuleConfig
from tillwatch.schemas import (
    DATE,
    LONG,
    REPORT,
    TEXT,
    TIMESTAMP,
    TOTAL,
    TRANSACTIONS,
    schema_of,
)
from tillwatch.sources.tables import DailyTable
from tillwatch.streaming.deliveries import IncrementalBatchJob
from tillwatch.warehouse.receipts import (
    PendingParts,
    find_pending_parts,
    list_ingested_batches,
)

ALLOWED_LATENESS_DAYS = 3


class LateDataJob(IncrementalBatchJob):
    """Base class for jobs that accept new batches in order and additional parts of a batch at any time.

    Rows that are too late, future-dated or missing a timestamp are quarantined in ``set_aside``. The rest
    update ``results``, which is partitioned by ``event_day``. The lateness of an additional part is measured
    against the latest batch received before it.
    """

    RESULT = schema_of()

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        allowed_lateness_days: int = ALLOWED_LATENESS_DAYS,
    ):
        super().__init__(spark, root)
        self.allowance = timedelta(days=allowed_lateness_days)
        self.set_aside = DailyTable(spark, f"{root}/set_aside", TRANSACTIONS)
        table_schema = schema_of(
            **{field.name: field.dataType for field in self.RESULT}, event_day=DATE
        )
        self.results = DailyTable(
            spark, f"{root}/results", table_schema, by="event_day"
        )

    @abstractmethod
    def revise(
        self, accepted: PendingParts, first_batch: date, last_batch: date
    ) -> None:
        """Update ``results`` with rows treated as arriving from ``first_batch`` through ``last_batch``,
        and commit the changes together with the ingestion receipt."""

    def process(self, micro_batch_df: DataFrame) -> None:
        pending = find_pending_parts(self.results, micro_batch_df)
        ingested_batches = list_ingested_batches(self.results)
        if not pending.batches:
            return
        first_batch = max([pending.batches[0], *ingested_batches])
        if out_of_order := [
            batch
            for batch in pending.batches
            if batch < first_batch and batch not in ingested_batches
        ]:
            raise ValueError(
                f"The batch of {out_of_order[0]} was delivered after that of {first_batch}."
            )

        is_within_horizon = col("trans_date") >= moment(self.horizon(first_batch))
        is_accepted = is_true(
            days_late().between(0, self.allowance.days) & is_within_horizon
        )
        self.set_aside.append(
            self.set_aside.lacking(pending.rows.filter(~is_accepted), pending.batches)
        )
        self.revise(
            replace(pending, rows=pending.rows.filter(is_accepted)),
            first_batch,
            max(first_batch, pending.batches[-1]),
        )

    def result(self) -> DataFrame:
        return self.results.read().drop("event_day")

    def horizon(self, batch_date: date, lookback_seconds: int = 0) -> datetime:
        """Return the earliest event time accepted for this or any later batch, minus ``lookback_seconds``."""
        return datetime.combine(batch_date - self.allowance, time()) - timedelta(
            seconds=lookback_seconds
        )


class LookbackJob(LateDataJob):
    """Base class for results that depend on the preceding ``lookback_seconds`` of rows. It retains only the
    batches that later ones may still need, and recomputes the partitions that a micro-batch can affect.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        lookback_seconds: int,
        allowed_lateness_days: int = ALLOWED_LATENESS_DAYS,
    ):
        super().__init__(spark, root, allowed_lateness_days)
        self.reach_seconds = lookback_seconds
        self.recent = DailyTable(spark, f"{root}/recent", TRANSACTIONS)

    @abstractmethod
    def compute(
        self, transactions_df: DataFrame, batch_dates: list[date]
    ) -> tuple[DataFrame, Column]:
        """Return the results for the given batches' transactions, and the latest event time each result depends on."""

    def revise(
        self, accepted: PendingParts, first_batch: date, last_batch: date
    ) -> None:
        self.recent.append(
            self.recent.lacking(accepted.rows, accepted.batches), compact=False
        )
        is_in_lookback = col("trans_date") >= moment(
            self.horizon(first_batch, self.reach_seconds)
        )
        results_df, max_event_time = self.compute(
            self.recent.read().filter(is_in_lookback), self.recent.days()
        )

        affected_dates = date_range(first_batch - self.allowance, last_batch)
        updated_df = results_df.withColumn("event_day", to_date(max_event_time)).filter(
            col("event_day") >= affected_dates[0]
        )
        self.results.replace(updated_df, affected_dates, accepted.receipt)

        # An accepted row's event date is never after its batch date, so older batches can be safely evicted.
        retention_cutoff = self.horizon(last_batch, self.reach_seconds)
        self.recent.forget(
            batch for batch in self.recent.days() if batch < retention_cutoff.date()
        )


class SequenceAlertsJob(LookbackJob):
    """The hits of sequence rules across batches. A late row can add a hit or withdraw one.

    ``at_rest`` opens the holders and terminals, anew for each delivery.
    """

    RESULT = REPORT

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        load_static_inputs: Callable[[], RuleInputs],
        rules: RuleConfig,
        run_time: datetime | None = None,
        allowed_lateness_days: int = ALLOWED_LATENESS_DAYS,
    ):
        super().__init__(
            spark,
            root,
            max(rules.city_hop_seconds, rules.guessing_seconds),
            allowed_lateness_days,
        )
        self.at_rest = load_static_inputs
        self.rules = replace(rules, across_batches=True)
        self.run_time = run_time

    def compute(
        self, transactions_df: DataFrame, batch_dates: list[date]
    ) -> tuple[DataFrame, Column]:
        hits_df = find_hits(
            replace(self.at_rest(), transactions=transactions_df).of_batches(
                batch_dates
            ),
            self.rules,
        )
        return format_report(hits_df, self.run_time or utc_now()), col("event_dt")


class TerminalRejectWindowsJob(LookbackJob):
    """Finds sliding windows in which a terminal rejected at least ``min_rejects`` transactions, across all cards."""

    RESULT = schema_of(
        terminal=TEXT,
        window_start=TIMESTAMP,
        transactions=LONG,
        rejects=LONG,
        rejected_cards=LONG,
    )

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        window_seconds: int = 20 * 60,
        slide_seconds: int = 5 * 60,
        min_rejects: int = 3,
        allowed_lateness_days: int = ALLOWED_LATENESS_DAYS,
    ):
        if window_seconds % slide_seconds:
            raise ValueError("A window must last a whole number of slides.")
        super().__init__(spark, root, window_seconds, allowed_lateness_days)
        self.slide_seconds = slide_seconds
        self.least_rejects = min_rejects

    def compute(
        self, transactions_df: DataFrame, batch_dates: list[date]
    ) -> tuple[DataFrame, Column]:
        """Aggregate by sliding window, exploding only rejected rows into overlapping windows. Transaction counts
        are pre-aggregated per slide interval, then summed for the few windows that reach the reject threshold.
        """
        transactions_df = transactions_df.filter(col("terminal").isNotNull())
        slide_duration = f"{self.slide_seconds} seconds"
        slide_counts_df = count_by(
            transactions_df.withColumn(
                "slide", window("trans_date", slide_duration)["start"]
            ),
            ["terminal", "slide"],
            "rows",
        )
        offsets = array(*map(span, range(0, self.reach_seconds, self.slide_seconds)))
        reject_windows_df = (
            transactions_df.filter(rejected())
            .withColumn(
                "window_start",
                window("trans_date", f"{self.reach_seconds} seconds", slide_duration)[
                    "start"
                ],
            )
            .groupBy("terminal", "window_start")
            .agg(
                count("*").alias("rejects"),
                count_distinct("card_num").alias("rejected_cards"),
            )
            .filter(col("rejects") >= self.least_rejects)
        )
        window_totals_df = (
            reject_windows_df.withColumn("offset", explode(offsets))
            .withColumn("slide", col("window_start") + col("offset"))
            .join(slide_counts_df, ["terminal", "slide"])
            .groupBy(*reject_windows_df.columns)
            .agg(F.sum("rows").alias("transactions"))
        )
        return window_totals_df.select(*self.RESULT.names), col("window_start") + span(
            self.reach_seconds
        )


class CardSessionsJob(LateDataJob):
    """Sessionizes each card's transactions. The stored sessions are the only state: those that a late row
    can still affect are merged with the new rows, which may combine two sessions into one.
    """

    RESULT = schema_of(
        card_num=TEXT,
        started_at=TIMESTAMP,
        ended_at=TIMESTAMP,
        transactions=LONG,
        rejects=LONG,
        success_amt=TOTAL,
    )

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        gap_seconds: int = 20 * 60,
        allowed_lateness_days: int = ALLOWED_LATENESS_DAYS,
    ):
        super().__init__(spark, root, allowed_lateness_days)
        self.gap_seconds = gap_seconds

    def revise(
        self, accepted: PendingParts, first_batch: date, last_batch: date
    ) -> None:
        partial_sessions_df = (
            accepted.rows.filter(col("card_num").isNotNull())
            .groupBy(
                "card_num",
                time_bucket(col("trans_date"), self.gap_seconds).alias("period"),
            )
            .agg(
                *extent("trans_date", "trans_date"),
                count("*").alias("transactions"),
                count_if(rejected()).alias("rejects"),
                total(successful_amount()).alias("success_amt"),
            )
        )
        affected_dates = date_range(
            self.horizon(first_batch, self.gap_seconds).date(), last_batch
        )
        sessions_df = (
            assign_session_numbers(
                union_by_name([self.results.read(affected_dates), partial_sessions_df]),
                "card_num",
                self.gap_seconds,
            )
            .groupBy("card_num", "session_no")
            .agg(
                *extent(),
                F.sum("transactions").alias("transactions"),
                F.sum("rejects").alias("rejects"),
                total("success_amt").alias("success_amt"),
            )
            .select(*self.RESULT.names, to_date("ended_at").alias("event_day"))
        )
        self.results.replace(sessions_df, affected_dates, accepted.receipt)

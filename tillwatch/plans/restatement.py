"""Restate the report after deduplicating transactions, applying corrections and reassigning late arrivals."""

from __future__ import annotations

from dataclasses import replace
from datetime import datetime, timedelta
from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, count, greatest, lit, to_date, when

from tillwatch.functions.times import date_range, map_days
from tillwatch.operators.frames import distinct_days, union_by_name
from tillwatch.rules.holders import RuleInputs
from tillwatch.rules.report import format_report
from tillwatch.rules.screening import find_hits
from tillwatch.rules.settings import RuleConfig
from tillwatch.runtime import materialize
from tillwatch.sources.tables import DailyTable
from tillwatch.warehouse.redeliveries import get_latest_transactions


def reassign_late_transactions(transactions_df: DataFrame) -> DataFrame:
    """Keep each transaction's latest delivery and assign it to the first batch on or after its event date.

    Rows with a null timestamp, or dated after the last batch, keep their original batch. Reassigned rows
    may share a ``row_no``, which the rules only use to break ties between otherwise indistinguishable rows.
    """
    batch_dates = distinct_days(transactions_df)
    batch_by_event_date = {batch_date: batch_date for batch_date in batch_dates[:1]}
    for prev_batch, next_batch in pairwise(batch_dates):
        batch_by_event_date |= dict.fromkeys(
            date_range(prev_batch + timedelta(days=1), next_batch), next_batch
        )
    event_date = to_date("trans_date")
    clamped_date = when(
        event_date.isNotNull(),
        greatest(event_date, lit(min(batch_dates, default=None))),
    )
    target_batch = coalesce(map_days(clamped_date, batch_by_event_date), "batch_date")
    return get_latest_transactions(transactions_df).withColumn(
        "batch_date", target_batch
    )


def restate_report(
    target_table: DailyTable,
    inputs: RuleInputs,
    run_time: datetime,
    rules: RuleConfig = RuleConfig(),
) -> None:
    """Overwrite ``target_table`` with the rule hits of the cleaned history. The original report is not modified."""
    cleaned_inputs = replace(
        inputs,
        transactions=materialize(
            reassign_late_transactions(inputs.transactions), "on-time"
        ),
    )
    target_table.replace(
        format_report(
            find_hits(cleaned_inputs, rules), run_time, *target_table.lineage.names
        ),
        target_table.days(),
    )


def compare_reports(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Return the transaction and rule pairs whose hit counts differ, ignoring hits that only changed batch."""
    return (
        union_by_name(
            [
                old_df.withColumn("in_old", lit(True)),
                new_df.withColumn("in_new", lit(True)),
            ]
        )
        .groupBy("trans_id", "event_type")
        .agg(count("in_old").alias("old_hits"), count("in_new").alias("new_hits"))
        .filter(col("old_hits") != col("new_hits"))
    )

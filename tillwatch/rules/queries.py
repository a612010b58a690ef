"""Predefined fraud rule queries over a folder of staged tables."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tillwatch.functions.times import DEFAULT_RUN_TIME
from tillwatch.rules import patterns, tuning
from tillwatch.rules.holders import staged_inputs
from tillwatch.rules.report import format_report
from tillwatch.rules.screening import find_hits
from tillwatch.rules.settings import (
    ACCOUNT_EXPIRED,
    AMOUNT_GUESSING,
    CITY_HOP,
    PASSPORT_INVALID,
    RuleConfig,
)
from tillwatch.runtime import new_work_folder
from tillwatch.sources.staged import StagedTables
from tillwatch.sources.tables import DailyTable, SnapshotTable


def _report(
    spark: SparkSession, folder: str, rules: RuleConfig, run_time: datetime
) -> DataFrame:
    return format_report(find_hits(staged_inputs(spark, folder), rules), run_time)


def cardholders(spark: SparkSession, folder: str) -> DataFrame:
    """Write and return the cardholder table used by all rules: cards joined to accounts and clients."""
    return SnapshotTable(spark, new_work_folder(spark, "cardholders")).replace(
        staged_inputs(spark, folder).holders
    )


def fraud_report(
    spark: SparkSession, folder: str, run_time: datetime = DEFAULT_RUN_TIME
) -> DataFrame:
    """Apply all four rules to every batch, write the hits per batch and return the stored report."""
    report = DailyTable(spark, new_work_folder(spark, "fraud-report"))
    report.replace(_report(spark, folder, RuleConfig(), run_time))
    return report.read()


def fraud_passport(
    spark: SparkSession, folder: str, run_time: datetime = DEFAULT_RUN_TIME
) -> DataFrame:
    """Report transactions whose cardholder's passport has expired or is blacklisted in the same batch."""
    return _report(spark, folder, RuleConfig((PASSPORT_INVALID,)), run_time)


def fraud_passport_from_entry(
    spark: SparkSession, folder: str, run_time: datetime = DEFAULT_RUN_TIME
) -> DataFrame:
    """Apply the passport rule, ignoring blacklist entries dated after the transaction."""
    return _report(
        spark, folder, RuleConfig((PASSPORT_INVALID,), listed_from_entry=True), run_time
    )


def fraud_account(
    spark: SparkSession, folder: str, run_time: datetime = DEFAULT_RUN_TIME
) -> DataFrame:
    """Report transactions made after the account contract expired."""
    return _report(spark, folder, RuleConfig((ACCOUNT_EXPIRED,)), run_time)


def fraud_city_hop(
    spark: SparkSession, folder: str, run_time: datetime = DEFAULT_RUN_TIME
) -> DataFrame:
    """Report transactions made in a different city less than an hour after the card's previous one."""
    return _report(spark, folder, RuleConfig((CITY_HOP,)), run_time)


def fraud_city_hop_cross_batch(
    spark: SparkSession, folder: str, run_time: datetime = DEFAULT_RUN_TIME
) -> DataFrame:
    """Report city hops over a card's full history, including those split by midnight or late-arriving data."""
    return _report(
        spark, folder, RuleConfig((CITY_HOP,), across_batches=True), run_time
    )


def fraud_amount_guessing(
    spark: SparkSession, folder: str, run_time: datetime = DEFAULT_RUN_TIME
) -> DataFrame:
    """Report successful transactions that directly follow three rejects, all within 20 minutes."""
    return _report(spark, folder, RuleConfig((AMOUNT_GUESSING,)), run_time)


def fraud_amount_guessing_cross_batch(
    spark: SparkSession, folder: str, run_time: datetime = DEFAULT_RUN_TIME
) -> DataFrame:
    """Report amount guessing over a card's full history, including sequences that span batches."""
    return _report(
        spark, folder, RuleConfig((AMOUNT_GUESSING,), across_batches=True), run_time
    )


def fraud_amount_guessing_falling(
    spark: SparkSession, folder: str, run_time: datetime = DEFAULT_RUN_TIME
) -> DataFrame:
    """Report amount guessing with strictly decreasing amounts, including the first and final amount."""
    hits = find_hits(
        staged_inputs(spark, folder),
        RuleConfig((AMOUNT_GUESSING,), falling_amounts=True),
    )
    return format_report(
        hits, run_time, col("amt_3").alias("first_amt"), col("amt").alias("final_amt")
    )


def fraud_city_hop_by_client(spark: SparkSession, folder: str) -> DataFrame:
    """Find cases where a client used different cards in different cities within an hour."""
    return patterns.find_cross_card_city_hops(staged_inputs(spark, folder))


def cities_within_hour(spark: SparkSession, folder: str) -> DataFrame:
    """Find the timestamps at which a card had been used in two or more cities within the past hour."""
    staged = StagedTables(spark, folder)
    return patterns.find_multi_city_windows(staged.transactions, staged.terminals)


def reject_streaks(spark: SparkSession, folder: str) -> DataFrame:
    """Find streaks of three or more consecutive rejects on a card, including unsuccessful amount guessing."""
    return patterns.find_reject_streaks(StagedTables(spark, folder).transactions)


def card_velocity(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the card's rolling transaction counts, rejects and spend for each transaction."""
    return patterns.compute_card_velocity(StagedTables(spark, folder).transactions)


def rule_threshold_backtest(spark: SparkSession, folder: str) -> DataFrame:
    """Backtest the sequence rules' alert volume for 25 settings of time window and reject count."""
    return tuning.backtest_thresholds(staged_inputs(spark, folder))


def rule_precision_recall(spark: SparkSession, folder: str) -> DataFrame:
    """Compute precision and recall against investigators' verdicts, per rule and overall."""
    return tuning.score_rules(
        staged_inputs(spark, folder), StagedTables(spark, folder).verdicts
    )

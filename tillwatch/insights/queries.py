"""Predefined queries for fraud analysts over a folder of staged tables."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tillwatch.functions.times import DEFAULT_RUN_TIME
from tillwatch.insights import cases, places, responses, summaries, watchlists
from tillwatch.rules.holders import staged_inputs
from tillwatch.rules.screening import find_hits, flagged_transactions
from tillwatch.rules.settings import CITY_HOP, SEQUENCE_RULES, RuleConfig
from tillwatch.sources.staged import StagedTables


def fraud_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize the fraud report by batch and rule, with subtotals and a grand total."""
    return summaries.summarise_hits(find_hits(staged_inputs(spark, folder)))


def rule_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Count transactions per combination of triggered rules, including those that trigger none."""
    inputs = staged_inputs(spark, folder)
    return summaries.count_rule_combinations(
        inputs.transactions, flagged_transactions(inputs, "card_num", "amt")
    )


def client_fraud_profile(spark: SparkSession, folder: str) -> DataFrame:
    """List each affected client with contact details, hit counts per rule and the latest event."""
    return cases.profile_clients(find_hits(staged_inputs(spark, folder)))


def fraud_incidents(spark: SparkSession, folder: str) -> DataFrame:
    """Sessionize each client's hits so that those close in time form a single incident."""
    return cases.sessionise_incidents(find_hits(staged_inputs(spark, folder)))


def terminal_fraud_ranking(spark: SparkSession, folder: str) -> DataFrame:
    """Rank each city's top ten terminals by the number of cards that triggered a sequence rule there."""
    inputs = staged_inputs(spark, folder)
    hits = find_hits(inputs, RuleConfig(SEQUENCE_RULES))
    return places.rank_terminals(inputs.transactions, inputs.terminals, hits)


def city_hop_routes(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize city-hop hits by city pair, to distinguish cloned cards from nearby or misspelled cities."""
    return places.summarise_routes(
        find_hits(staged_inputs(spark, folder), RuleConfig((CITY_HOP,)))
    )


def compromise_points(spark: SparkSession, folder: str) -> DataFrame:
    """Find terminals that multiple cards used in the week before they first triggered a sequence rule."""
    inputs = staged_inputs(spark, folder)
    return places.find_compromise_points(
        inputs.transactions, find_hits(inputs, RuleConfig(SEQUENCE_RULES))
    )


def card_stop_list(
    spark: SparkSession, folder: str, run_time: datetime = DEFAULT_RUN_TIME
) -> DataFrame:
    """List the cards to block as of the run date, with the reason for each."""
    inputs = staged_inputs(spark, folder)
    return watchlists.find_cards_to_block(
        inputs.holders, inputs.blacklist, run_time.date()
    )


def expiry_watchlist(
    spark: SparkSession, folder: str, run_time: datetime = DEFAULT_RUN_TIME
) -> DataFrame:
    """List passports and contracts on active accounts that expire within 30 days."""
    inputs = staged_inputs(spark, folder)
    return watchlists.find_upcoming_expiries(
        inputs.transactions, inputs.holders, run_time.date()
    )


def blacklist_lookback(spark: SparkSession, folder: str) -> DataFrame:
    """Report activity on cards linked to a backdated blacklist entry before that entry was received."""
    return watchlists.find_pre_blacklist_activity(staged_inputs(spark, folder))


def card_block_backtest(spark: SparkSession, folder: str) -> DataFrame:
    """Measure the fraudulent and legitimate spend stopped by blocking a card at its first hit or the next day."""
    inputs = staged_inputs(spark, folder)
    return responses.backtest_blocking(
        find_hits(inputs), inputs.transactions, StagedTables(spark, folder).verdicts
    )


def review_backlog(spark: SparkSession, folder: str) -> DataFrame:
    """Report the daily backlog of flagged transactions awaiting a verdict and the mean time to decision."""
    return responses.track_backlog(
        find_hits(staged_inputs(spark, folder)), StagedTables(spark, folder).verdicts
    )

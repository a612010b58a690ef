"""Tests for how many times each job shuffles the transactions."""

from __future__ import annotations

import random
from datetime import date, datetime, time, timedelta
from decimal import Decimal

import pytest

from tests.helpers import count_shuffled_rows, session_settings, write_tables
from tillwatch.learning.features import card_days
from tillwatch.operators.skew import MIN_SLICE_ROWS_SETTING
from tillwatch.plans.queries import report_restatement
from tillwatch.sources.staged import StagedTables
from tillwatch.warehouse.queries import transactions_enriched

NUM_ROWS = 20_000
DAYS = [date(2024, 3, day) for day in range(1, 11)]

# Simulate large inputs: one card counts as skewed and the daily terminal snapshots are too large to broadcast.
LARGE_INPUT_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "16k",
    MIN_SLICE_ROWS_SETTING: "400",
}


@pytest.fixture(scope="module")
def busy_folder(tmp_path_factory):
    """Write synthetic transactions across 50 terminals, with 20% of the rows on a single card."""
    transactions = [
        {
            "trans_id": str(n),
            "trans_date": datetime.combine(DAYS[n * len(DAYS) // NUM_ROWS], time())
            + timedelta(seconds=n),
            "card_num": f"C{n % 41}" if n % 5 else "busy",
            "amt": Decimal(n % 90),
            "terminal": f"T{n // 41 % 50}",
            "batch_date": DAYS[n * len(DAYS) // NUM_ROWS],
            "row_no": n,
        }
        for n in range(NUM_ROWS)
    ]
    terminals = [
        {
            "terminal_id": f"T{n}",
            "terminal_city": f"City {n % 2}",
            "terminal_address": random.Random(f"{day} {n}").randbytes(200).hex(),
            "batch_date": day,
            "row_no": n,
        }
        for day in DAYS
        for n in range(50)
    ]
    return write_tables(
        tmp_path_factory.mktemp("busy"),
        card_transactions=transactions,
        terminal_snapshots=terminals,
        bank_clients=[{"client_id": "1"}],
        bank_accounts=[{"account_num": "A1", "client": "1"}],
        bank_cards=[{"card_num": "C1", "account_num": "A1"}],
    )


def measure_shuffle_ratio(spark, action, conf=LARGE_INPUT_CONF):
    with session_settings(spark, conf):
        return count_shuffled_rows(spark, action) / NUM_ROWS


def test_restatement_shuffles_once_by_id_and_once_by_card_per_report(
    spark, busy_folder
):
    # Truncate the ratio because sampling and the small tables add a fractional overhead.
    assert (
        int(
            measure_shuffle_ratio(
                spark, lambda: report_restatement(spark, busy_folder).collect()
            )
        )
        == 3
    )


def test_card_days_are_partially_aggregated_before_shuffle(spark, busy_folder):
    staged = StagedTables(spark, busy_folder)
    assert (
        0
        < measure_shuffle_ratio(
            spark,
            lambda: card_days(staged.transactions, staged.terminals).collect(),
            {},
        )
        < 0.5
    )


def test_enriched_transactions_are_shuffled_only_by_card(spark, busy_folder):
    assert (
        measure_shuffle_ratio(spark, lambda: transactions_enriched(spark, busy_folder))
        < 1.5
    )

"""Tests that building features for the small reviewed subset does not shuffle the remaining transactions."""

from __future__ import annotations

from datetime import date

import pytest
from pyspark.sql.functions import col, explode, lit, sha2

from tests.helpers import (
    assert_same_rows,
    collect_tuples,
    count_shuffled_rows,
    session_settings,
    write_tables,
)
from tillwatch.learning.features import (
    card_days,
    filter_reviewed,
    build_transaction_features,
)
from tillwatch.rules.holders import staged_inputs
from tillwatch.rules.screening import flagged_transactions
from tillwatch.runtime import materialize

BROADCAST_THRESHOLD_SETTING = "spark.sql.autoBroadcastJoinThreshold"


def test_avoids_full_shuffle_when_verdicts_exceed_broadcast_threshold(spark):
    num_rows = 40_000
    trans_id = sha2(col("id").cast("string"), 256).alias("trans_id")
    transactions_df = materialize(spark.range(num_rows).select(trans_id, "id"))
    verdicts_df = materialize(spark.range(0, num_rows, 40).select(trans_id))
    actual = []
    with session_settings(spark, {BROADCAST_THRESHOLD_SETTING: "16k"}):
        shuffled_rows = count_shuffled_rows(
            spark,
            lambda: actual.extend(
                filter_reviewed(transactions_df, verdicts_df).collect()
            ),
        )
    assert sorted(row.id for row in actual) == list(range(0, num_rows, 40))
    assert shuffled_rows < num_rows / 4


@pytest.mark.parametrize("limit", ["-1", "0", "16b", "10MB"])
def test_filter_reviewed_is_exact_at_any_broadcast_threshold(spark, limit):
    ids = [None, "0", *map(str, range(300))]
    transactions_df = spark.range(1).select(explode(lit(ids)).alias("trans_id"))
    verdicts_df = transactions_df.filter(
        col("trans_id").isNull() | col("trans_id").endswith("0")
    )
    with session_settings(spark, {BROADCAST_THRESHOLD_SETTING: limit}):
        assert_same_rows(
            collect_tuples(filter_reviewed(transactions_df, verdicts_df)),
            [(n,) for n in ids if n and n.endswith("0")],
        )


def test_feature_join_shuffles_only_card_days_of_target_transactions(spark, tmp_path):
    """Use synthetic data with one transaction per card per day."""
    transactions = [
        {
            "trans_id": f"{day}-{n}",
            "card_num": f"C{n}",
            "terminal": "T",
            "batch_date": date(2024, 3, day),
            "row_no": n,
        }
        for day in range(1, 11)
        for n in range(100)
    ]
    folder = write_tables(
        tmp_path,
        card_transactions=transactions,
        terminal_snapshots=[
            {
                "terminal_id": "T",
                "terminal_city": "A",
                "batch_date": date(2024, 3, 1),
                "row_no": 1,
            }
        ],
        bank_clients=[{"client_id": "1"}],
        bank_accounts=[{"account_num": "A1", "client": "1"}],
        bank_cards=[{"card_num": "C1", "account_num": "A1"}],
    )
    with session_settings(spark, {BROADCAST_THRESHOLD_SETTING: "-1"}):
        inputs, actual = staged_inputs(spark, folder), []
        target_df = inputs.transactions.filter(col("trans_id") == "5-1")
        card_days_shuffled = count_shuffled_rows(
            spark, lambda: card_days(inputs.transactions, inputs.terminals).collect()
        )
        rules_shuffled = count_shuffled_rows(
            spark, lambda: flagged_transactions(inputs).collect()
        )
        total_shuffled = count_shuffled_rows(
            spark,
            lambda: actual.extend(
                build_transaction_features(inputs, target_df).collect()
            ),
        )
    assert [(row.trans_id, row.has_history) for row in actual] == [("5-1", 1.0)]
    assert total_shuffled - card_days_shuffled - rules_shuffled < len(transactions) / 10

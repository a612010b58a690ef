"""The card-blocking backtest must shuffle only the columns its policies use."""

from __future__ import annotations

import random
from datetime import date, datetime, timedelta
from decimal import Decimal

from pyspark.sql.functions import col, lit

from tests.helpers import count_shuffled_bytes, make_df
from tillwatch.insights.responses import backtest_blocking
from tillwatch.rules.settings import CITY_HOP
from tillwatch.schemas import TRANSACTIONS, VERDICTS


def test_backtest_does_not_shuffle_terminal_column(spark):
    """Use one synthetic payment per hour, with terminal IDs long enough to dominate the shuffle size if included."""
    row_count, id_bytes = 200, 2_000
    payments = [
        {
            "trans_id": str(n),
            "trans_date": datetime(2024, 2, 1) + timedelta(hours=n),
            "card_num": "C",
            "amt": Decimal(2),
            "oper_result": "SUCCESS",
            "terminal": random.Random(n).randbytes(id_bytes // 2).hex(),
            "batch_date": date(2024, 2, 1 + n // 24),
            "row_no": n,
        }
        for n in range(row_count)
    ]
    transactions_df = make_df(spark, payments, TRANSACTIONS)
    results = []
    hits_df = transactions_df.filter(col("row_no") == 0).withColumn(
        "event_type", lit(CITY_HOP)
    )
    verdict_rows = [
        {"verdict_id": n, "trans_id": str(n), "is_fraud": n == 1} for n in (1, 100)
    ]
    verdicts_df = make_df(spark, verdict_rows, VERDICTS)

    shuffled_bytes = count_shuffled_bytes(
        spark,
        lambda: results.extend(
            backtest_blocking(hits_df, transactions_df, verdicts_df).collect()
        ),
    )

    expected_totals = {
        "instant": (1, 1, 1, 197, 2, 2, 394),
        "daily": (1, 0, 1, 162, 0, 2, 324),
    }
    assert {row[:2]: row[2:] for row in results if any(row[2:])} == {
        (rule, timing): totals
        for rule in (CITY_HOP, "any")
        for timing, totals in expected_totals.items()
    }
    assert shuffled_bytes < row_count * id_bytes / 4

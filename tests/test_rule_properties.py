"""Property tests that sequence rules match a Python reference for any row order, partitioning or slice size."""

from __future__ import annotations

from collections import defaultdict
from datetime import date, datetime, timedelta
from itertools import pairwise

import pytest
from hypothesis import Phase, given, settings
from hypothesis import strategies as st

from tests.helpers import assert_same_rows, make_df, collect_tuples, session_settings
from tillwatch import schemas
from tillwatch.operators.skew import MIN_SLICE_ROWS_SETTING
from tillwatch.rules.holders import RuleInputs
from tillwatch.rules.screening import find_hits
from tillwatch.rules.settings import (
    AMOUNT_GUESSING,
    CITY_HOP,
    SEQUENCE_RULES,
    RuleConfig,
)

BATCHES = [date(2024, 1, 1), date(2024, 1, 2)]
CITIES_BY_TERMINAL = {
    "plain": ["A"],
    "other": ["B"],
    "repeated": ["B", "B"],
    "contradictory": ["C", "A", None],
    "unlisted": [],
}


def random_transactions(choice):
    timestamps = [
        None,
        *(
            datetime(2024, 1, 1) + timedelta(minutes=10 * step)
            for step in (0, 1, 2, 3, 9, 10, 30)
        ),
    ]
    return [
        {
            "trans_id": choice([None, "1", "2"]),
            "trans_date": choice(timestamps),
            "card_num": choice(["busy"] * 6 + ["quiet"]),
            "oper_result": choice(
                ["REJECT"] * 5 + ["SUCCESS", "SUCCESS", "TIMEOUT", None]
            ),
            "terminal": choice(list(CITIES_BY_TERMINAL)),
            "batch_date": choice(BATCHES),
            "row_no": row_no,
        }
        for row_no in range(150)
    ]


def group_card_sequences(rows, tiebreak_col, rules):
    def nulls_first_key(row):
        return [
            (row[name] is not None, row[name])
            for name in ("trans_date", "trans_id", tiebreak_col, *schemas.ROW_ID)
        ]

    sequences = defaultdict(list)
    for row in sorted(rows, key=nulls_first_key):
        sequences[
            row["card_num"], None if rules.across_batches else row["batch_date"]
        ].append(row)
    return sequences.values()


def reference_sequence_hits(transactions, rules):
    def is_within_interval(first, last, seconds):
        return (
            first["trans_date"]
            and (last["trans_date"] - first["trans_date"]).total_seconds() < seconds
        )

    rows_with_city = [
        row | {"city": city}
        for row in transactions
        for city in CITIES_BY_TERMINAL[row["terminal"]]
    ]
    for rows in group_card_sequences(rows_with_city, "city", rules):
        for prev_row, row in pairwise(rows):
            city_changed = (
                prev_row["city"] and row["city"] and prev_row["city"] != row["city"]
            )
            if city_changed and is_within_interval(
                prev_row, row, rules.city_hop_seconds
            ):
                yield row["row_no"], CITY_HOP
    pattern = ["REJECT"] * rules.guessing_rejects + ["SUCCESS"]
    for rows in group_card_sequences(transactions, "oper_result", rules):
        for start in range(len(rows)):
            window = rows[start : start + len(pattern)]
            if [row["oper_result"] for row in window] == pattern and is_within_interval(
                window[0], window[-1], rules.guessing_seconds
            ):
                yield window[-1]["row_no"], AMOUNT_GUESSING


@pytest.mark.parametrize(
    ("across_batches", "slice_rows"), [(False, 1), (True, 12), (False, 1000)]
)
@settings(
    max_examples=3,
    deadline=None,
    database=None,
    derandomize=True,
    phases=[Phase.generate],
)
@given(
    generator=st.randoms(use_true_random=True),
    rejects=st.integers(1, 4),
    partitions=st.integers(1, 5),
)
def test_sequence_rules_match_reference_implementation(
    spark, across_batches, slice_rows, generator, rejects, partitions
):
    rules = RuleConfig(
        SEQUENCE_RULES, guessing_rejects=rejects, across_batches=across_batches
    )
    transactions = random_transactions(generator.choice)
    terminal_rows = [
        {"terminal_id": terminal, "terminal_city": city, "batch_date": batch}
        for batch in BATCHES
        for terminal, cities in CITIES_BY_TERMINAL.items()
        for city in cities
    ]
    inputs = RuleInputs(
        transactions=make_df(spark, transactions, schemas.TRANSACTIONS).repartition(
            partitions
        ),
        holders=make_df(
            spark, [{"card_num": "busy"}, {"card_num": "quiet"}], schemas.CARDS
        ),
        terminals=make_df(spark, terminal_rows, schemas.TERMINALS),
        blacklist=make_df(spark, [], schemas.BLACKLIST),
    )
    with session_settings(spark, {MIN_SLICE_ROWS_SETTING: str(slice_rows)}):
        hits = collect_tuples(find_hits(inputs, rules).select("row_no", "event_type"))
    assert hits
    assert_same_rows(hits, list(reference_sequence_hits(transactions, rules)))

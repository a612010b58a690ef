"""Tests that a transaction joins only to the terminal snapshot with the same batch date."""

from __future__ import annotations

from datetime import date

import pytest

from tests.helpers import make_df
from tillwatch.rules.places import with_city, with_listed_cities
from tillwatch.schemas import TERMINALS, TRANSACTIONS

# One terminal's cities per snapshot, in row order. Some dates share a day of month, or both day and month.
CITIES_BY_BATCH = {
    date(2023, 1, 31): ["A"],
    date(2023, 12, 1): ["B"],
    date(2023, 12, 2): [],
    date(2023, 12, 30): ["B", "A", "B"],
    date(2023, 12, 31): ["B", None],
    date(2024, 1, 1): [None],
    date(2024, 1, 31): ["C"],
    date(2024, 2, 1): [],
}


@pytest.fixture
def visits_and_lists(spark):
    transactions = [{"terminal": "T", "batch_date": day} for day in CITIES_BY_BATCH]
    terminals = [
        {"terminal_id": "T", "terminal_city": city, "batch_date": day, "row_no": row_no}
        for day, cities in CITIES_BY_BATCH.items()
        for row_no, city in enumerate(cities)
    ]
    return make_df(spark, transactions, TRANSACTIONS), make_df(
        spark, terminals, TERMINALS
    )


def test_with_listed_cities_returns_distinct_cities_from_same_batch(visits_and_lists):
    actual = with_listed_cities(*visits_and_lists).orderBy("batch_date").collect()
    expected = [
        sorted(set(cities), key=str) or None for cities in CITIES_BY_BATCH.values()
    ]
    assert [row.cities and sorted(row.cities, key=str) for row in actual] == expected


@pytest.mark.parametrize("how", ["inner", "left"])
def test_with_city_returns_last_city_from_same_batch(visits_and_lists, how):
    actual = with_city(*visits_and_lists, how).orderBy("batch_date").collect()
    expected = [
        (day, cities[-1] if cities else None)
        for day, cities in CITIES_BY_BATCH.items()
        if cities or how == "left"
    ]
    assert [(row.batch_date, row.terminal_city) for row in actual] == expected

"""Tests that every catalog query with reference SQL returns the same rows as DuckDB."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from importlib import import_module
from importlib.util import find_spec

import pytest

from tests.helpers import assert_matches_sql
from tillwatch.catalog import AREAS, discover_queries
from tillwatch.operators.skew import MIN_SLICE_ROWS_SETTING

QUERIES = discover_queries()
SQL_BY_QUERY = {
    name: sql
    for area in AREAS
    if find_spec(f"tillwatch.{area}.sql")
    for name in discover_queries(area)
    if (sql := getattr(import_module(f"tillwatch.{area}.sql"), name.upper(), None))
}

# One query per strategy for splitting an ordered window partition into slices.
SLICED_QUERIES = (
    "union_rule_hits",
    "fraud_city_hop_cross_batch",
    "fraud_amount_guessing_falling",
    "fraud_city_hop_by_client",
    "reject_streaks",
    "card_velocity",
    "rule_threshold_backtest",
    "surrogate_key",
)

# These also run with AQE skew join handling disabled, so the library falls back to salting.
SALTED_QUERIES = (
    "fraud_report",
    "transactions_enriched",
    "transactions_terminal_asof",
    "identity_rings",
)

CASES = [
    *((name, "awkward") for name in SQL_BY_QUERY),
    *((name, "sliced") for name in SLICED_QUERIES),
    *((name, "salted") for name in SALTED_QUERIES),
    *(
        (name, "sample")
        for name in SQL_BY_QUERY
        if name not in discover_queries("steps")
    ),
]


@pytest.fixture(scope="module")
def comparisons(request, spark, awkward_folder, sample_folder):
    """Run the selected cases concurrently, since query planning dominates runtime on tables this small."""
    sliced_session = spark.newSession()
    salted_session = spark.newSession()
    for session in (sliced_session, salted_session):
        session.conf.set(MIN_SLICE_ROWS_SETTING, "2")
    salted_session.conf.set("spark.sql.adaptive.skewJoin.enabled", "false")
    scenarios = {
        "awkward": (spark, awkward_folder),
        "sliced": (sliced_session, awkward_folder),
        "salted": (salted_session, awkward_folder),
        "sample": (spark, sample_folder),
    }

    def compare_with_sql(name, tables):
        session, folder = scenarios[tables]
        return assert_matches_sql(
            QUERIES[name](session, folder), folder, SQL_BY_QUERY[name]
        )

    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(6)
    yield {
        (case["name"], case["tables"]): pool.submit(compare_with_sql, **case)
        for case in selected_cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(("name", "tables"), CASES)
def test_query_matches_sql(comparisons, name, tables):
    row_count = comparisons[name, tables].result()
    assert row_count > 0

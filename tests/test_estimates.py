"""Approximate queries must stay within their documented error bounds."""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import date, timedelta

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, date_add, format_string, lit

from tests.helpers import assert_same_rows, collect_tuples, run_sql
from tillwatch.estimates import queries
from tillwatch.estimates.samples import sample_hits
from tillwatch.estimates.screens import build_bloom_filter, probe_bloom_filter
from tillwatch.rules.sql import CURRENT_BLACKLIST_CTES, HITS_CTES, LISTINGS_CTES
from tillwatch.sources.tables import SnapshotTable


@pytest.fixture(params=["awkward_folder", "sample_folder"])
def folder(request):
    return request.getfixturevalue(request.param)


def test_approx_active_cards_are_close_to_exact_counts(spark, folder):
    cards_by_city_day = defaultdict(list)
    for city, day, card in run_sql(
        folder,
        f"WITH {LISTINGS_CTES} SELECT terminal_city, batch_date, card_num FROM placed",
    )[1]:
        if None not in (city, card):
            cards_by_city_day[city, day].append(card)

    actual = collect_tuples(queries.approx_active_cards(spark, folder))
    assert {row[:2]: row[2] for row in actual} == {
        key: len(cards) for key, cards in cards_by_city_day.items()
    }
    for city, day, _, *estimates in actual:
        for estimate, window_days in zip(estimates, (1, 7)):
            exact = len(
                {
                    card
                    for lag in range(window_days)
                    for card in cards_by_city_day.get((city, day - timedelta(lag)), [])
                }
            )
            assert abs(estimate - exact) <= max(1, 0.03 * exact)


def test_approx_quantiles_are_observed_amounts_within_rank_error(spark, folder):
    amounts_sql = (
        "SELECT oper_type, oper_result, list(amt ORDER BY amt) FROM card_transactions"
    )
    amounts = {
        row[:2]: row[2]
        for row in run_sql(folder, f"{amounts_sql} WHERE amt IS NOT NULL GROUP BY ALL")[
            1
        ]
    }
    actual = {
        row[:2]: row[2:]
        for row in collect_tuples(queries.approx_amount_quantiles(spark, folder))
    }
    assert actual.keys() == amounts.keys()
    for group, (count, min_amount, *quantiles, max_amount) in actual.items():
        values = amounts[group]
        assert (count, min_amount, max_amount) == (len(values), values[0], values[-1])
        for probability, amount in zip((0.5, 0.9, 0.99), quantiles):
            tolerance = 0.001 * count + 1
            assert amount in values
            assert (
                bisect_left(values, amount) + 1 - tolerance
                <= probability * count
                <= bisect_right(values, amount) + tolerance
            )


def test_blacklist_screen_has_no_false_negatives(spark, folder):
    blacklisted_sql = "SELECT client_id, coalesce(passport_num IN (FROM current_blacklist), false) FROM bank_clients"
    is_blacklisted = dict(
        run_sql(folder, f"WITH {CURRENT_BLACKLIST_CTES} {blacklisted_sql}")[1]
    )
    results = queries.approx_blacklist_screen(spark, folder).collect()
    assert sorted(row.client_id for row in results) == sorted(is_blacklisted)
    assert all(row.maybe_listed for row in results if is_blacklisted[row.client_id])
    assert all(row.maybe_listed is False for row in results if row.passport_num is None)
    assert (
        sum(row.maybe_listed for row in results if not is_blacklisted[row.client_id])
        <= 0.01 * len(results) + 3
    )


@pytest.mark.parametrize("listed", [0, 20_000])
def test_bloom_filter_is_compact_with_low_false_positive_rate(spark, tmp_path, listed):
    passports_df = spark.range(100_000).withColumn(
        "passport", format_string("%010d", "id")
    )
    filter_table = SnapshotTable(spark, str(tmp_path))
    build_bloom_filter(
        filter_table, passports_df.filter(col("id") < listed).select("passport")
    )
    assert (
        sum(file.stat().st_size for file in tmp_path.rglob("*.parquet"))
        <= 4 * listed + 1024
    )

    positives_df = probe_bloom_filter(
        filter_table, passports_df, "passport", "maybe"
    ).filter("maybe")
    true_positives, total_positives = positives_df.agg(
        count_if(col("id") < listed), F.count("*")
    ).first()
    assert true_positives == listed
    assert total_positives - true_positives <= (400 if listed else 0)


def test_sample_fills_every_stratum(spark, awkward_folder):
    strata_sql = f"WITH {HITS_CTES} SELECT batch_date, event_type, list(DISTINCT trans_id) FROM hits"
    ids_by_stratum = {
        row[:2]: row[2]
        for row in run_sql(
            awkward_folder, f"{strata_sql} WHERE trans_id NOTNULL GROUP BY ALL"
        )[1]
    }
    sampled_rows = collect_tuples(queries.hit_review_sample(spark, awkward_folder))
    assert Counter(row[:2] for row in set(sampled_rows)) == {
        key: min(20, len(ids)) for key, ids in ids_by_stratum.items()
    }
    for day, rule, trans_id, stratum_size, weight in sampled_rows:
        assert trans_id in ids_by_stratum[day, rule]
        assert (stratum_size, weight) == (
            len(ids_by_stratum[day, rule]),
            stratum_size / min(20, stratum_size),
        )


def test_sample_is_uniform_and_independent_of_row_order(spark):
    hits_df = spark.range(10_000).select(
        date_add(lit(date(2024, 1, 1)), (col("id") % 50).cast("int")).alias(
            "batch_date"
        ),
        lit("city_hop").alias("event_type"),
        format_string("%05d", "id").alias("trans_id"),
    )
    sampled_rows = collect_tuples(sample_hits(hits_df))
    assert_same_rows(
        collect_tuples(sample_hits(hits_df.union(hits_df).repartition(3))), sampled_rows
    )
    assert (
        0.45 < sum(row[2] < "05000" for row in sampled_rows) / len(sampled_rows) < 0.55
    )

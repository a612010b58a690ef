"""Tests that sliced windows match standard window functions and split hot keys."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, row_number

from tests.helpers import assert_same_rows, make_df, collect_tuples, session_settings
from tillwatch.operators.cuts import FANOUT_SETTING, MAX_SLICE_ROWS
from tillwatch.operators.skew import rows_per_slice
from tillwatch.operators.timelines import Timelines
from tillwatch.schemas import LONG, TEXT, schema_of

NUM_ROWS = 3000
EVENTS_SCHEMA = schema_of(key=TEXT, at=LONG, id=LONG, lane=LONG, value=LONG)


def make_reference_window():
    return Window.partitionBy("key", "lane").orderBy("at", "id")


def make_events_df(spark, times=range(200)):
    choice = random.Random(5).choice
    keys = ["hot"] * 30 + ["warm"] * 10 + [f"cold{n}" for n in range(20)]
    rows = (
        {
            "key": choice(keys),
            "at": choice([None, *times]),
            "id": n,
            "lane": choice([0] * 60 + [1]),
            "value": choice([None, *range(-5, 50)]),
        }
        for n in range(NUM_ROWS)
    )
    return make_df(spark, rows, EVENTS_SCHEMA)


def max_slice_size(timelines, df):
    return (
        df.groupBy("key", timelines.cuts.slice_column)
        .count()
        .agg(F.max("count"))
        .first()[0]
    )


def test_lag_spans_sparse_and_empty_slices(spark, tiny_slices):
    df = make_events_df(spark)
    lags = {f"back_{n}": ("value", n) for n in (1, 2, 5)}
    timelines = Timelines.plan(df, "key", ["at", "id"])
    sliced_df = timelines.lag(df, lags, within=["lane"])

    expected_df = df.withColumns(
        {name: F.lag(*lag).over(make_reference_window()) for name, lag in lags.items()}
    )
    assert_same_rows(
        collect_tuples(sliced_df.select(*expected_df.columns)),
        collect_tuples(expected_df),
    )
    assert {row.key for row in timelines.cuts.levels[0].collect()} == {"hot", "warm"}
    assert max_slice_size(timelines, sliced_df) < NUM_ROWS / 16


def test_running_totals_continue_across_slices(spark, tiny_slices):
    df = make_events_df(spark)
    summand = coalesce("value", lit(0))
    timelines = Timelines.plan(df, "key", ["at", "id"])
    sliced_df = timelines.running(df, {"sum": summand}, {"max": col("value")}, ["lane"])

    expected_df = df.withColumns(
        {
            "sum": F.sum(summand).over(make_reference_window()),
            "max": F.max("value").over(make_reference_window()),
        }
    )
    assert_same_rows(
        collect_tuples(sliced_df.select(*expected_df.columns)),
        collect_tuples(expected_df),
    )


def test_tied_rows_are_split_by_tie_breakers(spark, tiny_slices):
    df = make_events_df(spark, times=[7] * 20)
    by_time = Timelines.plan(df, "key", ["at"])
    by_time_and_id = by_time.then_by(df, "id")
    numbered_df = by_time_and_id.number(df, "place", ["lane"])

    expected_df = df.withColumn("place", row_number().over(make_reference_window()))
    joined_df = by_time.join(numbered_df, df.select("key").distinct())
    assert_same_rows(
        collect_tuples(joined_df.select(*expected_df.columns)),
        collect_tuples(expected_df),
    )
    assert max_slice_size(by_time_and_id, numbered_df) < NUM_ROWS / 16


@pytest.mark.parametrize("how", ["inner", "left"])
def test_join_is_salted_by_slice(spark, tiny_slices, how):
    df = make_events_df(spark)
    lookup_rows = [
        {"key": key, "name": name}
        for key, name in [("hot", "a"), ("hot", "b"), ("cold1", "c")]
    ]
    lookup_df = make_df(spark, lookup_rows, schema_of(key=TEXT, name=TEXT))
    timelines = Timelines.plan(df, "key", ["at", "id"])
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        joined_df = timelines.join(timelines.number(df, "place"), lookup_df, how)
        assert_same_rows(
            collect_tuples(joined_df.select("id", "name")),
            collect_tuples(df.join(lookup_df, "key", how).select("id", "name")),
        )


def test_keys_below_skew_threshold_use_standard_window(spark):
    assert Timelines.plan(make_events_df(spark), "key", ["at", "id"]).cuts is None


def test_slice_size_is_capped_for_large_tables(spark):
    assert {
        rows_per_slice(spark, 10**exponent, MAX_SLICE_ROWS) for exponent in range(9, 16)
    } == {MAX_SLICE_ROWS}


def test_key_exceeding_fanout_is_split_into_multiple_levels(spark, tiny_slices):
    df = make_events_df(spark)
    with session_settings(spark, {FANOUT_SETTING: "5"}):
        timelines = Timelines.plan(df, "key", ["at", "id"])
    assert len(timelines.cuts.levels) == 3
    assert (
        max(
            len(node._cuts)
            for level in timelines.cuts.levels
            for node in level.collect()
        )
        <= 5
    )

    numbered_df = timelines.number(df, "place", ["lane"])
    lagged_df = timelines.lag(numbered_df, {"back": ("value", 2)}, ["lane"], df)
    joined_df = timelines.join(lagged_df, df.select("key").distinct())
    expected_df = df.withColumns(
        {
            "place": row_number().over(make_reference_window()),
            "back": F.lag("value", 2).over(make_reference_window()),
        }
    )
    assert_same_rows(
        collect_tuples(joined_df.select(*expected_df.columns)),
        collect_tuples(expected_df),
    )
    assert max_slice_size(timelines, numbered_df) < NUM_ROWS / 16

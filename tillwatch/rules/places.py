"""Where a transaction took place, according to the terminal list of its own batch.

A list may name a terminal more than once, and jobs differ in what they make of that.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    bit_or,
    col,
    collect_list,
    expr,
    get,
    max_by,
    sort_array,
    struct,
    trunc,
    when,
)

from tillwatch.operators.cuts import Transform
from tillwatch.operators.joins import skew_safe_join
from tillwatch.runtime import materialize_for_broadcast

LISTING_KEY = ("batch_date", "terminal")


def _valid_listings(terminals: DataFrame) -> DataFrame:
    return terminals.filter(col("terminal_id").isNotNull()).withColumnRenamed(
        "terminal_id", "terminal"
    )


def get_latest_listings(terminals: DataFrame, *details: str) -> DataFrame:
    """One row per batch and ``terminal`` with ``details``: the last that the list has for it."""
    last = max_by(struct(*details), "row_no").alias("last")
    return (
        _valid_listings(terminals)
        .groupBy(*LISTING_KEY)
        .agg(last)
        .select(*LISTING_KEY, "last.*")
    )


def with_latest_listing(
    transactions: DataFrame, terminals: DataFrame, *details: str, how: str = "inner"
) -> DataFrame:
    """Each transaction once, with the ``details`` of its terminal's last listing, by an inner or a left join."""
    by_month = _build_monthly_bitmasks(
        get_latest_listings(terminals, *details), struct(*details)
    )
    placed = _with_batch_values(transactions, by_month, "_listings")
    kept = {"inner": placed.filter(col("_listings").isNotNull()), "left": placed}[how]
    return kept.select(
        *transactions.columns,
        *(get("_listings", 0)[name].alias(name) for name in details),
    )


def with_city(
    transactions: DataFrame, terminals: DataFrame, how: str = "inner"
) -> DataFrame:
    """Each transaction once, with the ``terminal_city`` of its terminal's last listing."""
    return with_latest_listing(transactions, terminals, "terminal_city", how=how)


def with_known_city(transactions: DataFrame, terminals: DataFrame) -> DataFrame:
    """Like :func:`with_city`, without the transactions whose terminal has no city."""
    return with_city(transactions, terminals).filter(col("terminal_city").isNotNull())


def with_all_listings(transactions: DataFrame, terminals: DataFrame) -> DataFrame:
    """Each transaction once per listing of its terminal, with that listing's ``terminal_city``."""
    return skew_safe_join(
        transactions,
        _valid_listings(terminals).select(*LISTING_KEY, "terminal_city"),
        LISTING_KEY,
    )


def _month() -> Column:
    return trunc("batch_date", "month").alias("_month")


def _day_bit() -> Column:
    return expr("shiftleft(1, dayofmonth(batch_date) - 1)")


def _build_monthly_bitmasks(listings: DataFrame, value: Column) -> DataFrame:
    """One stored row per ``terminal`` and month: each ``value`` it had, with one bit for every day it had it.

    The lists are complete every day, so this is up to 31 times shorter than they are. Once its size is
    known, the transactions often need no shuffle to meet it.
    """
    spans = listings.groupBy("terminal", _month(), value.alias("value")).agg(
        bit_or(_day_bit()).alias("days")
    )
    values = sort_array(collect_list(struct("value", "days")), asc=False)
    return materialize_for_broadcast(
        spans.groupBy("terminal", "_month").agg(values.alias("_values")), "listings"
    )


def _with_batch_values(
    transactions: DataFrame, by_month: DataFrame, name: str
) -> DataFrame:
    """Add as ``name`` the values that a row's terminal has in its batch; no array if there are none."""
    joined = skew_safe_join(
        transactions.select("*", _month()), by_month, ["terminal", "_month"], "left"
    )
    of_day = F.filter("_values", lambda span: span["days"].bitwiseAND(_day_bit()) != 0)[
        "value"
    ]
    found = joined.select(*transactions.columns, of_day.alias(name))
    return found.withColumn(name, when(array_size(name) > 0, col(name)))


def make_listed_cities_transform(terminals: DataFrame) -> Transform:
    """:func:`with_listed_cities` as a step for several frames, which reads the lists only once."""
    by_month = _build_monthly_bitmasks(_valid_listings(terminals), col("terminal_city"))
    return lambda transactions: _with_batch_values(transactions, by_month, "cities")


def with_listed_cities(transactions: DataFrame, terminals: DataFrame) -> DataFrame:
    """Each transaction once, with ``cities``: the distinct ones that its terminal is listed in.

    That is one city unless the list contradicts itself. A listing without a city adds a null
    element, and an unlisted terminal has no array at all.
    """
    return make_listed_cities_transform(terminals)(transactions)

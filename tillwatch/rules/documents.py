"""Passport and account validity rules, evaluated per transaction against its cardholder's data."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    col,
    collect_list,
    collect_set,
    every,
    lit,
    map_from_entries,
    map_keys,
    struct,
    to_date,
    try_element_at,
    when,
)

from tillwatch.functions.measures import is_true
from tillwatch.functions.times import is_after_day_start
from tillwatch.operators.joins import skew_safe_join
from tillwatch.rules.settings import ACCOUNT_EXPIRED, PASSPORT_INVALID, RuleConfig


def with_listings(holders: DataFrame, blacklist: DataFrame) -> DataFrame:
    """Add ``listed_in``, the batch dates on which the cardholder's passport is blacklisted.

    The array has at most one entry per day. Attaching it to the cardholder avoids shuffling the transactions.
    """
    listings = (
        blacklist.filter(col("passport_num").isNotNull())
        .groupBy("passport_num")
        .agg(collect_set("batch_date").alias("listed_in"))
    )
    return skew_safe_join(holders, listings, ["passport_num"], "left")


def with_dated_listings(holders: DataFrame, blacklist: DataFrame) -> DataFrame:
    """Add ``listed_in`` and ``barred_from``, a map from batch date to earliest blacklist entry date.

    A null entry date means the entry applies regardless of the transaction date.
    """
    earliest_entry_date = when(every(col("entry_dt").isNotNull()), F.min("entry_dt"))
    listings = (
        blacklist.filter(col("passport_num").isNotNull())
        .groupBy("passport_num", "batch_date")
        .agg(earliest_entry_date.alias("entry_dt"))
        .groupBy("passport_num")
        .agg(
            map_from_entries(collect_list(struct("batch_date", "entry_dt"))).alias(
                "barred_from"
            )
        )
        .withColumn("listed_in", map_keys("barred_from"))
    )
    return skew_safe_join(holders, listings, ["passport_num"], "left")


def filter_suspect_holders(
    holders: DataFrame, transactions: DataFrame, rules: RuleConfig
) -> DataFrame:
    """Return the cardholders whose documents could trigger an enabled rule for any of ``transactions``."""
    max_trans_date = transactions.agg(F.max("trans_date")).scalar()
    is_suspect = lit(False)
    if PASSPORT_INVALID in rules.enabled:
        is_suspect |= col("listed_in").isNotNull() | is_after_day_start(
            max_trans_date, col("passport_valid_to")
        )
    if ACCOUNT_EXPIRED in rules.enabled:
        is_suspect |= is_after_day_start(max_trans_date, col("valid_to"))
    return holders.filter(is_suspect)


def current_blacklist(blacklist: DataFrame) -> DataFrame:
    """Return the distinct passport numbers in the latest blacklist batch."""
    latest_batch_date = blacklist.agg(F.max("batch_date")).scalar()
    return (
        blacklist.filter(col("batch_date") == latest_batch_date)
        .select("passport_num")
        .dropna()
        .distinct()
    )


def passport_listed() -> Column:
    """Check whether the cardholder's passport is blacklisted in the transaction's batch."""
    return is_true(array_contains("listed_in", col("batch_date")))


def is_blacklist_entry_effective() -> Column:
    """Check whether the batch's blacklist entry date is null, or on or before the transaction date."""
    effective_date = try_element_at("barred_from", col("batch_date"))
    return is_true(effective_date.isNull() | (effective_date <= to_date("trans_date")))


def passport_expired() -> Column:
    """Check whether the passport has expired, which applies from 00:00:01 on its expiry date."""
    return is_true(is_after_day_start(col("trans_date"), col("passport_valid_to")))


def account_expired() -> Column:
    """Check whether the account contract has expired, using the same cutoff as :func:`passport_expired`."""
    return is_true(is_after_day_start(col("trans_date"), col("valid_to")))


def passport_invalid(rules: RuleConfig) -> Column:
    """Check whether the passport is blacklisted or expired. Matching both counts as a single hit."""
    blacklisted = (
        passport_listed() & is_blacklist_entry_effective()
        if rules.listed_from_entry
        else passport_listed()
    )
    return blacklisted | passport_expired()

"""Watchlists of cards to block, documents about to expire, and activity on passports blacklisted late."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    create_map,
    date_diff,
    explode,
    greatest,
    lit,
    to_date,
)

from tillwatch.functions.measures import is_true, successful_amount, total
from tillwatch.operators.joins import skew_safe_join
from tillwatch.rules.documents import current_blacklist
from tillwatch.rules.holders import RuleInputs
from tillwatch.runtime import materialize


def find_cards_to_block(
    holders: DataFrame, blacklist: DataFrame, as_of_date: date
) -> DataFrame:
    """Return the cards on which any further transaction would violate the passport or contract rule."""
    blacklisted = current_blacklist(blacklist).withColumn("passport_listed", lit(True))
    block_reasons = {
        "passport_listed": is_true(col("passport_listed")),
        "passport_expired": is_true(col("passport_valid_to") <= as_of_date),
        "account_expired": is_true(col("valid_to") <= as_of_date),
    }
    return (
        skew_safe_join(holders, blacklisted, ["passport_num"], "left")
        .withColumns(block_reasons)
        .filter(greatest(*block_reasons))
        .select("card_num", "account_num", "client_id", "fio", "phone", *block_reasons)
    )


def find_upcoming_expiries(
    transactions: DataFrame, holders: DataFrame, as_of_date: date, days: int = 30
) -> DataFrame:
    """Return the passports and contracts that expire within ``days``, for accounts with transactions."""
    expiry_dates = create_map(
        lit("passport"), "passport_valid_to", lit("contract"), "valid_to"
    )
    group_columns = [
        "account_num",
        "reason",
        "client_id",
        "fio",
        "phone",
        "expires_on",
        "days_left",
    ]
    expiring = (
        holders.select("*", explode(expiry_dates).alias("reason", "expires_on"))
        .withColumn("days_left", date_diff("expires_on", lit(as_of_date)))
        .filter(col("days_left").between(1, days))
        .select(*group_columns, "card_num")
        .distinct()
    )
    card_usage = transactions.groupBy("card_num").agg(
        count("*").alias("rows"), F.max("trans_date").alias("last")
    )
    return (
        expiring.join(card_usage, "card_num")
        .groupBy(*group_columns)
        .agg(F.sum("rows").alias("transactions"), F.max("last").alias("last_used"))
    )


def find_pre_blacklist_activity(inputs: RuleInputs) -> DataFrame:
    """Summarise each card's activity from its passport's entry date until the first blacklist batch listing it."""
    entries = (
        inputs.blacklist.groupBy("passport_num")
        .agg(
            F.min("entry_dt").alias("entry_dt"),
            F.min("batch_date").alias("first_listed"),
        )
        .dropna()
    )
    cards = skew_safe_join(
        inputs.holders.select("passport_num", "card_num"), entries, ["passport_num"]
    ).distinct()
    return (
        skew_safe_join(
            inputs.transactions, materialize(cards, "listed-cards"), ["card_num"]
        )
        .filter(
            (to_date("trans_date") >= col("entry_dt"))
            & (col("batch_date") < col("first_listed"))
        )
        .groupBy("passport_num", "card_num", "entry_dt", "first_listed")
        .agg(
            count("*").alias("transactions"),
            total(successful_amount()).alias("success_amt"),
            F.min("trans_date").alias("first_event"),
            F.max("trans_date").alias("last_event"),
        )
    )

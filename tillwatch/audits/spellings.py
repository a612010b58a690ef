"""Audits for errors caused by the rules' exact text matching: missed passports and false-positive city hops."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, lower, regexp_replace

from tillwatch.operators.joins import skew_safe_join
from tillwatch.rules.documents import current_blacklist


def _normalise_text(column: str) -> Column:
    """Remove all whitespace and convert to lowercase."""
    return lower(regexp_replace(column, r"\s+", ""))


def find_blacklist_near_matches(
    clients_df: DataFrame, blacklist_df: DataFrame
) -> DataFrame:
    """Return clients whose passport matches the current blacklist only after normalising whitespace
    and case. ``listed_as`` is the matching blacklist spelling that sorts first."""
    current_df = current_blacklist(blacklist_df)
    spellings_df = (
        current_df.groupBy(_normalise_text("passport_num").alias("plain"))
        .agg(F.min("passport_num").alias("listed_as"))
        .filter(col("plain") != "")
    )
    matched_df = skew_safe_join(
        clients_df.withColumn("plain", _normalise_text("passport_num")),
        spellings_df,
        ["plain"],
    )
    return skew_safe_join(matched_df, current_df, ["passport_num"], "left_anti").select(
        "client_id", "passport_num", "listed_as"
    )


def find_spelling_variant_hops(city_hops_df: DataFrame) -> DataFrame:
    """Aggregate false-positive hops between spellings of the same city, by terminal and spelling pair."""
    return (
        city_hops_df.filter(
            _normalise_text("terminal_city") == _normalise_text("prev_city")
        )
        .groupBy("terminal", "terminal_city", "prev_city")
        .agg(
            count("*").alias("false_hops"),
            count_distinct("card_num").alias("cards"),
            F.max("batch_date").alias("last_batch"),
        )
    )

"""Suspicious activity by location: terminal rankings, routes between cities and likely skimmers."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_distinct,
    count_if,
    date_diff,
    desc,
    expr,
    row_number,
    to_date,
)

from tillwatch.functions.times import seconds_between
from tillwatch.operators.frames import union_by_name
from tillwatch.operators.joins import count_by, skew_safe_join
from tillwatch.rules.places import LISTING_KEY, with_known_city
from tillwatch.runtime import materialize


def rank_terminals(
    transactions: DataFrame, terminals: DataFrame, hits: DataFrame, top_n: int = 10
) -> DataFrame:
    """Return the ``top_n`` terminals in each city, ranked by distinct cards with a hit at the terminal."""
    transaction_counts = count_by(transactions, LISTING_KEY, "rows")
    flagged_df = hits.select(*LISTING_KEY, "row_no", "card_num").distinct()

    # Filtering on row_number lets Spark keep only each task's top N rows before the shuffle.
    city_window = Window.partitionBy("terminal_city").orderBy(
        desc("suspect_cards"), desc("suspect_rows"), "terminal_id"
    )
    return (
        with_known_city(union_by_name([transaction_counts, flagged_df]), terminals)
        .groupBy("terminal_city", col("terminal").alias("terminal_id"))
        .agg(
            F.sum("rows").alias("transactions"),
            count("row_no").alias("suspect_rows"),
            count_distinct("card_num").alias("suspect_cards"),
        )
        .filter(col("suspect_rows") > 0)
        .withColumn("place", row_number().over(city_window))
        .filter(col("place") <= top_n)
        .select(
            "terminal_city",
            "place",
            "terminal_id",
            "transactions",
            "suspect_rows",
            "suspect_cards",
        )
    )


def summarise_routes(city_hops: DataFrame) -> DataFrame:
    """Aggregate hop counts, distinct cards and time gaps per origin and destination city.

    The exact median keeps one counter per distinct gap, so the rule's time window bounds its memory use.
    """
    return (
        city_hops.withColumn(
            "gap", seconds_between(col("prev_date"), col("trans_date"))
        )
        .groupBy(
            col("prev_city").alias("from_city"), col("terminal_city").alias("to_city")
        )
        .agg(
            count("*").alias("hops"),
            count_distinct("card_num").alias("cards"),
            F.min("gap").alias("min_gap_seconds"),
            expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY gap)")
            .cast("long")
            .alias("median_gap_seconds"),
        )
    )


def find_compromise_points(
    transactions: DataFrame,
    hits: DataFrame,
    lookback_days: int = 7,
    min_victims: int = 2,
) -> DataFrame:
    """Find terminals used by at least ``min_victims`` cards in the ``lookback_days`` before each card's first hit."""
    first_hit_dates = materialize(
        hits.groupBy("card_num").agg(F.min(to_date("trans_date")).alias("onset")),
        "onsets",
    )
    visits = transactions.select(
        "card_num", "terminal", "row_no", to_date("trans_date").alias("day")
    ).dropna()
    return (
        skew_safe_join(visits, first_hit_dates, ["card_num"], "left")
        .groupBy("terminal", "card_num")
        .agg(
            bool_or(date_diff("onset", "day").between(1, lookback_days)).alias(
                "is_victim"
            )
        )
        .groupBy("terminal")
        .agg(count("*").alias("cards"), count_if("is_victim").alias("victim_cards"))
        .filter(col("victim_cards") >= min_victims)
        .withColumn("victim_share", col("victim_cards") / col("cards"))
    )

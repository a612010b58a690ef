"""Rule hits aggregated by client and by incident for fraud investigation."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    concat_ws,
    count,
    count_distinct,
    count_if,
    when,
)

from tillwatch.functions.measures import successful_amount, total
from tillwatch.functions.times import HOUR_SECONDS, time_bucket
from tillwatch.operators.joins import skew_safe_join
from tillwatch.operators.sessions import extent, assign_session_numbers
from tillwatch.rules.settings import (
    ACCOUNT_EXPIRED,
    ALL_RULES,
    AMOUNT_GUESSING,
    CITY_HOP,
    PASSPORT_INVALID,
)
from tillwatch.runtime import materialize
from tillwatch.schemas import ROW_ID

HIT_COUNT_COLUMNS = {
    PASSPORT_INVALID: "passport_hits",
    ACCOUNT_EXPIRED: "account_hits",
    CITY_HOP: "city_hop_hits",
    AMOUNT_GUESSING: "guessing_hits",
}


def profile_clients(hits: DataFrame) -> DataFrame:
    """Return one row per flagged client with contact details, hit counts per rule and the latest event."""
    event_type = col("event_type")
    event_time = col("trans_date")
    last_event_type = coalesce(
        *(
            when(F.max(when(event_type == rule, event_time)) == F.max(event_time), rule)
            for rule in sorted(ALL_RULES)
        )
    )
    return hits.groupBy(
        "client_id", "fio", col("passport_num").alias("passport"), "phone"
    ).agg(
        *(
            count_if(event_type == rule).alias(count_col)
            for rule, count_col in HIT_COUNT_COLUMNS.items()
        ),
        count_distinct("card_num").alias("cards"),
        F.min(event_time).alias("first_event"),
        F.max(event_time).alias("last_event"),
        last_event_type.alias("last_event_type"),
    )


def sessionise_incidents(hits: DataFrame, gap_seconds: int = HOUR_SECONDS) -> DataFrame:
    """Sessionize each client's hits into incidents, using an inactivity gap of ``gap_seconds``."""
    rules = sorted(ALL_RULES)
    merge_aggs = [
        F.sum("hits").alias("hits"),
        total("success_amt").alias("success_amt"),
        *(bool_or(rule).alias(rule) for rule in rules),
    ]
    card_buckets = materialize(
        hits.filter(col("trans_date").isNotNull())
        .groupBy(
            "client_id",
            "card_num",
            *ROW_ID,
            "trans_date",
            successful_amount().alias("success_amt"),
        )
        .agg(
            count("*").alias("hits"),
            *(bool_or(col("event_type") == rule).alias(rule) for rule in rules),
        )
        .groupBy(
            "client_id",
            "card_num",
            time_bucket(col("trans_date"), gap_seconds).alias("period"),
        )
        .agg(*extent("trans_date", "trans_date"), *merge_aggs),
        "hit-periods",
    )

    # A client can own any number of cards, so aggregate to one row per client and time bucket before windowing.
    client_buckets = card_buckets.groupBy("client_id", "period").agg(*extent())
    sessions = assign_session_numbers(client_buckets, "client_id", gap_seconds).select(
        "client_id", "period", "session_no"
    )
    return (
        skew_safe_join(card_buckets, sessions, ["client_id", "period"])
        .groupBy("client_id", "session_no")
        .agg(*extent(), count_distinct("card_num").alias("cards"), *merge_aggs)
        .withColumn("rules", concat_ws(",", *(when(col(rule), rule) for rule in rules)))
        .select(
            "client_id",
            "started_at",
            "ended_at",
            "hits",
            "cards",
            "rules",
            "success_amt",
        )
    )

"""Fraud patterns not covered by the four core rules, and velocity features for building new rules."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    explode,
    greatest,
    inline,
    least,
    lit,
    struct,
    when,
)

from tillwatch.functions.measures import is_true, rejected, successful_amount
from tillwatch.functions.times import (
    DAY_SECONDS,
    HOUR_SECONDS,
    time_bucket,
    seconds_between,
    span,
)
from tillwatch.operators.joins import count_by, skew_safe_join
from tillwatch.operators.timelines import Timelines
from tillwatch.rules.holders import RuleInputs
from tillwatch.rules.places import with_city, with_known_city
from tillwatch.rules.sequences import is_city_hop
from tillwatch.rules.settings import RuleConfig
from tillwatch.runtime import materialize
from tillwatch.schemas import ROW_ID, TOTAL


def filter_sequenceable_transactions(transactions: DataFrame) -> DataFrame:
    """Return the transactions with a non-null card number and timestamp."""
    return transactions.filter(
        col("card_num").isNotNull() & col("trans_date").isNotNull()
    )


def find_cross_card_city_hops(
    inputs: RuleInputs, rules: RuleConfig = RuleConfig()
) -> DataFrame:
    """Find city hops between different cards of the same client, which the per-card rule misses."""
    client_cards = inputs.holders.select("card_num", "client_id")
    multi_card_clients = (
        count_by(client_cards, ["client_id"], "cards")
        .filter(col("cards") > 1)
        .drop("cards")
    )
    owners = materialize(
        skew_safe_join(client_cards, multi_card_clients, ["client_id"]).distinct(),
        "owners",
    )

    def with_owner(df: DataFrame) -> DataFrame:
        return skew_safe_join(df, owners, ["card_num"])

    order_by = ["batch_date", "trans_date", "trans_id", "row_no"]
    timelines = Timelines.plan(inputs.transactions, "client_id", order_by, with_owner)
    lags = {
        "prev_card_num": ("card_num", 1),
        "prev_city": ("terminal_city", 1),
        "prev_date": ("trans_date", 1),
    }
    return (
        timelines.lag(
            with_city(with_owner(inputs.transactions), inputs.terminals),
            lags,
            within=["batch_date"],
        )
        .filter(is_city_hop(rules) & (col("card_num") != col("prev_card_num")))
        .select(
            "client_id",
            *ROW_ID,
            "trans_id",
            "trans_date",
            "card_num",
            col("terminal_city").alias("city"),
            "prev_card_num",
            "prev_city",
            seconds_between(col("prev_date"), col("trans_date")).alias("gap_seconds"),
        )
    )


def find_multi_city_windows(
    transactions: DataFrame, terminals: DataFrame, seconds: int = HOUR_SECONDS
) -> DataFrame:
    """Find the timestamps at which a card had been used in two or more cities within the last ``seconds``.

    A transaction enters the sliding window at its timestamp and exits ``seconds`` later. Time is
    split into buckets of the same length, so each bucket can be computed independently: the window
    contains the rows that have entered in this bucket plus those that have yet to exit in it. After
    aggregation, a bucket has at most one row per second and city, even for a hot card.
    """
    trans_time = col("trans_date")
    event_time = col("at")
    events = (
        with_known_city(filter_sequenceable_transactions(transactions), terminals)
        .select(
            "card_num",
            "terminal_city",
            trans_time,
            explode(array(trans_time, trans_time + span(seconds))).alias("at"),
        )
        .groupBy("card_num", "terminal_city", "at")
        .agg(
            count_if(event_time == trans_time).alias("entering"),
            count_if(event_time != trans_time).alias("leaving"),
        )
        .withColumn("period", time_bucket(event_time, seconds))
        .repartition("card_num", "period")
    )

    # Within a bucket, a city is in the window until its last exit, and again from its first entry.
    city_window = Window.partitionBy("card_num", "period", "terminal_city")
    first_entry = F.min(when(col("entering") > 0, event_time)).over(city_window)
    last_exit = F.max(when(col("leaving") > 0, event_time)).over(city_window)
    events = events.withColumns(
        {
            "city_entering": is_true(event_time == first_entry).cast("long"),
            "city_leaving": (
                last_exit.isNotNull() & (event_time == least(first_entry, last_exit))
            ).cast("long"),
        }
    )

    running_window = Window.partitionBy("card_num", "period").orderBy("at")
    bucket_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )

    def count_in_window(entry_col: str, exit_col: str) -> Column:
        return F.sum(exit_col).over(bucket_window) + F.sum(
            col(entry_col) - col(exit_col)
        ).over(running_window)

    return (
        events.withColumn(
            "city_count", count_in_window("city_entering", "city_leaving")
        )
        .withColumn("transactions", count_in_window("entering", "leaving"))
        .filter((col("entering") > 0) & (col("city_count") > 1))
        .select(
            "card_num",
            event_time.alias("trans_date"),
            "period",
            "city_count",
            "transactions",
        )
        .distinct()
        .drop("period")
    )


def find_reject_streaks(transactions: DataFrame, min_rejects: int = 3) -> DataFrame:
    """Find each card's streaks of consecutive rejects and the result that ended each streak.

    Streaks have no time limit and can span batches.
    """
    order_by = ["trans_date", "trans_id", *ROW_ID]
    valid_df = filter_sequenceable_transactions(transactions)
    ends_streak = ~is_true(rejected())

    # Gaps and islands: a streak and the row that ends it have the same number of preceding non-rejects.
    counted_df = Timelines.plan(valid_df, "card_num", order_by).running(
        valid_df, {"others": ends_streak.cast("long")}
    )
    reject_struct = when(rejected(), struct(*order_by, "amt"))
    return (
        counted_df.groupBy("card_num", col("others") - ends_streak.cast("long"))
        .agg(
            count(reject_struct).alias("rejects"),
            F.min(reject_struct).alias("first"),
            F.max(reject_struct).alias("last"),
            F.max(when(ends_streak, struct("oper_result", "trans_date"))).alias("next"),
        )
        .filter(col("rejects") >= min_rejects)
        .select(
            "first.batch_date",
            "first.row_no",
            "card_num",
            "rejects",
            col("first.trans_date").alias("first_date"),
            col("last.trans_date").alias("last_date"),
            col("first.amt").alias("first_amt"),
            col("last.amt").alias("last_amt"),
            col("next.oper_result").alias("next_result"),
            col("next.trans_date").alias("next_date"),
        )
    )


def compute_card_velocity(transactions: DataFrame) -> DataFrame:
    """Compute the card's rolling transaction counts, rejects and spend strictly before each transaction.

    A sliding window frame would be re-aggregated for every row, which is quadratic for a hot card.
    Instead, each transaction is added to running totals at its timestamp and removed when each
    lookback window expires. Events with equal timestamps are ordered as remove, read, then add.
    """
    remove_phase, read_phase, add_phase = 0, 1, 2
    spent_cents = coalesce(successful_amount() * 100, lit(0)).cast("long")
    measures = {
        "count_1h": (HOUR_SECONDS, lit(1)),
        "count_24h": (DAY_SECONDS, lit(1)),
        "rejects_20m": (20 * 60, col("is_reject").cast("int")),
        "cents_24h": (DAY_SECONDS, col("cents")),
    }
    phase = col("phase")
    delay = col("delay")
    event_time = col("at")
    lookbacks = sorted({seconds for seconds, _ in measures.values()})
    event_specs = [
        (read_phase, 0),
        (add_phase, 0),
        *((remove_phase, seconds) for seconds in lookbacks),
    ]
    event_structs = array(
        *(struct(lit(p).alias("phase"), lit(d).alias("delay")) for p, d in event_specs)
    )
    deltas = {
        name: when(phase == add_phase, value)
        .when(delay == seconds, -value)
        .otherwise(0)
        for name, (seconds, value) in measures.items()
    }

    def to_events(df: DataFrame) -> DataFrame:
        return (
            filter_sequenceable_transactions(df)
            .withColumns({"is_reject": is_true(rejected()), "cents": spent_cents})
            .select("*", inline(event_structs))
            .filter(
                (phase != remove_phase)
                | greatest(*(delta != 0 for delta in deltas.values()))
            )
            .withColumn("at", col("trans_date") + delay.cast("interval second"))
        )

    timelines = Timelines.plan(
        transactions, "card_num", ["at", "phase", *ROW_ID], prepare=to_events
    )
    return (
        timelines.running(
            to_events(transactions),
            sums=deltas,
            maxima={"last_seen": when(phase == add_phase, event_time)},
        )
        .filter(phase == read_phase)
        .select(
            *ROW_ID,
            "card_num",
            event_time.alias("trans_date"),
            "count_1h",
            "count_24h",
            "rejects_20m",
            (col("cents_24h").cast("decimal(20,0)") / 100)
            .cast(TOTAL)
            .alias("spent_24h"),
            seconds_between(col("last_seen"), event_time).alias("seconds_since_last"),
        )
    )

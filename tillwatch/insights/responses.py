"""Review backlog metrics for rule hits and backtesting of card-blocking policies."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_min,
    coalesce,
    col,
    collect_list,
    count_if,
    date_add,
    date_diff,
    explode,
    get,
    greatest,
    inline,
    isnotnull,
    lit,
    sequence,
    struct,
    to_date,
    try_divide,
    when,
)

from tillwatch.functions.measures import is_successful, total
from tillwatch.functions.times import DAY_SECONDS, HOUR_SECONDS, span
from tillwatch.operators.frames import create_small_df, union_by_name
from tillwatch.operators.joins import count_by, skew_safe_join
from tillwatch.rules.settings import ALL_RULES
from tillwatch.rules.tuning import get_latest_labels
from tillwatch.runtime import materialize
from tillwatch.schemas import TEXT, TIMESTAMP, schema_of
from tillwatch.warehouse.redeliveries import get_latest_transactions

POLICY_COLUMNS = ("event_type", "timing")
TIMINGS = ("instant", "daily")
POLICIES = [(rule, timing) for rule in (*ALL_RULES, "any") for timing in TIMINGS]

# The daily job reports each batch at 12:30 on the following day.
SECONDS_TO_DAILY_RUN = DAY_SECONDS + 12 * HOUR_SECONDS + 30 * 60


def _policy_bits() -> Column:
    """Return an array of policy structs, each with a unique ``bit`` flag."""
    return array(
        *(
            struct(
                lit(rule).alias("event_type"),
                lit(timing).alias("timing"),
                lit(1 << n).alias("bit"),
            )
            for n, (rule, timing) in enumerate(POLICIES)
        )
    )


def _get_block_times(hits: DataFrame) -> DataFrame:
    """Return one row per flagged card, with a ``blocks`` array of when each policy would have blocked it."""
    policy_block_times = (
        hits.filter(col("trans_date").isNotNull())
        .withColumn("event_type", explode(array("event_type", lit("any"))))
        .groupBy("card_num", "event_type")
        .agg(
            F.min("trans_date").alias("instant"),
            (F.min("batch_date").cast(TIMESTAMP) + span(SECONDS_TO_DAILY_RUN)).alias(
                "daily"
            ),
        )
        .unpivot(["card_num", "event_type"], list(TIMINGS), "timing", "blocked_at")
    )
    matching_policies = F.filter(
        _policy_bits(),
        lambda policy: policy.dropFields("bit") == struct(*POLICY_COLUMNS),
    )
    block = struct(
        *POLICY_COLUMNS, get(matching_policies, 0)["bit"].alias("bit"), "blocked_at"
    )
    return policy_block_times.groupBy("card_num").agg(
        collect_list(block).alias("blocks")
    )


def _blocking_policy_mask() -> Column:
    """Return a bitmask of the policies in ``blocks`` that took effect before the transaction."""
    prior_blocks = F.filter(
        "blocks", lambda block: col("trans_date") > block["blocked_at"]
    )
    return aggregate(prior_blocks["bit"], lit(0), lambda acc, bit: acc.bitwiseOR(bit))


def backtest_blocking(
    hits: DataFrame, transactions: DataFrame, verdicts: DataFrame
) -> DataFrame:
    """Per rule and timing, count cards blocked at their first hit and the later successful transactions prevented.

    Redelivered transactions are deduplicated to the latest version. Each card's blocks are collected
    into one array, so its transactions are joined once rather than once per policy. In the join to
    verdicts, each transaction carries only a bitmask of the policies that would stop it.
    """
    blocks = materialize(_get_block_times(hits), "blocks")
    successful_df = get_latest_transactions(transactions, without=["terminal"]).filter(
        is_successful()
    )
    post_block_df = (
        skew_safe_join(successful_df, blocks, ["card_num"])
        .filter(col("trans_date") > array_min("blocks.blocked_at"))
        .select("trans_id", "amt", _blocking_policy_mask().alias("stopped_by"))
    )
    prevented_df = (
        skew_safe_join(post_block_df, get_latest_labels(verdicts), ["trans_id"], "left")
        .select("amt", "is_fraud", "stopped_by", inline(_policy_bits()))
        .filter(col("stopped_by").bitwiseAND(col("bit")) != 0)
    )

    all_policies = create_small_df(
        hits.sparkSession, POLICIES, schema_of(event_type=TEXT, timing=TEXT)
    )
    card_counts = count_by(blocks.select(inline("blocks")), POLICY_COLUMNS, "cards")
    is_fraud = col("is_fraud")
    conditions = {
        "fraud": is_fraud,
        "honest": ~is_fraud,
        "unknown": is_fraud.isNull() & isnotnull("stopped_by"),
    }
    return (
        union_by_name([all_policies, card_counts, prevented_df])
        .groupBy(*POLICY_COLUMNS)
        .agg(
            coalesce(F.sum("cards"), lit(0)).alias("blocked_cards"),
            *(
                count_if(condition).alias(f"{label}_rows")
                for label, condition in conditions.items()
            ),
            *(
                total(when(condition, col("amt"))).alias(f"{label}_amt")
                for label, condition in conditions.items()
            ),
        )
    )


def track_backlog(hits: DataFrame, verdicts: DataFrame) -> DataFrame:
    """Return daily counts of opened, closed and still-open cases, and the mean days to close.

    A case is a reported ``trans_id``. It opens the day after its first batch and closes on the date of
    its first decision, or on its open date if that is later. Undated decisions are ignored.
    """
    open_date = date_add(F.min("batch_date"), 1).alias("opens")
    case_open_dates = (
        hits.dropna(subset=["trans_id"]).groupBy("trans_id").agg(open_date)
    )
    decided_df = verdicts.dropna(subset=["is_fraud", "decided_at"])
    first_decisions = decided_df.groupBy("trans_id").agg(
        to_date(F.min("decided_at")).alias("decided")
    )
    close_date = when(isnotnull("decided"), greatest("opens", "decided"))
    cases = case_open_dates.join(first_decisions, "trans_id", "left").withColumn(
        "closes", close_date
    )
    case_counts = materialize(
        count_by(cases, ["opens", "closes"], "cases"), "case-spans"
    )

    date_col = "review_date"
    opened = col("opened_cases")
    closed = col("closed_cases")
    date_spine = case_counts.agg(
        sequence(F.min("opens"), F.max(greatest("opens", "closes"))).alias("days")
    )
    days_waited = (col("cases") * date_diff("closes", "opens")).alias("days_waited")
    delta_dfs = [
        date_spine.select(
            explode("days").alias(date_col),
            lit(0).alias("opened_cases"),
            lit(0).alias("closed_cases"),
        ),
        case_counts.select(
            col("opens").alias(date_col), col("cases").alias("opened_cases")
        ),
        case_counts.dropna().select(
            col("closes").alias(date_col),
            col("cases").alias("closed_cases"),
            days_waited,
        ),
    ]
    daily_totals = (
        union_by_name(delta_dfs)
        .groupBy(date_col)
        .agg(
            *(
                F.sum(name).alias(name)
                for name in ("opened_cases", "closed_cases", "days_waited")
            )
        )
    )
    # An unpartitioned window is safe here because there is only one row per day.
    backlog = F.sum(opened - closed).over(Window.orderBy(date_col)).alias("backlog")
    return daily_totals.select(
        date_col,
        opened,
        closed,
        backlog,
        try_divide("days_waited", closed).alias("mean_days_to_close"),
    )

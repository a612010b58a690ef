"""Batch reconciliation, late-arrival metrics and feed volume checks."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    date_sub,
    explode,
    lead,
    lit,
    percentile,
    sequence,
    when,
)

from tillwatch.audits.keys import find_unmatched_keys
from tillwatch.functions.measures import (
    days_late,
    rejected,
    is_successful,
    successful_amount,
    total,
)
from tillwatch.operators.frames import union_by_name
from tillwatch.operators.joins import count_by
from tillwatch.rules.holders import RuleInputs


def compute_control_totals(inputs: RuleInputs) -> DataFrame:
    """Compute per-batch totals of rows, amounts, redeliveries and rows the rules cannot evaluate.

    Cardholder, terminal and duplicate checks aggregate by key, which avoids joining individual transactions.
    """
    transactions_df = inputs.transactions
    first_deliveries_df = (
        transactions_df.filter(col("trans_id").isNotNull())
        .groupBy(col("trans_id").alias("new_id"))
        .agg(F.min("batch_date").alias("batch_date"))
    )
    terminal_keys_df = inputs.terminals.select("batch_date", "terminal_id")
    unmatched_by_metric = {
        "no_holder_rows": find_unmatched_keys(
            transactions_df, inputs.holders.select("card_num"), ["card_num"]
        ),
        "no_terminal_rows": find_unmatched_keys(
            transactions_df, terminal_keys_df, ["batch_date", "terminal"]
        ),
    }
    unmatched_dfs = [
        df.withColumnRenamed("child_rows", name)
        for name, df in unmatched_by_metric.items()
    ]
    return (
        union_by_name([transactions_df, first_deliveries_df, *unmatched_dfs])
        .groupBy("batch_date")
        .agg(
            count("row_no").alias("total_rows"),
            (count("trans_id") - count("new_id")).alias("resent_rows"),
            count_if(is_successful()).alias("success_rows"),
            count_if(rejected()).alias("reject_rows"),
            total(successful_amount()).alias("success_amt"),
            *(
                coalesce(F.sum(name), lit(0)).alias(name)
                for name in unmatched_by_metric
            ),
            (count("row_no") - count("trans_date")).alias("no_time_rows"),
        )
    )


def summarise_late_arrivals(transactions_df: DataFrame) -> DataFrame:
    """Aggregate row counts, distinct cards and amounts by batch and days late."""
    batch_row_count = F.sum("row_count").over(Window.partitionBy("batch_date"))
    return (
        transactions_df.groupBy("batch_date", days_late().alias("days_late"))
        .agg(
            count("*").alias("row_count"),
            count_distinct("card_num").alias("cards"),
            total("amt").alias("amt_total"),
        )
        .withColumn("batch_share", col("row_count") / batch_row_count)
    )


def check_feed_volumes(
    feeds: Mapping[str, DataFrame], lookback_days: int = 7, tolerance: float = 1.5
) -> DataFrame:
    """Compare each feed's row count with its baseline for every day from the first batch to the last.

    The baseline is the median row count of its deliveries in the preceding ``lookback_days``. An
    incomplete feed raises no error anywhere else: the rules just produce fewer hits.
    """
    feed_counts_df = union_by_name(
        count_by(df, ["batch_date"], feed) for feed, df in feeds.items()
    )
    daily_counts_df = feed_counts_df.groupBy("batch_date").agg(
        *(F.max(feed).alias(feed) for feed in feeds)
    )

    # From here on the data is small: one row per day, or per day and feed.
    batch_date = col("batch_date")
    row_count = col("row_count")
    baseline = col("usual_rows")
    range_end = coalesce(
        date_sub(lead(batch_date).over(Window.orderBy(batch_date)), 1), batch_date
    )
    calendar_df = (
        daily_counts_df.withColumn("until", range_end)
        .withColumn("day", explode(sequence(batch_date, "until")))
        .select(
            col("day").alias("batch_date"),
            *(when(col("day") == batch_date, col(f)).alias(f) for f in feeds),
        )
        .unpivot("batch_date", list(feeds), "feed", "row_count")
    )
    lookback_window = (
        Window.partitionBy("feed").orderBy(batch_date).rowsBetween(-lookback_days, -1)
    )
    status = (
        when(row_count.isNull(), "missing")
        .when(row_count * tolerance < baseline, "low")
        .when(row_count > baseline * tolerance, "high")
        .otherwise("normal")
    )
    baseline_df = calendar_df.withColumn(
        "usual_rows", percentile(row_count, 0.5).over(lookback_window)
    )
    return baseline_df.withColumn("status", status).fillna(0, ["row_count"])

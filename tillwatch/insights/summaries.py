"""Summary aggregates for the fraud report: hit totals and rule overlap."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_distinct,
    explode,
    inline,
    lag,
    lit,
    struct,
    when,
)

from tillwatch.functions.measures import successful_amount, total
from tillwatch.operators.frames import union_by_name
from tillwatch.rules.settings import ALL_RULES
from tillwatch.schemas import ROW_ID


def summarise_hits(hits: DataFrame) -> DataFrame:
    """Aggregate hits, transactions, clients and amounts by batch and rule, with subtotals and a grand total.

    A transaction counts once per group, even if it matches several holders or rules. Flagging its
    first hit turns the distinct count into a sum, so subtotals can be rolled up from per-client totals.
    """
    transaction_window = Window.partitionBy("card_num", *ROW_ID).orderBy("event_type")
    previous_rule = lag("event_type").over(transaction_window)
    marked_hits = hits.withColumns(
        {
            "in_rule": ~previous_rule.eqNullSafe(col("event_type")),
            "overall": previous_rule.isNull(),
        }
    )
    per_client = marked_hits.groupBy(
        "batch_date", "event_type", "client_id", "in_rule", "overall"
    ).agg(count("*").alias("hits"), F.sum(successful_amount()).alias("amount"))

    batch = col("batch_date")
    rule = col("event_type")
    grains = {
        "batch_rule": (batch, rule),
        "batch": (batch, None),
        "rule": (None, rule),
        "total": (None, None),
    }
    grouping_sets = [
        struct(
            lit(grain).alias("grain"),
            lit(day).alias("batch_date"),
            lit(event).alias("event_type"),
        )
        for grain, (day, event) in grains.items()
    ]
    expanded = per_client.select(
        inline(array(*grouping_sets)),
        "client_id",
        "in_rule",
        "overall",
        "hits",
        "amount",
    )
    empty_total = hits.sparkSession.range(1, numPartitions=1).select(
        lit("total").alias("grain")
    )
    is_first_hit = when(rule.isNull(), col("overall")).otherwise(col("in_rule"))
    return (
        union_by_name([expanded, empty_total])
        .groupBy("grain", "batch_date", "event_type")
        .agg(
            coalesce(F.sum("hits"), lit(0)).alias("hits"),
            coalesce(F.sum(when(is_first_hit, col("hits"))), lit(0)).alias(
                "transactions"
            ),
            count_distinct("client_id").alias("client_count"),
            total(when(is_first_hit, col("amount"))).alias("success_amt"),
        )
    )


def count_rule_combinations(transactions: DataFrame, flagged: DataFrame) -> DataFrame:
    """Aggregate transactions, cards and amounts per combination of violated rules, including none.

    Every transaction starts in the no-violation group. Signed adjustment rows then move the few ``flagged``
    ones to their actual combination, so only per-card totals are shuffled for the rest.
    """
    sign = col("sign")
    base = transactions.select(
        "card_num",
        "amt",
        lit(1).alias("sign"),
        *(lit(False).alias(r) for r in ALL_RULES),
    )
    adjustments = flagged.withColumn("sign", explode(lit([-1, 1]))).select(
        "card_num",
        "amt",
        sign,
        *((col(rule) & (sign > 0)).alias(rule) for rule in ALL_RULES),
    )
    return (
        base.unionByName(adjustments)
        .groupBy(*ALL_RULES, "card_num")
        .agg(
            F.sum(sign).alias("rows"),
            F.sum(when(sign > 0, col("amt")).otherwise(-col("amt"))).alias("amt"),
        )
        .filter(col("rows") > 0)
        .groupBy(*ALL_RULES)
        .agg(
            F.sum("rows").alias("transactions"),
            count("card_num").alias("cards"),
            total("amt").alias("amt_total"),
        )
    )

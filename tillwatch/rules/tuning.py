"""Backtest alert thresholds and evaluate the rules against fraud labels."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_contains,
    coalesce,
    col,
    collect_set,
    count,
    count_distinct,
    count_if,
    explode,
    inline,
    lit,
    max_by,
    struct,
    try_divide,
    when,
)

from tillwatch.functions.measures import is_true
from tillwatch.functions.times import seconds_between
from tillwatch.operators.joins import skew_safe_join
from tillwatch.rules.holders import RuleInputs
from tillwatch.rules.screening import find_hits, build_card_sequences
from tillwatch.rules.sequences import city_changed, succeeded_after_rejects
from tillwatch.rules.settings import (
    ALL_RULES,
    AMOUNT_GUESSING,
    CITY_HOP,
    SEQUENCE_RULES,
    RuleConfig,
)

THRESHOLD_COLUMNS = ("event_type", "span_seconds", "rejects")


def backtest_thresholds(
    inputs: RuleInputs,
    hop_spans: Sequence[int] = (900, 1800, 3600, 7200, 14400),
    guessing_spans: Sequence[int] = (300, 600, 1200, 2400, 3600),
    reject_counts: Sequence[int] = (2, 3, 4, 5),
) -> DataFrame:
    """Count hits and distinct cards for each sequence rule threshold in one pass over the transactions."""
    sequence_df, sequences = build_card_sequences(
        inputs, RuleConfig(SEQUENCE_RULES, guessing_rejects=max(reject_counts))
    )

    # Pattern duration by reject count, null if the row doesn't complete the pattern. Key 0 is the city hop rule.
    trans_time = col("trans_date")
    durations = {0: when(city_changed(), seconds_between(col("prev_date"), trans_time))}
    for reject_count in reject_counts:
        is_match = col("is_first_copy") & succeeded_after_rejects(reject_count)
        durations[reject_count] = when(
            is_match, seconds_between(col(f"date_{reject_count}"), trans_time)
        )
    matches_df = (
        sequence_df.filter(coalesce(*durations.values()).isNotNull())
        .withColumn("rejects", explode(lit(list(durations))))
        .withColumn(
            "took",
            coalesce(*(when(col("rejects") == n, d) for n, d in durations.items())),
        )
    )

    spans = when(col("rejects") == 0, lit(list(hop_spans))).otherwise(
        lit(list(guessing_spans))
    )
    hits_df = (
        sequences.cards.join(
            matches_df.filter(col("took").isNotNull()),
            inputs.holders.select("card_num"),
        )
        .withColumn("span_seconds", explode(spans))
        .filter(col("took") < col("span_seconds"))
        .select("rejects", "span_seconds", "card_num")
    )
    threshold_grid_df = (
        sequence_df.sparkSession.range(1, numPartitions=1)
        .select(explode(lit(list(durations))).alias("rejects"))
        .withColumn("span_seconds", explode(spans))
    )
    return (
        hits_df.unionByName(threshold_grid_df, allowMissingColumns=True)
        .withColumn(
            "event_type", when(col("rejects") == 0, CITY_HOP).otherwise(AMOUNT_GUESSING)
        )
        .groupBy(*THRESHOLD_COLUMNS)
        .agg(count("card_num").alias("hits"), count_distinct("card_num").alias("cards"))
    )


def get_latest_labels(verdicts_df: DataFrame) -> DataFrame:
    """Return the latest non-null ``is_fraud`` label for each ``trans_id``."""
    return (
        verdicts_df.dropna(subset=["trans_id", "is_fraud"])
        .groupBy("trans_id")
        .agg(max_by("is_fraud", struct("decided_at", "verdict_id")).alias("is_fraud"))
    )


def score_rules(inputs: RuleInputs, verdicts_df: DataFrame) -> DataFrame:
    """Compute the confusion matrix, precision and recall for each rule and for all rules combined (``any``)."""
    alerts_df = (
        find_hits(inputs)
        .groupBy("trans_id")
        .agg(collect_set("event_type").alias("rules"))
    )
    labels_df = skew_safe_join(
        inputs.transactions.select("trans_id"),
        get_latest_labels(verdicts_df),
        ["trans_id"],
    ).distinct()
    evaluation_df = labels_df.join(alerts_df, "trans_id", "left")

    predictions = {rule: is_true(array_contains("rules", rule)) for rule in ALL_RULES}
    predictions["any"] = col("rules").isNotNull()
    is_fraud = col("is_fraud")
    confusion_matrices = [
        struct(
            lit(rule).alias("event_type"),
            count_if(is_flagged & is_fraud).alias("true_pos"),
            count_if(is_flagged & ~is_fraud).alias("false_pos"),
            count_if(~is_flagged & is_fraud).alias("false_neg"),
            count_if(~is_flagged & ~is_fraud).alias("true_neg"),
        )
        for rule, is_flagged in predictions.items()
    ]
    true_pos = col("true_pos")
    return (
        evaluation_df.agg(array(*confusion_matrices).alias("tables"))
        .select(inline("tables"))
        .withColumn("precision_rate", try_divide(true_pos, true_pos + col("false_pos")))
        .withColumn("recall_rate", try_divide(true_pos, true_pos + col("false_neg")))
    )

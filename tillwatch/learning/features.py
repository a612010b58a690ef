"""Feature engineering for daily card activity and individual transactions.

Features are point-in-time correct: no value depends on a later batch, so evaluation matches production use.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    coalesce,
    col,
    collect_set,
    count_if,
    greatest,
    hour,
    lit,
    log,
    log1p,
    struct,
    to_date,
    try_divide,
)

from tillwatch.estimates.screens import bloom_semi_join
from tillwatch.functions.measures import is_true, rejected
from tillwatch.learning.fitting import deterministic_sum
from tillwatch.operators.frames import union_by_name
from tillwatch.operators.joins import count_by, skew_safe_join
from tillwatch.rules.holders import RuleInputs
from tillwatch.rules.places import with_city
from tillwatch.rules.screening import flagged_transactions
from tillwatch.rules.settings import ALL_RULES
from tillwatch.rules.tuning import get_latest_labels
from tillwatch.runtime import materialize
from tillwatch.schemas import ROW_ID

NIGHT_END_HOUR = 6

# Operation types that credit the card.
CREDIT_OPER_TYPES = ("DEPOSIT", "REFUND")

FEATURE_COLUMNS = (
    "log_amount",
    "log_amount_over_usual",
    "is_credit",
    "is_rejected",
    "at_night",
    "log_day_over_usual",
    "day_reject_share",
    "day_new_terminal_share",
    "log_cities_over_usual",
    "log_usual_day",
    "has_history",
    *ALL_RULES,
)


def _log_amount() -> Column:
    return log1p(F.abs("amt"))


def _is_night() -> Column:
    return is_true(hour("trans_date") < NIGHT_END_HOUR)


def card_days(transactions: DataFrame, terminals: DataFrame) -> DataFrame:
    """Aggregate transactions into daily counts and sums, with one row per card and batch."""
    counts = {
        "transactions": F.count("*"),
        "rejects": count_if("is_rejected"),
        "by_night": count_if("at_night"),
        "amounts": F.count("amt"),
    }
    with_card = transactions.filter(col("card_num").isNotNull())
    # Derive the flags first, so any shuffle in the city lookup moves two booleans instead of the timestamp and result.
    with_flags = with_card.withColumns(
        {"is_rejected": rejected(), "at_night": _is_night()}
    )
    per_city = (
        with_city(with_flags, terminals, "left")
        .groupBy("card_num", "batch_date", "terminal_city")
        .agg(
            *(count.alias(name) for name, count in counts.items()),
            deterministic_sum(_log_amount()).alias("log_amounts"),
        )
        .withColumn("has_city", col("terminal_city").isNotNull())
    )
    first_visits = with_card.groupBy("card_num", "terminal").agg(
        F.min("batch_date").alias("batch_date")
    )
    # Pre-aggregating by day and city limits skew from busy cards. Downstream per-card windows reuse this shuffle.
    return (
        union_by_name(
            [
                per_city,
                count_by(first_visits, ["card_num", "batch_date"], "new_terminals"),
            ]
        )
        .repartition("card_num")
        .groupBy("card_num", "batch_date")
        .agg(
            *(F.sum(name).alias(name) for name in counts),
            coalesce(deterministic_sum(col("log_amounts")), lit(0.0)).alias(
                "log_amounts"
            ),
            coalesce(F.sum("new_terminals"), lit(0)).alias("new_terminals"),
            greatest(count_if("has_city") - 1, lit(0)).alias("further_cities"),
        )
    )


def _build_daily_history_features(daily_stats: DataFrame) -> DataFrame:
    """Compare each day with the card's earlier days. With no history, assume one day with a single transaction."""
    history = (
        Window.partitionBy("card_num")
        .orderBy("batch_date")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    past_sums = {
        name: F.sum(name).over(history)
        for name in ("transactions", "further_cities", "amounts", "log_amounts")
    }
    past_days = F.count("*").over(history)
    avg_transactions = (coalesce(past_sums["transactions"], lit(0)) + 1) / (
        past_days + 1
    )
    avg_extra_cities = coalesce(past_sums["further_cities"], lit(0)) / (past_days + 1)
    return daily_stats.select(
        "card_num",
        "batch_date",
        log(col("transactions") / avg_transactions).alias("log_day_over_usual"),
        (col("rejects") / col("transactions")).alias("day_reject_share"),
        (col("new_terminals") / col("transactions")).alias("day_new_terminal_share"),
        (log1p("further_cities") - log1p(avg_extra_cities)).alias(
            "log_cities_over_usual"
        ),
        log(avg_transactions).alias("log_usual_day"),
        (past_days > 0).alias("has_history"),
        try_divide(past_sums["log_amounts"], past_sums["amounts"]).alias(
            "usual_log_amount"
        ),
    )


def _filter_to_target_days(daily_features: DataFrame, targets: DataFrame) -> DataFrame:
    """Keep only the card-days that appear in ``targets``.

    ``daily_features`` is already partitioned by card, so joining on ``card_num`` alone avoids reshuffling it.
    """
    days = targets.groupBy("card_num").agg(collect_set("batch_date").alias("_wanted"))
    return (
        daily_features.join(days, "card_num")
        .filter(array_contains("_wanted", col("batch_date")))
        .drop("_wanted")
    )


def filter_reviewed(transactions: DataFrame, verdicts: DataFrame) -> DataFrame:
    """Return the transactions that have a verdict. Only this small subset can become labelled examples."""
    return bloom_semi_join(transactions, verdicts, "trans_id")


def build_transaction_features(inputs: RuleInputs, targets: DataFrame) -> DataFrame:
    """Return ``ROW_ID``, ``trans_id`` and ``FEATURE_COLUMNS`` (as non-null doubles) for each row of ``targets``.

    Rule flags and card histories are computed over all transactions in ``inputs``, not just ``targets``.
    """
    targets = materialize(targets.drop("terminal"), "wanted")
    daily_features = _filter_to_target_days(
        _build_daily_history_features(card_days(inputs.transactions, inputs.terminals)),
        targets,
    )
    row_features = {
        "log_amount": coalesce(_log_amount(), "usual_log_amount"),
        "log_amount_over_usual": _log_amount() - col("usual_log_amount"),
        "is_credit": col("oper_type").isin(*CREDIT_OPER_TYPES),
        "is_rejected": rejected(),
        "at_night": _is_night(),
    }
    numeric_features = (
        coalesce(col(name).cast("double"), lit(0.0)).alias(name)
        for name in FEATURE_COLUMNS
    )
    with_rule_flags = targets.join(flagged_transactions(inputs), list(ROW_ID), "left")
    enriched = skew_safe_join(
        with_rule_flags, daily_features, ["card_num", "batch_date"], "left"
    )
    return enriched.withColumns(row_features).select(
        *ROW_ID, "trans_id", *numeric_features
    )


def _build_labelled_examples(features: DataFrame, verdicts: DataFrame) -> DataFrame:
    """Join features to labels and deduplicate by ``trans_id``, keeping the most recently delivered row."""
    return (
        skew_safe_join(features, get_latest_labels(verdicts), ["trans_id"])
        .groupBy("trans_id", "is_fraud")
        .agg(F.max(struct(*ROW_ID, *FEATURE_COLUMNS)).alias("latest"))
        .select("trans_id", "is_fraud", "latest.*")
    )


def get_training_examples(
    features: DataFrame, verdicts: DataFrame, cutoff: date
) -> DataFrame:
    """Return examples from batches before ``cutoff``, labelled only with verdicts decided before it."""
    return _build_labelled_examples(
        features.filter(col("batch_date") < cutoff),
        verdicts.filter(to_date("decided_at") < cutoff),
    )


def get_holdout_examples(
    features: DataFrame, verdicts: DataFrame, cutoff: date
) -> DataFrame:
    """Return examples from batches on or after ``cutoff``, labelled using all verdicts."""
    return _build_labelled_examples(
        features.filter(col("batch_date") >= cutoff), verdicts
    )

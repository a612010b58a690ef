"""Unsupervised anomaly detection on daily card activity.

A card's baseline consists of its daily rates and typical amount, shrunk towards a global prior when
it has little history. A day's anomaly score measures how improbable its excess over the baseline is.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expm1,
    greatest,
    lit,
    log,
    log1p,
    try_divide,
    when,
)

from tillwatch.learning.fitting import deterministic_sum
from tillwatch.runtime import materialize
from tillwatch.sources.tables import SnapshotTable

DAILY_COUNT_COLUMNS = (
    "transactions",
    "rejects",
    "by_night",
    "new_terminals",
    "further_cities",
)

# Weight of the global prior, as a number of pseudo-observations (days or amounts) per card.
PRIOR_WEIGHT = 5

# Lower bounds that keep scores finite when all amounts are equal or an event has never occurred.
MIN_VARIANCE = 0.01
MIN_RATE = 1e-6


def fit_card_baselines(baseline_table: SnapshotTable, daily_stats: DataFrame) -> None:
    """Fit and store each card's baseline. The global prior weights all cards equally, regardless of volume."""
    mean_log_amount = try_divide("log_amounts", "amounts")
    card_totals = materialize(
        daily_stats.groupBy("card_num").agg(
            count("*").alias("days"),
            *(F.sum(name).alias(name) for name in (*DAILY_COUNT_COLUMNS, "amounts")),
            deterministic_sum(col("log_amounts")).alias("log_amounts"),
            deterministic_sum(col("log_amounts") * mean_log_amount).alias("squares"),
        ),
        "card-totals",
    )

    # Estimate the variance of a single log amount from the card's daily means, weighted by their counts.
    variance = try_divide(
        col("squares") - col("log_amounts") * mean_log_amount, col("days") - 1
    )
    card_stats = {name: log1p(col(name) / col("days")) for name in DAILY_COUNT_COLUMNS}
    card_stats |= {"level": mean_log_amount, "variance": variance}
    means = [
        try_divide(deterministic_sum(stat), count(stat)).alias(name)
        for name, stat in card_stats.items()
    ]
    priors = card_totals.agg(*means).fillna(0.0).first()

    def smoothed_mean(sum_col: str, count_col: str, prior: Column) -> Column:
        return (col(sum_col) + PRIOR_WEIGHT * prior) / (col(count_col) + PRIOR_WEIGHT)

    baseline_table.replace(
        card_totals.select(
            "card_num",
            *(
                smoothed_mean(name, "days", expm1(lit(priors[name]))).alias(
                    f"usual_{name}"
                )
                for name in DAILY_COUNT_COLUMNS
            ),
            smoothed_mean("log_amounts", "amounts", lit(priors.level)).alias(
                "usual_log_amount"
            ),
            lit(max(priors.variance, MIN_VARIANCE)).alias("log_amount_variance"),
        )
    )


def _count_anomaly_score(name: str) -> Column:
    """Return the Poisson log-likelihood ratio of a count above its baseline rate, otherwise 0."""
    actual = col(name)
    expected = greatest(f"usual_{name}", lit(MIN_RATE))
    return when(
        actual > expected, actual * log(actual / expected) - (actual - expected)
    ).otherwise(0.0)


def _amount_anomaly_score() -> Column:
    """Return the Gaussian log-likelihood ratio of a mean log amount above its baseline, otherwise 0."""
    excess = try_divide("log_amounts", "amounts") - col("usual_log_amount")
    return when(
        excess > 0, col("amounts") * excess**2 / (2 * col("log_amount_variance"))
    ).otherwise(0.0)


def score_days(baselines: DataFrame, daily_stats: DataFrame) -> DataFrame:
    """Compute the daily ``anomaly`` score for cards with a baseline. The score is 0 if no metric exceeds it."""
    total_score = sum(
        map(_count_anomaly_score, DAILY_COUNT_COLUMNS), _amount_anomaly_score()
    )
    anomaly = greatest(total_score, lit(0.0)).alias("anomaly")
    return daily_stats.join(baselines, "card_num").select(
        "card_num", "batch_date", "transactions", anomaly
    )

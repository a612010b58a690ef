"""End-to-end training and scoring jobs over a folder of staged tables."""

from __future__ import annotations

import logging
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tillwatch.learning import anomalies, scoring, segments
from tillwatch.learning.candidate_rules import discover_rules
from tillwatch.learning.features import (
    card_days,
    get_holdout_examples,
    get_training_examples,
    filter_reviewed,
    build_transaction_features,
)
from tillwatch.learning.fitting import compute_roc_auc
from tillwatch.operators.joins import skew_safe_join
from tillwatch.rules.holders import staged_inputs
from tillwatch.rules.tuning import get_latest_labels
from tillwatch.runtime import materialize, new_work_folder
from tillwatch.sources.staged import StagedTables
from tillwatch.sources.tables import SnapshotTable

log = logging.getLogger(__name__)

# Default train/holdout split date: the first day excluded from training.
DEFAULT_CUTOFF = date(2023, 12, 24)


def learned_fraud_score(
    spark: SparkSession, folder: str, cutoff: date = DEFAULT_CUTOFF
) -> DataFrame:
    """Train on data available before ``cutoff`` and score every transaction from that date onwards.

    The model is stored alongside its ROC AUC, measured against the holdout verdicts.
    """
    work_dir = new_work_folder(spark, "fraud-score")
    verdicts = StagedTables(spark, folder).verdicts
    inputs = staged_inputs(spark, folder)
    is_holdout = col("batch_date") >= cutoff
    targets = inputs.transactions.filter(is_holdout).unionByName(
        filter_reviewed(inputs.transactions.filter(~is_holdout), verdicts)
    )
    features = materialize(build_transaction_features(inputs, targets), "features")
    model_table = SnapshotTable(spark, f"{work_dir}/model")
    scoring.train_scorer(model_table, get_training_examples(features, verdicts, cutoff))

    scores = scoring.score_transactions(model_table, features.filter(is_holdout))
    labelled_scores = skew_safe_join(scores, get_latest_labels(verdicts), ["trans_id"])
    metrics = SnapshotTable(spark, f"{work_dir}/quality").replace(
        compute_roc_auc(labelled_scores)
    )
    log.info(
        "Scores from %s on, against the verdicts: %s", cutoff, metrics.first().asDict()
    )
    return scores


def learned_card_day_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    """Fit and store per-card baselines, then compute an anomaly score for each card and day."""
    staged = StagedTables(spark, folder)
    daily_stats = materialize(
        card_days(staged.transactions, staged.terminals), "card-days"
    )
    baseline_table = SnapshotTable(spark, new_work_folder(spark, "card-habits"))
    anomalies.fit_card_baselines(baseline_table, daily_stats)
    return anomalies.score_days(baseline_table.read(), daily_stats)


def learned_card_segments(spark: SparkSession, folder: str) -> DataFrame:
    """Fit and store four behavioural segments, then assign each card to one."""
    inputs = staged_inputs(spark, folder)
    card_features = materialize(
        segments.card_traits(inputs.transactions, inputs.holders), "card-traits"
    )
    model_table = SnapshotTable(spark, new_work_folder(spark, "card-segments"))
    segments.fit_segments(model_table, card_features)
    return segments.assign_segments(model_table, card_features)


def learned_rule_discovery(
    spark: SparkSession, folder: str, cutoff: date = DEFAULT_CUTOFF
) -> DataFrame:
    """Discover rules for fraud that the report misses, training before ``cutoff`` and evaluating on the rest."""
    inputs = staged_inputs(spark, folder)
    verdicts = StagedTables(spark, folder).verdicts
    features = materialize(
        build_transaction_features(
            inputs, filter_reviewed(inputs.transactions, verdicts)
        ),
        "features",
    )
    return discover_rules(
        get_training_examples(features, verdicts, cutoff),
        get_holdout_examples(features, verdicts, cutoff),
    )

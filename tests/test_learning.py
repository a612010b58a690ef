"""Tests that the models are accurate on held-out labels, deterministic and free of temporal leakage."""

from __future__ import annotations

from datetime import date, datetime

import numpy as np
import pandas as pd
import pytest

from tests.helpers import (
    TABLE_SCHEMAS,
    assert_matches_sql,
    make_df,
    read_table,
    collect_tuples,
    run_sql,
    write_tables,
)
from tillwatch.learning import queries
from tillwatch.learning.candidate_rules import discover_rules
from tillwatch.learning.features import FEATURE_COLUMNS
from tillwatch.learning.fitting import compute_roc_auc
from tillwatch.learning.segments import SEGMENT_FEATURES
from tillwatch.rules.sql import HITS_CTES, HOLDERS_CTES, LABELS_CTES
from tillwatch.schemas import DOUBLE, VERDICTS, schema_of

EDGE_CASE_CUTOFF = date(2023, 3, 15)


def area_under_roc(pairs):
    labels, scores = map(np.array, zip(*pairs))
    num_fraud = labels.sum()
    return (
        pd.Series(scores).rank()[labels].sum() - num_fraud * (num_fraud + 1) / 2
    ) / (num_fraud * (len(labels) - num_fraud))


def test_roc_auc_counts_ties_as_half(spark):
    pairs = [(True, 0.9), (True, 0.5), (False, 0.5), (False, 0.1), (False, 0.95)]
    schema = schema_of(is_fraud=VERDICTS["is_fraud"].dataType, score=DOUBLE)
    scored_df = make_df(
        spark, [dict(zip(schema.names, pair)) for pair in pairs], schema
    )
    assert collect_tuples(compute_roc_auc(scored_df)) == [
        (2, 3, pytest.approx(area_under_roc(pairs)))
    ]


def test_fraud_scores_meet_auc_threshold_on_holdout(spark, sample_folder):
    labels = dict(run_sql(sample_folder, f"WITH {LABELS_CTES} FROM verdict_labels")[1])
    holdout_sql = f"SELECT batch_date, row_no FROM card_transactions WHERE batch_date >= '{queries.DEFAULT_CUTOFF}'"
    scores = queries.learned_fraud_score(spark, sample_folder).collect()

    assert sorted(row[:2] for row in scores) == sorted(
        run_sql(sample_folder, holdout_sql)[1]
    )
    assert all(0 <= row.score <= 1 for row in scores)
    assert (
        area_under_roc(
            (labels[row.trans_id], row.score)
            for row in scores
            if row.trans_id in labels
        )
        > 0.8
    )


def test_scores_are_independent_of_future_data_and_row_order(
    spark, awkward_folder, tmp_path
):
    tables_at_cutoff = {
        name: [
            row
            for row in reversed(read_table(awkward_folder, name))
            if row.get("batch_date", date.min) <= EDGE_CASE_CUTOFF
            and (row.get("decided_at") or datetime.min).date() < EDGE_CASE_CUTOFF
        ]
        for name in TABLE_SCHEMAS
    }
    cutoff_scores = collect_tuples(
        queries.learned_fraud_score(
            spark, write_tables(tmp_path, **tables_at_cutoff), EDGE_CASE_CUTOFF
        )
    )
    full_scores = collect_tuples(
        queries.learned_fraud_score(spark, awkward_folder, EDGE_CASE_CUTOFF)
    )
    assert len({row[-1] for row in cutoff_scores}) > 1
    assert sorted(cutoff_scores) == sorted(
        row for row in full_scores if row[0] == EDGE_CASE_CUTOFF
    )


def test_scores_are_constant_without_training_labels(spark, awkward_folder):
    scores_df = queries.learned_fraud_score(spark, awkward_folder, date(2023, 3, 10))
    assert collect_tuples(scores_df.select("score").distinct()) == [(0.5,)]


def test_anomaly_scores_rank_fraudulent_card_days_higher(spark, sample_folder):
    _, labeled_days = run_sql(
        sample_folder,
        """SELECT card_num, batch_date, bool_or(is_fraud)
           FROM card_transactions JOIN fraud_verdicts USING (trans_id)
           WHERE is_fraud IS NOT NULL AND card_num IS NOT NULL GROUP BY ALL""",
    )
    anomaly_scores = {
        row[:2]: row.anomaly
        for row in queries.learned_card_day_anomalies(spark, sample_folder).collect()
    }
    assert (
        area_under_roc(
            (is_fraud, anomaly_scores[card, day])
            for card, day, is_fraud in labeled_days
        )
        > 0.75
    )


def test_every_card_day_has_finite_anomaly_score(spark, awkward_folder):
    scored_df = queries.learned_card_day_anomalies(spark, awkward_folder)
    card_days_sql = "SELECT card_num, batch_date, count(*) AS transactions FROM card_transactions WHERE card_num NOTNULL"
    assert_matches_sql(
        scored_df.drop("anomaly"), awkward_folder, f"{card_days_sql} GROUP BY ALL"
    )
    assert all(0 <= row.anomaly < float("inf") for row in scored_df.collect())


def best_kmeans_inertia(points, num_restarts=30):
    """Return the lowest inertia (sum of squared distances) over randomly initialized k-means runs."""
    rng, inertias = np.random.default_rng(0), []
    for _ in range(num_restarts):
        centroids = rng.choice(points, 4, replace=False)
        for _ in range(30):
            assignments = (
                ((points[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1)
            )
            centroids = np.array(
                [points[assignments == k].mean(axis=0) for k in np.unique(assignments)]
            )
        inertias.append(
            ((points[:, None] - centroids) ** 2).sum(axis=2).min(axis=1).sum()
        )
    return min(inertias)


def test_segments_have_low_inertia_and_are_deterministic(spark, sample_folder):
    segments_df = queries.learned_card_segments(spark, sample_folder)
    features_sql = f"""
        WITH {HOLDERS_CTES}
        SELECT card_num, ln(1 + count(*)) AS activity, coalesce(ln(1 + avg(abs(amt))), 0) AS amount_level,
               count(*) FILTER (oper_result = 'REJECT') / count(*) AS reject_share,
               count(DISTINCT terminal) / count(*) AS terminal_spread
        FROM card_transactions SEMI JOIN holders USING (card_num) GROUP BY card_num"""
    assert_matches_sql(segments_df.drop("segment"), sample_folder, features_sql)

    cards_pdf = segments_df.toArrow().to_pandas()
    points = cards_pdf[list(SEGMENT_FEATURES)].to_numpy()
    points = (points - points.mean(axis=0)) / points.std(axis=0)
    centroids = np.array(
        [points[cards_pdf.segment == k].mean(axis=0) for k in range(4)]
    )
    assert (
        ((points[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1)
        == cards_pdf.segment
    ).mean() >= 0.97
    assert (
        (points - centroids[cards_pdf.segment]) ** 2
    ).sum() <= 1.1 * best_kmeans_inertia(points)
    assert sorted(
        collect_tuples(queries.learned_card_segments(spark, sample_folder))
    ) == sorted(collect_tuples(segments_df))


def test_models_handle_single_card_with_null_amount_and_timestamp(spark, tmp_path):
    folder = write_tables(
        tmp_path,
        bank_clients=[{"client_id": "1"}],
        bank_accounts=[{"account_num": "1", "client": "1"}],
        bank_cards=[{"card_num": "C", "account_num": "1"}],
        card_transactions=[
            {"card_num": "C", "batch_date": date(2024, 1, 1), "row_no": 1}
        ],
    )
    assert [
        row.segment for row in queries.learned_card_segments(spark, folder).collect()
    ] == [0]
    assert queries.learned_card_day_anomalies(
        spark, folder
    ).first().anomaly == pytest.approx(0, abs=1e-9)
    assert queries.learned_rule_discovery(spark, folder).isEmpty()


def test_discovers_injected_rules_in_unflagged_examples(spark):
    def make_examples(count, is_fraud, **features):
        return [
            dict.fromkeys(FEATURE_COLUMNS, 0.0) | features | {"is_fraud": is_fraud}
        ] * count

    rows = [
        *make_examples(40, True, at_night=1.0, is_rejected=1.0),
        *make_examples(2, False, at_night=1.0, is_rejected=1.0),
        *make_examples(20, True, log_cities_over_usual=1.0),
        *make_examples(60, False, at_night=1.0),
        *make_examples(60, False, is_rejected=1.0),
        *make_examples(20, True),
        *make_examples(500, True, log_amount=9.0, city_hop=1.0),
    ]
    schema = schema_of(
        **dict.fromkeys(FEATURE_COLUMNS, DOUBLE), is_fraud=VERDICTS["is_fraud"].dataType
    )
    rules_df = discover_rules(
        make_df(spark, rows, schema), make_df(spark, rows[:41], schema)
    )
    assert collect_tuples(rules_df) == [
        (1, "made at night and rejected", 42, 40, 40 / 42, 0.5, 41, 40, 40 / 41, 1.0),
        (2, "more cities that day than usual", 20, 20, 1.0, 0.25, 0, 0, None, 0.0),
    ]


def test_discovered_rules_generalize_to_holdout_batches(spark, sample_folder):
    rules = queries.learned_rule_discovery(spark, sample_folder).collect()
    fraud_rate_sql = (
        f"WITH {HITS_CTES}, {LABELS_CTES} SELECT avg(is_fraud::INT) FROM verdict_labels"
    )
    ((base_rate,),) = run_sql(
        sample_folder, f"{fraud_rate_sql} ANTI JOIN hits USING (trans_id)"
    )[1]

    assert [rule.rule_no for rule in rules] == list(range(1, len(rules) + 1))
    assert (
        sum(rule.held_out_fraud for rule in rules)
        / sum(rule.held_out_cases for rule in rules)
        > 2.5 * base_rate
    )
    assert 0.3 < sum(rule.held_out_recall for rule in rules) <= 1

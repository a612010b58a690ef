"""Logistic regression fraud scoring, trained on investigators' verdicts.

The model is stored as a table of weights, so analysts can inspect it and scoring is a single column
expression that does not depend on MLlib.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if, exp, lit

from tillwatch.learning.features import FEATURE_COLUMNS
from tillwatch.learning.fitting import training_set
from tillwatch.operators.frames import create_small_df
from tillwatch.runtime import materialize
from tillwatch.schemas import DOUBLE, ROW_ID, TEXT, schema_of
from tillwatch.sources.tables import SnapshotTable

WEIGHTS_SCHEMA = schema_of(feature=TEXT, weight=DOUBLE)
INTERCEPT = "intercept"


def train_scorer(
    model_table: SnapshotTable, examples: DataFrame, reg_param: float = 0.01
) -> None:
    """Fit and store the weights. If either class is missing, every transaction will score 0.5."""
    examples = materialize(examples, "examples")
    row_count, fraud_count = examples.agg(count("*"), count_if("is_fraud")).first()
    weights = {INTERCEPT: 0.0}
    if 0 < fraud_count < row_count:
        label = col("is_fraud").cast("double").alias("label")
        with training_set(
            examples, row_count, "trans_id", list(map(col, FEATURE_COLUMNS)), label
        ) as vectors:
            model = LogisticRegression(regParam=reg_param, maxIter=50, tol=1e-4).fit(
                vectors
            )
        weights = {
            INTERCEPT: model.intercept,
            **dict(zip(FEATURE_COLUMNS, model.coefficients)),
        }
    rows = [(feature, round(float(weight), 6)) for feature, weight in weights.items()]
    model_table.replace(
        create_small_df(model_table.spark, rows, WEIGHTS_SCHEMA).coalesce(1)
    )


def score_transactions(model_table: SnapshotTable, features: DataFrame) -> DataFrame:
    """Predict each transaction's probability of a fraud verdict using the stored weights."""
    weights = dict(model_table.read().collect())
    intercept = lit(weights.pop(INTERCEPT))
    log_odds = sum(
        (col(feature) * weight for feature, weight in sorted(weights.items())),
        intercept,
    )
    return features.select(
        *ROW_ID, "trans_id", (1 / (1 + exp(-log_odds))).alias("score")
    )

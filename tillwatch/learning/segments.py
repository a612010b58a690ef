"""Behavioural segmentation of cards using k-means over four standardised features."""

from __future__ import annotations

from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    lit,
    log1p,
    stddev_pop,
    try_divide,
)
from pyspark.sql.types import ArrayType

from tillwatch.functions.measures import rejected
from tillwatch.learning.fitting import training_set
from tillwatch.operators.frames import create_small_df
from tillwatch.runtime import run_in_parallel
from tillwatch.schemas import DOUBLE, TEXT, schema_of
from tillwatch.sources.tables import SnapshotTable

SEGMENT_FEATURES = ("activity", "amount_level", "reject_share", "terminal_spread")

# One row per feature: its scaling parameters and the standardised coordinate of each centroid.
SEGMENT_MODEL_SCHEMA = schema_of(
    trait=TEXT, mean=DOUBLE, scale=DOUBLE, centres=ArrayType(DOUBLE)
)


def card_traits(transactions: DataFrame, holders: DataFrame) -> DataFrame:
    """Compute ``SEGMENT_FEATURES`` for every card in ``holders`` that has transactions."""
    row_count = count("*")
    mean_amount = try_divide(F.sum(F.abs("amt")).cast(DOUBLE), count("amt"))
    card_features = transactions.groupBy("card_num").agg(
        log1p(row_count).alias("activity"),
        coalesce(log1p(mean_amount), lit(0.0)).alias("amount_level"),
        (count_if(rejected()) / row_count).alias("reject_share"),
        (count_distinct("terminal") / row_count).alias("terminal_spread"),
    )
    return card_features.join(holders.select("card_num").distinct(), "card_num")


def _standardise(feature: str, mean: float, scale: float) -> Column:
    return (col(feature) - mean) * scale


def fit_segments(
    model_table: SnapshotTable,
    cards: DataFrame,
    num_segments: int = 4,
    restarts: int = 5,
) -> None:
    """Fit k-means with several seeds and store the best model, since one run can converge to a poor local optimum."""
    stat_exprs = [
        F.round(agg_fn(feature), 8)
        for feature in SEGMENT_FEATURES
        for agg_fn in (avg, stddev_pop)
    ]
    row_count, *stats = cards.agg(count("*"), *stat_exprs).first()
    scaling = [
        (feature, mean or 0.0, 1 / stddev if stddev else 0.0)
        for feature, mean, stddev in zip(SEGMENT_FEATURES, stats[0::2], stats[1::2])
    ]

    centroids = [[0.0] * len(SEGMENT_FEATURES)]
    if row_count:
        with training_set(
            cards, row_count, "card_num", [_standardise(*row) for row in scaling]
        ) as vectors:
            estimators = [
                KMeans(k=num_segments, seed=seed, maxIter=50, tol=0.02, solver="row")
                for seed in range(restarts)
            ]
            models = run_in_parallel(
                model_table.spark,
                *(partial(estimator.fit, vectors) for estimator in estimators),
            )
        best_model = min(
            models, key=lambda model: round(model.summary.trainingCost / row_count, 6)
        )
        centroids = sorted(
            centroid.round(6).tolist() for centroid in best_model.clusterCenters()
        )
    rows = [
        (*row, list(coordinates)) for row, coordinates in zip(scaling, zip(*centroids))
    ]
    model_table.replace(
        create_small_df(model_table.spark, rows, SEGMENT_MODEL_SCHEMA).coalesce(1)
    )


def assign_segments(model_table: SnapshotTable, cards: DataFrame) -> DataFrame:
    """Add a ``segment`` column with the index of the nearest stored centroid."""
    squared_diffs = [
        [
            (_standardise(row.trait, row.mean, row.scale) - coordinate) ** 2
            for coordinate in row.centres
        ]
        for row in sorted(model_table.read().collect())
    ]
    distances = array(*(sum(terms, lit(0.0)) for terms in zip(*squared_diffs)))
    return cards.withColumn(
        "segment", (array_position(distances, array_min(distances)) - 1).cast("int")
    )

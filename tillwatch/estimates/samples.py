"""Deterministic stratified sampling of rule hits for manual review."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, least, lit, row_number, xxhash64

from tillwatch.operators.joins import count_by
from tillwatch.runtime import materialize

STRATUM_COLUMNS = ["batch_date", "event_type"]


def sample_hits(hits: DataFrame, per_stratum: int = 20, seed: int = 0) -> DataFrame:
    """Sample transactions per batch and rule, weighted by stratum size over sample size.

    Taking the IDs with the smallest hashes makes the sample uniform and independent of row order.
    Each task shuffles only its local top-k, so a large stratum is never sorted in a single partition.
    """
    hit_ids = materialize(
        hits.select(*STRATUM_COLUMNS, "trans_id").dropna().distinct(), "hit-ids"
    )
    hash_window = Window.partitionBy(*STRATUM_COLUMNS).orderBy(
        xxhash64(lit(seed), *STRATUM_COLUMNS, "trans_id"), "trans_id"
    )
    size = col("stratum_size")
    return (
        hit_ids.withColumn("ticket", row_number().over(hash_window))
        .filter(col("ticket") <= per_stratum)
        .join(count_by(hit_ids, STRATUM_COLUMNS, "stratum_size"), STRATUM_COLUMNS)
        .select(
            *STRATUM_COLUMNS,
            "trans_id",
            size,
            (size / least(size, lit(per_stratum))).alias("weight"),
        )
    )

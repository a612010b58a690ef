"""Tests that AQE or salting spreads a skewed join key across tasks without dropping or duplicating rows."""

from __future__ import annotations

from unittest.mock import Mock

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lit, spark_partition_id, when

from tests.helpers import assert_same_rows, collect_tuples, session_settings
from tillwatch.operators.joins import count_by, skew_safe_join, aqe_handles_skew

NUM_ROWS = 30_000
SHUFFLE_JOIN_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "32",
}


def make_skewed_facts(spark):
    """Build a fact table where about a third of the keys are 0, a sixth are null and the rest are unique."""
    uniform_hash = F.abs(F.hash("id")) / 2**31
    key = when(uniform_hash < 1 / 3, 0).when(uniform_hash > 1 / 2, col("id"))
    return spark.range(0, NUM_ROWS, numPartitions=8).withColumn("key", key)


@pytest.mark.parametrize("partitions", ["32", "2500"])
def test_aqe_splits_hot_key_with_aggregated_lookup(spark, capsys, partitions):
    low_threshold_conf = {
        "spark.sql.shuffle.partitions": partitions,
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "4k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4k",
    }
    facts_df = make_skewed_facts(spark).fillna(-1)
    with session_settings(spark, SHUFFLE_JOIN_CONF | low_threshold_conf):
        joined_df = skew_safe_join(
            facts_df, count_by(facts_df, ["key"], "rows"), ["key"]
        )
        assert joined_df.toArrow().num_rows == NUM_ROWS
        joined_df.explain()
    assert "skew=true" in capsys.readouterr().out


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_hot_keys_are_salted_when_aqe_is_disabled(spark, tiny_slices, how):
    facts_df = make_skewed_facts(spark)
    lookup_df = (
        spark.range(-1, NUM_ROWS // 2)
        .select(greatest("id", lit(0)).cast("int"), "id")
        .toDF("key", "n")
    )
    with session_settings(
        spark, SHUFFLE_JOIN_CONF | {"spark.sql.adaptive.enabled": "false"}
    ):
        joined_df = skew_safe_join(facts_df, lookup_df, ["key"], how)
        facts_per_task = (
            joined_df.select(spark_partition_id().alias("task"), "id")
            .distinct()
            .groupBy("task")
            .count()
        )
        assert facts_per_task.agg(F.max("count")).first()[0] < NUM_ROWS / 15
        assert_same_rows(
            collect_tuples(joined_df),
            collect_tuples(facts_df.join(lookup_df, "key", how)),
        )


@pytest.mark.parametrize(
    ("partitions", "factor", "expected"),
    [("2000", "-1", True), ("2001", "-1", False), ("2001", "2", True)],
)
def test_aqe_misses_skew_above_2000_partitions_by_default(partitions, factor, expected):
    conf = {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.shuffle.partitions": partitions,
        "spark.shuffle.accurateBlockSkewedFactor": factor,
    }
    assert aqe_handles_skew(Mock(conf=conf)) is expected

"""Tests for materializing intermediate results and running actions in parallel."""

from __future__ import annotations

from unittest.mock import Mock

import pytest
from pyspark.sql import functions as F

from tests.helpers import session_settings
from tillwatch.runtime import (
    run_in_parallel,
    materialize_and_measure,
    get_shared_folder,
)


def test_materializes_to_configured_checkpoint_dir(spark, tmp_path):
    allow_core_confs = {"spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false"}
    with session_settings(spark, allow_core_confs), session_settings(
        spark, {"spark.checkpoint.dir": str(tmp_path)}
    ):
        materialized_df, max_id = materialize_and_measure(spark.range(5), F.max("id"))
    assert max_id == 4
    assert all(str(tmp_path) in file for file in materialized_df.inputFiles())


@pytest.mark.parametrize("master", ["yarn", "spark://host:7077", "k8s://https://host"])
def test_cluster_master_requires_checkpoint_dir(master):
    session = Mock()
    session.conf.get.return_value = (
        session.sparkContext.getCheckpointDir.return_value
    ) = None
    session.sparkContext.master = master
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(session)


def test_run_in_parallel_preserves_order_and_propagates_errors(spark):
    assert run_in_parallel(spark, spark.range(3).count, spark.range(2).count) == [3, 2]
    with pytest.raises(ZeroDivisionError):
        run_in_parallel(spark, spark.range(1).count, lambda: 1 / 0)

"""Spark session configuration, shared scratch storage, and materialization and concurrency helpers."""

from __future__ import annotations

import re
import tempfile
import uuid
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from pathlib import Path
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession

from tillwatch.sources.files import Folder, ManagedFolder

# Settings that can be changed on a running session.
SQL_SETTINGS = {
    # Split skewed join partitions at lower thresholds, even if that adds a shuffle downstream.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64m",
    # Prefer a shuffled hash join to a sort-merge join when all partitions of one side are within this size.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # A window buffer above this threshold competes with the upstream sort for memory and spills many tiny files.
    "spark.sql.windowExec.buffer.in.memory.threshold": "1000000",
    # By default, file listing launches one task per directory, up to 10,000 tasks.
    "spark.sql.sources.parallelPartitionDiscovery.parallelism": "100",
}

# Settings that must be set at session startup.
STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Without this, AQE cannot detect skew in a shuffle with more than 2,000 partitions.
    "spark.shuffle.accurateBlockSkewedFactor": "2",
    # Each lag() reopens every spill file, and the read-ahead buffers stay on the heap until the task ends.
    "spark.unsafe.sorter.spill.read.ahead.enabled": "false",
    # Capturing the Python call site of every column makes plans several times slower to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Local property holding the scratch folder of a run that cleans up after itself. Child threads inherit it.
SCRATCH_PROPERTY = "spark.tillwatch.scratch"
WORK_FOLDER_PATTERN = re.compile(r"[\w-]+-[0-9a-f]{32}")


def configure(spark: SparkSession) -> SparkSession:
    """Apply SQL_SETTINGS to a running session without overriding values that are already set."""
    for key, value in SQL_SETTINGS.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


def build_session(
    master: str | None = None, settings: dict[str, str] | None = None
) -> SparkSession:
    """Start a session with the web UI disabled. Master and resources default to the spark-submit values."""
    builder = SparkSession.builder.appName("tillwatch").config(
        map=STARTUP_SETTINGS | (settings or {})
    )
    if master:
        builder = builder.master(master)
    return configure(builder.getOrCreate())


def get_shared_folder(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by ``spark.checkpoint.dir``.

    Only a single-machine session may leave the setting out; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    if folder := spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir():
        return folder.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors share."
        )
    sc.setCheckpointDir(Path(tempfile.mkdtemp(prefix="tillwatch-")).as_uri())
    return sc.getCheckpointDir()


def new_work_folder(spark: SparkSession, purpose: str) -> str:
    """Return a new unique path under the shared folder."""
    parent = spark.sparkContext.getLocalProperty(SCRATCH_PROPERTY) or get_shared_folder(
        spark
    )
    return f"{parent}/{purpose}-{uuid.uuid4().hex}"


@contextmanager
def own_scratch(spark: SparkSession) -> Iterator[None]:
    """Place work folders created inside the block under a new scratch folder, and delete it on exit."""
    sc = spark.sparkContext
    scratch = ManagedFolder(Folder(spark, get_shared_folder(spark)), "run-")
    previous_path = sc.getLocalProperty(SCRATCH_PROPERTY)
    sc.setLocalProperty(SCRATCH_PROPERTY, scratch.path)
    try:
        yield
    finally:
        sc.setLocalProperty(SCRATCH_PROPERTY, previous_path)
        scratch.remove()


def materialize(rows: DataFrame, purpose: str = "step") -> DataFrame:
    """Write ``rows`` to Parquet in the shared folder and read it back, truncating the lineage.

    The copy survives executor loss and, unlike a checkpoint, gives downstream joins accurate size
    statistics and supports column pruning.
    """
    spark = rows.sparkSession
    path = new_work_folder(spark, purpose)
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def get_broadcast_threshold(spark: SparkSession) -> int:
    """Return the auto-broadcast join threshold in bytes, or a negative value if it is disabled."""
    setting = spark.conf.get("spark.sql.autoBroadcastJoinThreshold").strip().lower()
    number, unit = re.match(r"(-?\d+)([kmgtp]?)", setting).groups()
    return int(number) * 1024 ** ("", "k", "m", "g", "t", "p").index(unit)


def materialize_for_broadcast(lookup_df: DataFrame, purpose: str) -> DataFrame:
    """Materialize a lookup table so Spark can choose a broadcast join before shuffling the other side.

    The write is skipped when auto-broadcast is disabled, since it would have no benefit.
    """
    return (
        lookup_df
        if get_broadcast_threshold(lookup_df.sparkSession) < 0
        else materialize(lookup_df, purpose)
    )


def materialize_and_measure(
    rows: DataFrame, measure: Column, purpose: str = "step"
) -> tuple[DataFrame, Any]:
    """Like :func:`materialize`, but also return the ``measure`` aggregate observed during the write."""
    observation = Observation()
    materialized_df = materialize(
        rows.observe(observation, measure.alias("value")), purpose
    )
    return materialized_df, observation.get["value"]


def run_in_parallel(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently so that small jobs don't leave the cluster idle."""
    with ThreadPoolExecutor(max(len(actions), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]

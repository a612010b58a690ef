"""List a directory tree as a DataFrame, including the hidden and empty files that Spark's readers skip."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import islice

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_if
from pyspark.sql.pandas.types import to_arrow_schema

from tillwatch.operators.frames import create_small_df, union_by_name
from tillwatch.runtime import materialize_and_measure
from tillwatch.schemas import LONG, TEXT, schema_of
from tillwatch.sources.files import Folder

ENTRIES_SCHEMA = schema_of(path=TEXT, length=LONG)
ENTRIES_PER_BATCH = 10_000


def list_files(root: Folder) -> DataFrame:
    """Return a snapshot of the relative ``path`` and ``length`` of every file under ``root``.

    If the folder is mounted, executors list it breadth-first; otherwise the driver lists it.
    """
    spark = root.spark
    mounted_folder = root.for_tasks()
    arrow_schema = to_arrow_schema(ENTRIES_SCHEMA)
    if mounted_folder is None:
        return create_small_df(spark, root.walk(), ENTRIES_SCHEMA)

    def list_entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        entries = (
            entry
            for batch in batches
            for path in batch["path"].to_pylist()
            for entry in mounted_folder.entries(path)
        )
        while chunk := list(islice(entries, ENTRIES_PER_BATCH)):
            yield pa.record_batch(list(map(list, zip(*chunk))), schema=arrow_schema)

    is_folder = col("length").isNull()
    folders_df = create_small_df(spark, [("", None)], ENTRIES_SCHEMA)
    pending_count = 1
    file_dfs = []
    while pending_count:
        partitioned_df = folders_df.repartition(
            min(pending_count, spark.sparkContext.defaultParallelism), "path"
        )
        level_df, pending_count = materialize_and_measure(
            partitioned_df.mapInArrow(list_entries, ENTRIES_SCHEMA),
            count_if(is_folder),
            "tree",
        )
        folders_df = level_df.where(is_folder)
        file_dfs.append(level_df.where(~is_folder))
    return union_by_name(file_dfs)

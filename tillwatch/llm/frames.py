"""DataFrame helpers shared by the corpus operators."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator, Sequence
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, spark_partition_id

from tillwatch.llm.arrays import flatten_bytes, iter_row_chunks
from tillwatch.operators.joins import skew_safe_join
from tillwatch.runtime import configure, new_work_folder

# Spark's default limit suits narrow rows. A batch of full documents would exhaust worker memory.
BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 4 << 20

# Vectorized code needs tens of bytes per byte of text, so batches are processed in chunks of this size.
CHUNK_BYTES = 1 << 20

SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def prepare(spark: SparkSession) -> SparkSession:
    """Apply the library's default settings and a small Arrow batch size, without overriding user settings."""
    if spark.conf.get(BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(BATCH_BYTES_SETTING, str(BATCH_BYTES))
    return configure(spark)


def materialize_with_cleanup(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to the shared work directory and read it back, so the result survives executor loss.

    Upstream shuffle files are not needed after the write, so Spark is told to remove them immediately.
    A job then only needs scratch space for its largest step rather than for all steps combined.
    """
    spark = df.sparkSession
    path = new_work_folder(spark, label)
    previous_setting = spark.conf.get(SHUFFLE_CLEANUP_SETTING)
    spark.conf.set(SHUFFLE_CLEANUP_SETTING, "true")
    try:
        df.write.parquet(path, compression="zstd")
    finally:
        spark.conf.set(SHUFFLE_CLEANUP_SETTING, previous_setting)
    return spark.read.schema(df.schema).parquet(path)


def materialize_with_metric(
    df: DataFrame, metric: Column, label: str
) -> tuple[DataFrame, Any]:
    """Like :func:`materialize_with_cleanup`, but also return an aggregate metric observed during the write."""
    observation = Observation()
    materialized_df = materialize_with_cleanup(
        df.observe(observation, metric.alias("value")), label
    )
    return materialized_df, observation.get["value"]


def temp_column_name() -> str:
    """Return a unique temporary column name that will not collide with the caller's columns."""
    return f"_{uuid.uuid4().hex}"


def expand_struct(df: DataFrame, struct: Column) -> DataFrame:
    """Add each struct field as a top-level column, replacing any existing column of the same name."""
    struct_col = temp_column_name()
    df = df.withColumn(struct_col, struct)
    return df.withColumns(
        {name: col(struct_col)[name] for name in df.schema[struct_col].dataType.names}
    ).drop(struct_col)


def left_join_as_struct(
    df: DataFrame, join_keys: dict[str, Column], right_df: DataFrame
) -> tuple[DataFrame, str]:
    """Left-join ``right_df`` as one struct column to avoid name collisions. Return the result and that column's name.

    ``join_keys`` maps each key column of ``right_df`` to an expression over ``df``. ``right_df`` grows with
    the corpus, so a shuffle join is used at every size and a trial run reflects the costs of a full run.
    """
    struct_col = temp_column_name()
    key_aliases = {key: f"{struct_col}_{key}" for key in join_keys}
    packed_df = right_df.select(
        *(col(key).alias(name) for key, name in key_aliases.items()),
        F.struct(*(name for name in right_df.columns if name not in join_keys)).alias(
            struct_col
        ),
    )
    keyed_df = df.withColumns(
        {key_aliases[key]: expr for key, expr in join_keys.items()}
    )
    return (
        skew_safe_join(
            keyed_df, packed_df.hint("shuffle_hash"), list(key_aliases.values()), "left"
        ).drop(*key_aliases.values()),
        struct_col,
    )


def iter_chunks(
    batches: Iterator[pa.RecordBatch], text_col: str = "text"
) -> Iterator[pa.RecordBatch]:
    """Split a task's batches at row boundaries into chunks of about ``CHUNK_BYTES`` of text."""
    for batch in batches:
        for start, stop in iter_row_chunks(
            flatten_bytes(batch[text_col])[1], CHUNK_BYTES
        ):
            yield batch[start:stop]


def chunked_text_udf(
    func: Callable[..., pa.Array], return_type: str
) -> Callable[..., Column]:
    """Create an Arrow UDF that applies ``func`` to a text column and any further columns in chunks of whole rows."""

    def process_batch(*columns: pa.Array) -> pa.Array:
        chunks = iter_row_chunks(flatten_bytes(columns[0])[1], CHUNK_BYTES)
        return pa.concat_arrays(
            [
                func(*(column[start:stop] for column in columns))
                for start, stop in chunks
            ]
        )

    return arrow_udf(process_batch, return_type)


def with_prefix_sum(
    df: DataFrame,
    output_col: str,
    value: Column,
    order_by: Sequence[Column | str],
    partition_by: Sequence[str] = (),
) -> DataFrame:
    """Add the exclusive prefix sum of ``value`` within each group. Scales to arbitrarily large groups.

    Rows are range-partitioned by sort order. Each partition computes a local running sum and adds the totals
    of the preceding partitions. ``df`` is read twice, and the ``partition_by`` keys must not be null.
    """
    partitioned_df = materialize_with_cleanup(
        df.repartitionByRange(*partition_by, *order_by).withColumn(
            "_range", spark_partition_id()
        ),
        "ranges",
    )
    keys = [*partition_by, "_range"]

    def exclusive_sum(
        amount: Column, partition_cols: Sequence, order_cols: Sequence
    ) -> Column:
        window = (
            Window.partitionBy(*partition_cols)
            .orderBy(*order_cols)
            .rowsBetween(Window.unboundedPreceding, Window.currentRow)
        )
        return F.sum(amount).over(window) - amount

    totals_df = partitioned_df.groupBy(*keys).agg(F.sum(value).alias("total"))
    offsets_df = totals_df.select(
        *keys, exclusive_sum(col("total"), partition_by, ["_range"]).alias("_carry")
    )
    result_df = partitioned_df.join(offsets_df, keys).withColumn(
        output_col, col("_carry") + exclusive_sum(value, keys, order_by)
    )
    return result_df.drop("_range", "_carry")

"""DataFrame helpers for moving small datasets to and from the driver, splitting by batch, and unioning."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from datetime import date
from functools import reduce
from itertools import pairwise

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def distinct_days(df: DataFrame, column: str = "batch_date") -> list[date]:
    """Return a column's distinct non-null dates, sorted. Safe to collect, as there is at most one row per day."""
    return sorted(
        row[column] for row in df.select(column).dropna().distinct().collect()
    )


def split_by_batch_range(
    df: DataFrame, num_splits: int, batch_dates: Sequence[date] | None = None
) -> list[DataFrame]:
    """Split ``df`` into ``num_splits`` DataFrames of whole, consecutive batches. Some may be empty."""
    batch_dates = distinct_days(df) if batch_dates is None else batch_dates
    bounds = [len(batch_dates) * i // num_splits for i in range(num_splits + 1)]
    return [
        df.where(col("batch_date").isin(*batch_dates[start:end]))
        for start, end in pairwise(bounds)
    ]


def create_small_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType
) -> DataFrame:
    """Create a DataFrame from a few tuples, using Arrow to avoid starting Python workers."""
    records = [dict(zip(schema.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)

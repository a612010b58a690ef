"""Text column profiling: null, empty and padded values, and values too long for downstream systems."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    btrim,
    col,
    count,
    count_if,
    inline,
    lit,
    struct,
)

from tillwatch.operators.frames import union_by_name

# The declared width of the warehouse's text columns, in characters.
DECLARED_WIDTH = 128


def _profile_column(table_name: str, column: str, max_width: int) -> Column:
    text, length = col(column), F.length(column)
    return struct(
        lit(table_name).alias("table_name"),
        lit(column).alias("column_name"),
        count("*").alias("row_count"),
        count_if(text.isNull()).alias("null_rows"),
        count_if(length == 0).alias("empty_rows"),
        count_if(btrim(text, lit(" \t")) != text).alias("padded_rows"),
        count_if(length > max_width).alias("overlong_rows"),
        F.max(length).alias("max_length"),
    )


def profile_text(
    tables: Mapping[str, DataFrame], max_width: int = DECLARED_WIDTH
) -> DataFrame:
    """Return one row of statistics per text column, scanning each table once."""

    def profile_table(table_name: str, df: DataFrame) -> DataFrame:
        profiles = [
            _profile_column(table_name, name, max_width)
            for name, dtype in df.dtypes
            if dtype == "string"
        ]
        return df.agg(array(*profiles).alias("profiles")).select(inline("profiles"))

    return union_by_name(
        profile_table(table_name, df) for table_name, df in tables.items()
    )

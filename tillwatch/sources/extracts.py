"""Read and write headerless CSV extracts of the bank's tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, concat_ws, lit
from pyspark.sql.types import StructType

from tillwatch.functions.text import null_if_empty
from tillwatch.schemas import TEXT, schema_of

UTF_8 = "UTF-8"
WINDOWS_1251 = "windows-1251"

# Quotes inside a quoted field are escaped by doubling; there is no other escape character.
CSV_QUOTE_OPTIONS = {"quote": '"', "escape": '"', "charToEscapeQuoteEscaping": '"'}

# Values may contain line breaks, so the files are not splittable. Capping the rows per file
# preserves read parallelism.
ROWS_PER_FILE = 1_000_000


def _csv_options(spark: SparkSession, charset: str) -> dict:
    if charset != UTF_8:
        spark.conf.set("spark.sql.legacy.javaCharsets", "true")
    return {
        "encoding": charset,
        "header": False,
        **CSV_QUOTE_OPTIONS,
        "lineSep": "\n",
        "ignoreLeadingWhiteSpace": False,
        "ignoreTrailingWhiteSpace": False,
    }


def write_extract(df: DataFrame, path: str, charset: str = UTF_8) -> None:
    """Write ``df`` as CSV to a new folder. Characters that ``charset`` cannot encode become question marks."""
    options = _csv_options(df.sparkSession, charset)
    df.write.options(**options, quoteAll=True, maxRecordsPerFile=ROWS_PER_FILE).csv(
        path
    )


def read_extract(
    spark: SparkSession, path: str | list[str], schema: StructType, charset: str = UTF_8
) -> DataFrame:
    """Read headerless CSV, mapping columns by position. Empty strings and unparsable dates become null."""
    string_schema = schema_of(**dict.fromkeys(schema.names, TEXT))
    raw_df = (
        spark.read.schema(string_schema)
        .options(**_csv_options(spark, charset), multiLine=True)
        .csv(path)
    )
    return raw_df.select(
        *(null_if_empty(col(f.name)).try_cast(f.dataType).alias(f.name) for f in schema)
    )


def to_delimited_lines(df: DataFrame, table_name: str) -> DataFrame:
    """Serialize each row as a key and a pipe-delimited string, so tables with different schemas can be compared."""
    fields = [coalesce(col(name).cast(TEXT), lit("")) for name in df.columns]
    return df.select(
        lit(table_name).alias("source_table"),
        fields[0].alias("row_key"),
        concat_ws("|", *fields).alias("row_text"),
    )

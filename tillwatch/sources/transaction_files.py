"""Parse the daily transaction files: semicolon-delimited UTF-8 with a header and one record per line."""

from __future__ import annotations

from pyspark.sql import DataFrame, DataFrameReader, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    floor,
    from_csv,
    make_valid_utf8,
    monotonically_increasing_id,
    posexplode,
    regexp_extract,
    regexp_replace,
    row_number,
    split,
    when,
)

from tillwatch.functions.text import null_if_empty, parse_amount, parse_timestamp
from tillwatch.operators.joins import count_by
from tillwatch.schemas import TEXT, TRANSACTIONS, schema_of
from tillwatch.sources.extracts import CSV_QUOTE_OPTIONS

# Fields in file order. They are mapped by position because header names vary between offices.
FILE_FIELDS = (
    "trans_id",
    "trans_date",
    "amt",
    "card_num",
    "oper_type",
    "oper_result",
    "terminal",
)

# Read every field as a string first: parsed as a decimal, "10,50" would silently become 1050.
FILE_SCHEMA = schema_of(**dict.fromkeys(FILE_FIELDS, TEXT))
FILE_CSV_OPTIONS = {"sep": ";", "mode": "PERMISSIVE", **CSV_QUOTE_OPTIONS}

# Match a line up to its last expected field. The CSV parser has a column limit, so extra fields are dropped first.
_FIELD_PATTERN = '(?:"(?:[^"]++|"")*+"?)?+[^;]*+'
LEADING_FIELDS_PATTERN = (
    rf"\A{_FIELD_PATTERN}(?:;{_FIELD_PATTERN}){{0,{len(FILE_FIELDS) - 1}}}"
)

LINES_PER_BLOCK = 4096


def split_content_lines(files_df: DataFrame) -> DataFrame:
    """Split each file's binary ``content`` column into lines for :func:`split_fields`."""
    text = make_valid_utf8(col("content").cast("string"))
    lines = posexplode(split(regexp_replace(text, r"\n\z", ""), "\n")).alias(
        "place", "line"
    )
    return files_df.select("path", "batch_date", lines).withColumn(
        "block", floor(col("place") / LINES_PER_BLOCK)
    )


def read_file_lines(reader: DataFrameReader, paths: str | list[str]) -> DataFrame:
    """Read lines from storage, each with its file's ``location``. Large files are split across tasks."""
    return reader.text(paths, lineSep="\n").select(
        col("_metadata.file_path").alias("location"),
        col("_metadata.file_block_start").alias("block"),
        monotonically_increasing_id().alias("place"),
        make_valid_utf8("value").alias("line"),
    )


def split_fields(lines_df: DataFrame, numbered: bool = True) -> DataFrame:
    """Parse the lines of complete files into raw string records, with ``path`` and ``batch_date``.

    Each file's first ``block`` must be 0, each block must fit in one task, and ``place`` must order the lines
    within a block. If ``numbered`` is set, ``row_no`` numbers a batch's lines by path and then position in the
    file, so it is independent of file sizes and how the files were read. This requires a second scan.
    """
    block_keys = ["batch_date", "path", "block"]
    indexed_df = lines_df.withColumn(
        "line_no", row_number().over(Window.partitionBy(*block_keys).orderBy("place"))
    )
    if numbered:
        # This window processes only one row per block.
        running_total = F.sum("lines").over(
            Window.partitionBy("batch_date").orderBy("path", "block")
        )
        offsets_df = count_by(lines_df, block_keys, "lines").select(
            *block_keys, (running_total - col("lines")).alias("before")
        )
        indexed_df = indexed_df.join(offsets_df.hint("shuffle_hash"), block_keys)
        indexed_df = indexed_df.withColumn("row_no", col("before") + col("line_no"))

    line = regexp_replace("line", r"\r\z", "")
    is_header = (col("block") == 0) & (col("line_no") == 1)
    fields = from_csv(
        regexp_extract(line, LEADING_FIELDS_PATTERN, 0),
        FILE_SCHEMA.simpleString(),
        FILE_CSV_OPTIONS,
    )
    records_df = indexed_df.filter(~is_header & ~col("line").isin("", "\r")).withColumn(
        "fields", fields
    )
    return records_df.select(
        "path", "batch_date", *(["row_no"] if numbered else []), "fields.*"
    )


def cast_fields(records_df: DataFrame) -> DataFrame:
    """Cast the fields to their target types. An unparseable timestamp or amount becomes null and the row
    is kept, with the raw value in ``bad_date`` or ``bad_amount``."""
    string_cols = {name: null_if_empty(col(name)) for name in FILE_FIELDS}
    timestamp = parse_timestamp(col("trans_date"))
    amount = parse_amount(col("amt"))
    error_cols = {
        "bad_date": when(timestamp.isNull(), string_cols["trans_date"]),
        "bad_amount": when(amount.isNull(), string_cols["amt"]),
    }
    return records_df.withColumns(
        string_cols | {"trans_date": timestamp, "amt": amount} | error_cols
    )


def to_transactions(records_df: DataFrame, *extra_cols: str) -> DataFrame:
    """Convert raw records to the fact table schema, followed by any ``extra_cols``."""
    return cast_fields(records_df).select(*TRANSACTIONS.names, *extra_cols)

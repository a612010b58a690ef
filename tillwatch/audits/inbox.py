"""File-level inbox audits: pre-load validation and post-load reconciliation."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, create_map, explode, lit, when

from tillwatch.operators.frames import union_by_name
from tillwatch.operators.joins import count_by
from tillwatch.runtime import materialize
from tillwatch.schemas import ROW_ID
from tillwatch.sources.archive import original_path
from tillwatch.sources.files import Folder
from tillwatch.sources.inbox import BLACKLIST_FEED, Inbox, with_feed
from tillwatch.sources.listing import list_files
from tillwatch.sources.tables import SnapshotTable
from tillwatch.sources.transaction_files import cast_fields
from tillwatch.sources.workbooks import read_sheets, unparsed_entry_date
from tillwatch.warehouse.layout import Warehouse


def audit_files(inbox: Inbox, unparsable_table: SnapshotTable) -> DataFrame:
    """Return one row per file with its status and counts. Values that would load as null are written
    to ``unparsable_table`` with their file path, field and occurrence count."""
    records_df = cast_fields(inbox.transaction_records(numbered=False)).withColumn(
        "date_field", lit("trans_date")
    )
    sheets_df = read_sheets(inbox).withColumns(
        {
            "date_field": lit("date"),
            "bad_date": when(col("feed") == BLACKLIST_FEED, unparsed_entry_date()),
        }
    )
    group_cols = ["path", "problem", "date_field", "bad_date", "bad_amount"]
    findings_df = materialize(
        count_by(union_by_name([records_df, sheets_df]), group_cols, "occurrences"),
        "findings",
    )

    bad_values = create_map("date_field", "bad_date", lit("amt"), "bad_amount")
    unparsable_table.replace(
        findings_df.select(
            "path", explode(bad_values).alias("field", "value"), "occurrences"
        ).dropna()
    )

    occurrences = col("occurrences")
    count_exprs = {
        "row_count": occurrences,
        "bad_dates": when(col("bad_date").isNotNull(), occurrences),
        "bad_amounts": when(col("bad_amount").isNotNull(), occurrences),
    }
    file_counts_df = findings_df.groupBy("path").agg(
        count("problem").alias("problems"),
        *(F.sum(expr).alias(name) for name, expr in count_exprs.items()),
    )
    status = (
        when(col("feed").isNull(), "ignored")
        .when(col("length") == 0, "empty")
        .when(col("problems") > 0, "unreadable")
        .otherwise("ok")
    )
    return inbox.files.join(file_counts_df, "path", "left").select(
        "path",
        "feed",
        "batch_date",
        status.alias("status"),
        *(
            when(status == "ok", coalesce(name, lit(0))).alias(name)
            for name in count_exprs
        ),
    )


def reconcile_files(folder: str, warehouse: Warehouse) -> DataFrame:
    """Classify each inbox file as archived, pending or ignored, and count the rows and hits stored from it."""
    listing_df = list_files(Folder(warehouse.spark, folder)).toDF(
        "final_path", "size_bytes"
    )
    original_paths_df = with_feed(
        listing_df.withColumn("path", original_path(col("final_path")))
    )
    in_archive = (col("path") != col("final_path")) & col("batch_date").isin(
        *warehouse.ledger.finished()
    )
    files_df = with_feed(
        original_paths_df.withColumn(
            "path", when(in_archive, col("path")).otherwise(col("final_path"))
        )
    )

    hit_counts_df = count_by(warehouse.report.traced(), ROW_ID, "hits")
    transactions_df = (
        warehouse.transactions.traced()
        .join(hit_counts_df, list(ROW_ID), "left")
        .select("path", "hits")
    )
    snapshot_dfs = [
        table.traced().select("path")
        for table in (warehouse.terminals, warehouse.blacklist)
    ]
    loaded_df = union_by_name([transactions_df, *snapshot_dfs])
    file_counts_df = loaded_df.groupBy("path").agg(
        count("*").alias("loaded_rows"), F.sum("hits").alias("report_rows")
    )

    is_archived = col("path") != col("final_path")
    state = (
        when(is_archived, "archived")
        .when(col("feed").isNotNull(), "pending")
        .otherwise("ignored")
    )
    return files_df.join(file_counts_df, "path", "left").select(
        "path",
        "batch_date",
        state.alias("state"),
        "final_path",
        "size_bytes",
        *(
            when(is_archived, coalesce(name, lit(0))).alias(name)
            for name in ("loaded_rows", "report_rows")
        ),
    )

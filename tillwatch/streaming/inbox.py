"""Streaming jobs that monitor the inbox for new files.

The input stream has one row per file, with ``path`` and ``arrived_at``. Files in storage also have a
``length`` column, while files staged in a table have a ``content`` column.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    greatest,
    least,
    lit,
    regexp_extract,
    when,
)
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from tillwatch.functions.times import seconds_between, to_utc_time
from tillwatch.operators.frames import distinct_days
from tillwatch.runtime import materialize
from tillwatch.schemas import DATE, LONG, TEXT, TIMESTAMP, TRANSACTIONS, schema_of
from tillwatch.sources.inbox import (
    FEED_EXTENSIONS,
    TRANSACTION_FEED,
    Inbox,
    decode_path,
    with_feed,
)
from tillwatch.sources.tables import DailyTable
from tillwatch.sources.transaction_files import (
    split_content_lines,
    read_file_lines,
    split_fields,
    cast_fields,
)
from tillwatch.streaming.deliveries import StreamJob

INGESTED_TRANSACTIONS_SCHEMA = StructType(
    [
        *schema_of(path=TEXT),
        *(field for field in TRANSACTIONS if field.name != "row_no"),
    ]
)
RELEASED_BATCHES_SCHEMA = schema_of(
    folder=TEXT, batch_date=DATE, ready_at=TIMESTAMP, wait_seconds=LONG, last_feed=TEXT
)
FILE_CLAIMS_SCHEMA = schema_of(
    path=TEXT, arrived_at=TIMESTAMP, micro_batch=LONG, batch_date=DATE
)

# Capped because a micro-batch's paths are collected to the driver and passed to Spark's reader as a list.
MAX_FILES_PER_MICRO_BATCH = 10_000


def read_file_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Stream file metadata from a directory tree without reading contents. Offices must move finished files into place."""
    return (
        spark.readStream.format("binaryFile")
        .schema("path string, modificationTime timestamp, length long, content binary")
        .options(
            recursiveFileLookup=True,
            maxFileAge="36500d",
            maxFilesPerTrigger=MAX_FILES_PER_MICRO_BATCH,
        )
        .load(folder)
        .select(
            "path", to_utc_time(col("modificationTime")).alias("arrived_at"), "length"
        )
    )


class TransactionIngestJob(StreamJob):
    """Ingests the typed rows of each transaction file exactly once.

    Each micro-batch first claims any unclaimed paths, then ingests the files it claimed.
    Both tables commit the micro-batch ID with their rows, so a retry skips the completed steps.
    """

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root)
        self.claims = DailyTable(spark, f"{root}/claims", FILE_CLAIMS_SCHEMA)
        self.landed = DailyTable(spark, f"{root}/landed", INGESTED_TRANSACTIONS_SCHEMA)

    def writer(self, *streams: DataFrame) -> DataStreamWriter:
        return (
            Inbox(*streams)
            .delivered(TRANSACTION_FEED)
            .writeStream.foreachBatch(self._land)
        )

    def _land(self, files_df: DataFrame, micro_batch_id: int) -> None:
        commit_metadata = {"micro_batch": micro_batch_id}
        if self.landed.notes() == commit_metadata or not (
            batch_dates := distinct_days(files_df)
        ):
            return
        if self.claims.notes() != commit_metadata:
            first_arrivals_df = files_df.groupBy("path", "batch_date").agg(
                F.min("arrived_at").alias("arrived_at")
            )
            new_claims_df = first_arrivals_df.join(
                self.claims.read(batch_dates), "path", "left_anti"
            ).withColumn("micro_batch", lit(micro_batch_id))
            self.claims.append(new_claims_df.to(FILE_CLAIMS_SCHEMA), commit_metadata)

        claims_df = self.claims.read(batch_dates).filter(
            col("micro_batch") == micro_batch_id
        )
        if "content" in files_df.columns:
            claimed_files_df = files_df.join(
                claims_df, ["path", "arrived_at"], "left_semi"
            )
            lines_df = (
                split_content_lines(claimed_files_df)
                .repartition("path", "block")
                .dropDuplicates(["path", "block", "place"])
            )
        elif escaped_paths := [
            re.sub(r"[][{}*?\\]", r"\\\g<0>", row.path) for row in claims_df.collect()
        ]:
            lines_df = with_feed(
                read_file_lines(self.spark.read, escaped_paths).withColumn(
                    "path", decode_path(col("location"))
                )
            )
        else:
            return
        self.landed.append(
            cast_fields(split_fields(lines_df, numbered=False)).select(
                INGESTED_TRANSACTIONS_SCHEMA.names
            ),
            commit_metadata,
        )

    def result(self) -> DataFrame:
        return self.landed.read()


class BatchReadinessJob(StreamJob):
    """Marks an office's batch as ready exactly once, when all three of its feeds have arrived.

    There is no watermark because a feed can be arbitrarily late. The state is three timestamps per
    office and day.
    """

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root)
        self.released = DailyTable(spark, f"{root}/released", RELEASED_BATCHES_SCHEMA)

    def writer(self, *streams: DataFrame) -> DataStreamWriter:
        feeds = sorted(FEED_EXTENSIONS)
        ready_at = greatest(*feeds)
        complete_batches_df = (
            Inbox(*streams)
            .delivered()
            .groupBy(
                regexp_extract("path", "(?s)(.*)/", 1).alias("folder"), "batch_date"
            )
            .agg(
                *(
                    F.min(when(col("feed") == feed, col("arrived_at"))).alias(feed)
                    for feed in feeds
                )
            )
            .dropna()
            .select(
                "folder",
                "batch_date",
                ready_at.alias("ready_at"),
                seconds_between(least(*feeds), ready_at).alias("wait_seconds"),
                coalesce(*(when(col(feed) == ready_at, feed) for feed in feeds)).alias(
                    "last_feed"
                ),
            )
        )
        return complete_batches_df.writeStream.outputMode("update").foreachBatch(
            lambda df, _: self._release(df)
        )

    def _release(self, ready_df: DataFrame) -> None:
        ready_df = materialize(ready_df, "complete-sets")
        if batch_dates := distinct_days(ready_df):
            existing_df = self.released.read(batch_dates)
            self.released.replace(
                existing_df.unionByName(
                    ready_df.join(existing_df, ["folder", "batch_date"], "left_anti")
                )
            )

    def result(self) -> DataFrame:
        return self.released.read()

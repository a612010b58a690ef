"""The inbox: the landing zone where each office delivers its files for the three daily feeds."""

from __future__ import annotations

import posixpath
from collections.abc import Iterable, Sequence
from copy import copy
from datetime import date
from functools import cached_property
from urllib.parse import unquote, urlsplit

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count_if,
    length,
    lit,
    regexp_extract,
    regexp_replace,
    replace,
    substr,
    substring_index,
    url_decode,
    when,
)

from tillwatch.functions.measures import is_true
from tillwatch.functions.text import parse_date
from tillwatch.functions.times import to_utc_time
from tillwatch.operators.joins import skew_safe_join
from tillwatch.runtime import materialize
from tillwatch.sources.archive import archive_files, original_path
from tillwatch.sources.files import Folder, input_files
from tillwatch.sources.transaction_files import (
    split_content_lines,
    read_file_lines,
    split_fields,
)

BLACKLIST_FEED = "passport_blacklist"
TERMINAL_FEED = "terminals"
TRANSACTION_FEED = "transactions"

# Feed file names must match <feed>_DDMMYYYY.<extension> exactly.
FEED_EXTENSIONS = {
    BLACKLIST_FEED: "xlsx",
    TERMINAL_FEED: "xlsx",
    TRANSACTION_FEED: "txt",
}
FILE_COUNT_COLUMNS = {
    TRANSACTION_FEED: "transaction_files",
    BLACKLIST_FEED: "blacklist_files",
    TERMINAL_FEED: "terminal_files",
}

# Spark packs at most 32 files into a task however small they are, so task startup can cost more than the read.
SCAN_TASKS_PER_CORE = 4


def parse_date_token(token: Column) -> Column:
    """Parse a ``DDMMYYYY`` token into a date so that batches sort chronologically; null if invalid."""
    return parse_date(
        concat_ws("-", token.substr(5, 4), token.substr(3, 2), token.substr(1, 2))
    )


def with_feed(files_df: DataFrame) -> DataFrame:
    """Add ``feed`` and ``batch_date`` columns parsed from the path; both are null for unrecognized files."""
    file_name = substring_index("path", "/", -1)
    name_pattern = "|".join(
        rf"{feed}_\d{{8}}\.{extension}" for feed, extension in FEED_EXTENSIONS.items()
    )
    batch_date = when(
        file_name.rlike(rf"\A({name_pattern})\z"),
        parse_date_token(substring_index(file_name, "_", -1)),
    )
    feed = when(col("batch_date").isNotNull(), regexp_extract(file_name, "(.*)_", 1))
    return files_df.withColumn("batch_date", batch_date).withColumn("feed", feed)


def feed_file_name(feed: str, batch_date: date) -> str:
    return f"{feed}_{batch_date.day:02}{batch_date.month:02}{batch_date.year:04}.{FEED_EXTENSIONS[feed]}"


def decode_path(uri: Column) -> Column:
    """Percent-decode a path reported by Spark, preserving literal plus signs."""
    return url_decode(replace(uri, lit("+"), lit("%2B")))


class Inbox:
    """An inbox backed by a batch or streaming DataFrame of ``path``, ``arrived_at`` and ``content``."""

    def __init__(self, files_df: DataFrame):
        if "length" not in files_df.columns:
            files_df = files_df.withColumn(
                "length", coalesce(length("content"), lit(0)).cast("long")
            )
        self.files = with_feed(files_df).withColumn("archived", lit(False))

    def delivered(
        self, *feeds: str, batches: Sequence[date] | None = None
    ) -> DataFrame:
        """Return the non-empty feed files, optionally filtered by feed and batch date."""
        feeds = feeds or tuple(FEED_EXTENSIONS)
        files_df = self.files.filter(col("feed").isin(*feeds) & (col("length") > 0))
        # Unlike the regex that derives ``feed``, a path suffix filter is pushed down to the scan.
        if batches is None:
            suffixes = [FEED_EXTENSIONS[feed] for feed in feeds]
        else:
            suffixes = [
                feed_file_name(feed, batch) for feed in feeds for batch in batches
            ]
        return files_df.filter(
            _any_of([col("path").endswith(suffix) for suffix in suffixes])
        )

    def transaction_lines(self, batches: Sequence[date] | None = None) -> DataFrame:
        return split_content_lines(self.delivered(TRANSACTION_FEED, batches=batches))

    def transaction_records(
        self, batches: Sequence[date] | None = None, numbered: bool = True
    ) -> DataFrame:
        """Return the raw, untyped records from the transaction files."""
        return split_fields(self.transaction_lines(batches), numbered)

    def as_of_now(self) -> Inbox:
        """Return a snapshot of the inbox to use for the duration of one run."""
        return self

    def only(self, listing_df: DataFrame) -> Inbox:
        """Return a view of the inbox that excludes archived files not in ``listing_df``."""
        return self

    def put_away(self, batches: Iterable[date]) -> None:
        """Hook called with the batches whose files have all been processed."""


def _any_of(conditions: list[Column]) -> Column:
    """OR the conditions as a balanced tree; with a large backlog, a linear chain could overflow the planner's stack."""
    if len(conditions) <= 1:
        return conditions[0] if conditions else lit(False)
    return _any_of(conditions[::2]) | _any_of(conditions[1::2])


class FolderInbox(Inbox):
    """An inbox backed by a directory tree, with paths relative to its root. Listing does not read file
    contents, and transaction files of any size are split across tasks.

    If ``archive`` is true, processed files are archived.
    """

    def __init__(self, spark: SparkSession, folder: str, archive: bool = False):
        self.spark = spark
        self.folder = Folder(spark, folder)
        self.archive = archive
        self._top = unquote(urlsplit(self.folder.uri()).path) + "/"
        self._sees_archive = False
        self._listing: DataFrame | None = None

    @cached_property
    def _scan(self) -> DataFrame:
        return (
            self.spark.read.format("binaryFile")
            .option("recursiveFileLookup", True)
            .load(self.folder.path)
        )

    @property
    def files(self) -> DataFrame:
        arrived_at = to_utc_time(col("modificationTime")).alias("arrived_at")
        files_df = self._scan.select(
            col("_metadata.file_path").alias("location"),
            arrived_at,
            "content",
            "length",
        )
        return self._identified(
            files_df.coalesce(
                SCAN_TASKS_PER_CORE * self.spark.sparkContext.defaultParallelism
            )
        )

    def transaction_lines(self, batches: Sequence[date] | None = None) -> DataFrame:
        patterns = (
            [f"{TRANSACTION_FEED}_*"]
            if batches is None
            else [feed_file_name(TRANSACTION_FEED, day) for day in batches]
        )
        reader = self.spark.read.options(
            recursiveFileLookup=True, pathGlobFilter=f"{{{','.join(patterns)}}}*"
        )
        files_df = self.delivered(TRANSACTION_FEED, batches=batches).select(
            "location", "path", "batch_date"
        )
        return skew_safe_join(
            read_file_lines(reader, self.folder.path),
            materialize(files_df, "files"),
            ["location"],
        )

    def as_of_now(self) -> FolderInbox:
        """Return a snapshot that also includes archived files under their original paths."""
        snapshot = FolderInbox(self.spark, self.folder.path, self.archive)
        snapshot._sees_archive = True
        return snapshot

    def only(self, listing_df: DataFrame) -> FolderInbox:
        filtered_inbox = copy(self)
        filtered_inbox._listing = listing_df.select("path", "archived")
        return filtered_inbox

    def put_away(self, batches: Iterable[date]) -> None:
        """Archive the batches' files, including empty ones. Files that arrived after listing stay for the next run."""
        if self.archive:
            file_names = {
                feed_file_name(feed, batch)
                for feed in FEED_EXTENSIONS
                for batch in batches
            }
            paths = (
                unquote(urlsplit(uri).path).removeprefix(self._top)
                for uri in input_files(self._scan)
            )
            archive_files(
                self.folder,
                (path for path in paths if posixpath.basename(path) in file_names),
            )

    def _identified(self, files_df: DataFrame) -> DataFrame:
        absolute_path = decode_path(regexp_replace("location", r"\A\w+:(//[^/]*)?", ""))
        relative_path = substr(absolute_path, lit(len(self._top) + 1))
        path = original_path(relative_path) if self._sees_archive else relative_path
        files_df = files_df.withColumns(
            {"path": path, "archived": path != relative_path}
        )
        if self._listing is not None:
            files_df = files_df.join(self._listing, ["path", "archived"], "left_semi")
        return with_feed(files_df)


def list_batches(files_df: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Summarize each batch: non-empty file counts per feed, missing feeds, whether it is the next
    to process, and any ``extra_aggs`` over its files."""
    batch_date = col("batch_date")
    feed = when(col("length") > 0, col("feed"))
    file_counts = [
        count_if(feed == name).alias(count_col)
        for name, count_col in FILE_COUNT_COLUMNS.items()
    ]
    missing_names = [
        when(col(count_col) == 0, name)
        for name, count_col in sorted(FILE_COUNT_COLUMNS.items())
    ]
    missing_feeds = concat_ws(",", *missing_names)

    # An unpartitioned window is safe here because there is only one row per batch date.
    earliest_date = F.min(when(col("transaction_files") > 0, batch_date)).over(
        Window.partitionBy()
    )
    status_cols = {
        "complete": missing_feeds == "",
        "missing_feeds": missing_feeds,
        "is_next": is_true(batch_date == earliest_date),
    }
    return (
        files_df.filter(batch_date.isNotNull())
        .groupBy(batch_date)
        .agg(*file_counts, *extra_aggs)
        .withColumns(status_cols)
    )

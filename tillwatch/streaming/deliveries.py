"""Landing zones, base classes and replay support for the streaming jobs."""

from __future__ import annotations

import uuid
from abc import ABC, abstractmethod
from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from tillwatch.runtime import configure, run_in_parallel, own_scratch
from tillwatch.sources.files import Folder


class LandingZone:
    """A directory used as a streaming file source. Each delivery is published atomically, so a
    micro-batch never contains a partial delivery."""

    def __init__(self, spark: SparkSession, path: str, schema: StructType):
        self.spark, self.schema = spark, schema
        self.folder = Folder(spark, path)
        self.folder.make("deliveries")

    def prepare(self, df: DataFrame) -> Callable[[], None]:
        """Stage a delivery outside the watched directory and return a callback that publishes it."""
        delivery_id = uuid.uuid4().hex
        df.select(*self.schema.names).write.parquet(
            f"{self.folder.path}/drafts/{delivery_id}"
        )
        return partial(
            self.folder.rename, f"drafts/{delivery_id}", f"deliveries/{delivery_id}"
        )

    def deliver(self, df: DataFrame) -> None:
        """Stage a delivery and publish it immediately."""
        self.prepare(df)()

    def stream(self) -> DataFrame:
        """Read the deliveries as a stream. Files are never skipped because of their age."""
        reader = self.spark.readStream.schema(self.schema).option(
            "recursiveFileLookup", True
        )
        return reader.option("maxFileAge", "36500d").parquet(
            f"{self.folder.path}/deliveries"
        )


class StreamJob(ABC):
    """Base class for streaming jobs. The checkpoint and tables are stored under ``root`` and no state is
    held in memory, so a new instance with the same root resumes where the previous one stopped.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = configure(spark), root

    @abstractmethod
    def writer(self, *streams: DataFrame) -> DataStreamWriter:
        """Build the job's stream writer without starting it."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the output written so far."""

    def start(self, *streams: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start the query with ``every`` as the trigger interval. By default, process the available data and stop."""
        trigger = {"processingTime": every} if every else {"availableNow": True}
        return (
            self.writer(*streams)
            .option("checkpointLocation", f"{self.root}/checkpoint")
            .trigger(**trigger)
            .start()
        )


class IncrementalBatchJob(StreamJob):
    """Base class for jobs that process complete or partial batches and keep their state in tables.

    A state store assigns each key to a single task, which a hot card would overload. Table-backed state
    uses the same skew-safe operators as the batch jobs, and can be retracted and queried.
    """

    @abstractmethod
    def process(self, micro_batch_df: DataFrame) -> None:
        """Process one micro-batch. Must be idempotent, because it is replayed after a failure."""

    def writer(self, *streams: DataFrame) -> DataStreamWriter:
        def process_micro_batch(micro_batch_df: DataFrame, _: int) -> None:
            with own_scratch(self.spark):
                self.process(micro_batch_df)

        (stream,) = streams
        return stream.writeStream.foreachBatch(process_micro_batch)


def replay_feeds(job: StreamJob, *feeds: Sequence[DataFrame | None]) -> DataFrame:
    """Replay stored rows through a job to rebuild its state, and return its output.

    Each feed lists one delivery per run, or None if it has no data for that run. The job resumes
    from its checkpoint for each run and stops afterwards.
    """
    schemas = [next(df for df in feed if df is not None).schema for feed in feeds]
    landing_zones = [
        LandingZone(job.spark, f"{job.root}/replay/{i}", schema)
        for i, schema in enumerate(schemas)
    ]

    def stage_deliveries(
        run_dfs: Sequence[DataFrame | None],
    ) -> list[Callable[[], None]]:
        return [
            zone.prepare(df)
            for zone, df in zip(landing_zones, run_dfs)
            if df is not None
        ]

    for publish_callbacks in run_in_parallel(
        job.spark,
        *(partial(stage_deliveries, run_dfs) for run_dfs in zip(*feeds, strict=True)),
    ):
        for publish in publish_callbacks:
            publish()
        job.start(*(zone.stream() for zone in landing_zones)).awaitTermination()
    return job.result()

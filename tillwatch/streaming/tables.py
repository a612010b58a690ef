"""Streaming jobs that incrementally update a warehouse table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tillwatch.operators.frames import distinct_days
from tillwatch.operators.joins import skew_safe_join
from tillwatch.schemas import TRANSACTIONS
from tillwatch.sources.tables import DailyTable, SnapshotTable
from tillwatch.streaming.deliveries import IncrementalBatchJob
from tillwatch.warehouse.histories import upsert_current_terminals
from tillwatch.warehouse.redeliveries import first_deliveries, filter_by_id_range


class TransactionDeduplicationJob(IncrementalBatchJob):
    """Emits the first occurrence of each transaction and drops duplicates, however late they arrive.

    The output table doubles as the deduplication state; only its ``trans_id`` column is read back.
    """

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root)
        self.passed = DailyTable(spark, f"{root}/passed", TRANSACTIONS)

    def process(self, micro_batch_df: DataFrame) -> None:
        new_df = self.passed.lacking(micro_batch_df, distinct_days(micro_batch_df))
        seen_ids_df = filter_by_id_range(self.passed.read(), micro_batch_df).select(
            "trans_id", lit(True).alias("seen")
        )
        unseen_df = skew_safe_join(
            first_deliveries(new_df), seen_ids_df, ["trans_id"], "left"
        ).filter(col("seen").isNull())
        self.passed.append(unseen_df.select(*TRANSACTIONS.names))

    def result(self) -> DataFrame:
        return self.passed.read()


class TerminalUpsertJob(IncrementalBatchJob):
    """Upserts the latest record for each terminal. Snapshots may arrive out of order or more than once."""

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root)
        self.current = SnapshotTable(spark, f"{root}/current")

    def process(self, micro_batch_df: DataFrame) -> None:
        upsert_current_terminals(self.current, micro_batch_df)

    def result(self) -> DataFrame:
        return self.current.read().drop("row_no")

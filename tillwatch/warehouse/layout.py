"""Warehouse table definitions and storage layout."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit
from pyspark.sql.types import StructType

from tillwatch import schemas
from tillwatch.functions.measures import total
from tillwatch.operators.frames import union_by_name
from tillwatch.rules.holders import RuleInputs
from tillwatch.runtime import configure
from tillwatch.schemas import DATE, LONG, TEXT, TIMESTAMP, schema_of
from tillwatch.sources.tables import (
    BatchLedger,
    DailyTable,
    VersionedStore,
    SnapshotTable,
)

AUDITED_TERMINALS_SCHEMA = StructType(
    [*schemas.TERMINALS, *schema_of(create_dt=TIMESTAMP, update_dt=TIMESTAMP)]
)

# A file with a non-null `problem` was not loaded; every other logged file has been consumed.
FILE_LOG_SCHEMA = schema_of(
    path=TEXT,
    feed=TEXT,
    length=LONG,
    arrived_at=TIMESTAMP,
    problem=TEXT,
    logged_at=TIMESTAMP,
    batch_date=DATE,
)

# Lineage columns: the source file of a feed row, and the source transaction and client of a rule hit.
FILE_LINEAGE_SCHEMA = schema_of(path=TEXT)
HIT_LINEAGE_SCHEMA = schema_of(row_no=LONG, client_id=TEXT)


class Warehouse:
    """Current snapshots of the bank's tables, plus the three feeds and the fraud report partitioned by batch."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = configure(spark)
        self.bank = {
            name: SnapshotTable(spark, f"{root}/{name}", schema)
            for name, schema in schemas.BANK_TABLES.items()
        }
        self.cardholders = SnapshotTable(spark, f"{root}/cardholders")
        self.transactions = DailyTable(
            spark,
            f"{root}/card_transactions",
            schemas.TRANSACTIONS,
            lineage=FILE_LINEAGE_SCHEMA,
        )
        self.terminals = DailyTable(
            spark,
            f"{root}/terminal_snapshots",
            AUDITED_TERMINALS_SCHEMA,
            lineage=FILE_LINEAGE_SCHEMA,
        )
        self.blacklist = DailyTable(
            spark,
            f"{root}/passport_blacklist",
            schemas.BLACKLIST,
            lineage=FILE_LINEAGE_SCHEMA,
        )
        self.report = DailyTable(
            spark, f"{root}/fraud_report", schemas.REPORT, lineage=HIT_LINEAGE_SCHEMA
        )
        self.restated_report = DailyTable(
            spark,
            f"{root}/fraud_report_restated",
            schemas.REPORT,
            lineage=HIT_LINEAGE_SCHEMA,
        )
        self.file_log = DailyTable(spark, f"{root}/file_log", FILE_LOG_SCHEMA)
        self.erasures = SnapshotTable(
            spark, f"{root}/erasures", schema_of(client_id=TEXT)
        )
        self.ledger = BatchLedger(spark, root)

    def finished_report(self) -> DataFrame:
        """Return the cumulative report, excluding batches whose initial load has not finished."""
        return self.report.read(self.ledger.finished())

    def rule_inputs(self, batch_dates: Iterable[date] | None = None) -> RuleInputs:
        """Return the stored rule inputs for the given batches, or for all finished batches by default."""
        days = self.ledger.finished() if batch_dates is None else list(batch_dates)
        return RuleInputs(
            transactions=self.transactions.read(days),
            holders=self.cardholders.read(),
            terminals=self.terminals.read(days),
            blacklist=self.blacklist.read(days),
        )

    def tables(self) -> list[VersionedStore]:
        return [
            *self.bank.values(),
            *(
                table
                for table in vars(self).values()
                if isinstance(table, VersionedStore)
            ),
        ]

    def superseded_folders(self) -> list[str]:
        """List the directories, across all tables, that hold no current rows and that retention can expire."""
        return [
            folder for table in self.tables() for folder in table.superseded_folders()
        ]

    def with_stored_totals(self, batches_df: DataFrame) -> DataFrame:
        """Add per-table row counts and the total transaction amount to each ``batch_date`` and ``status`` row."""
        tables_by_count_column = {
            "transaction_rows": self.transactions,
            "terminal_rows": self.terminals,
            "blacklist_rows": self.blacklist,
            "report_rows": self.report,
        }
        stored_dfs = [
            table.read().withColumn(name, lit(True))
            for name, table in tables_by_count_column.items()
        ]
        return (
            union_by_name([batches_df, *stored_dfs])
            .groupBy("batch_date")
            .agg(
                *(count(name).alias(name) for name in tables_by_count_column),
                total("amt").alias("amt_total"),
            )
            .join(batches_df, "batch_date")
            .select(*batches_df.columns, *tables_by_count_column, "amt_total")
        )

"""Read staging tables, which are typed but not yet cleaned."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tillwatch import schemas
from tillwatch.runtime import configure
from tillwatch.sources.files import Folder
from tillwatch.sources.tables import BatchLedger, DailyTable, SnapshotTable


class StagedTables:
    """Lazily loaded tables stored as ``<folder>/<name>.parquet``.

    If the folder is a warehouse, its bank tables and completed batches are read instead. A warehouse
    does not store inbox files or verdicts; to query those, add their Parquet files to its folder.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = configure(spark)
        self.folder = folder
        self._finished = BatchLedger(spark, folder).finished()

    def _open(self, name: str, schema: StructType) -> DataFrame:
        path = f"{self.folder}/{name}"
        if self._finished and name in schemas.BANK_TABLES:
            return SnapshotTable(self.spark, path).read()
        if self._finished and name in schemas.FEED_TABLES:
            return (
                DailyTable(self.spark, path).read(self._finished).select(*schema.names)
            )
        if self._finished and not Folder(self.spark, self.folder).has(
            f"{name}.parquet"
        ):
            raise FileNotFoundError(
                f"A warehouse keeps no {name}. This query needs {path}.parquet."
            )
        return (
            self.spark.read.schema(schema)
            .parquet(f"{path}.parquet")
            .select(*schema.names)
        )

    @cached_property
    def clients(self) -> DataFrame:
        return self._open("bank_clients", schemas.CLIENTS)

    @cached_property
    def accounts(self) -> DataFrame:
        return self._open("bank_accounts", schemas.ACCOUNTS)

    @cached_property
    def cards(self) -> DataFrame:
        return self._open("bank_cards", schemas.CARDS)

    @property
    def bank(self) -> dict[str, DataFrame]:
        """The three bank database tables, keyed by table name."""
        return dict(zip(schemas.BANK_TABLES, (self.clients, self.accounts, self.cards)))

    @cached_property
    def transactions(self) -> DataFrame:
        return self._open("card_transactions", schemas.TRANSACTIONS)

    @cached_property
    def terminals(self) -> DataFrame:
        return self._open("terminal_snapshots", schemas.TERMINALS)

    @cached_property
    def blacklist(self) -> DataFrame:
        return self._open("passport_blacklist", schemas.BLACKLIST)

    @property
    def feeds(self) -> dict[str, DataFrame]:
        """The three daily feed tables, keyed by table name."""
        return dict(
            zip(
                schemas.FEED_TABLES, (self.transactions, self.terminals, self.blacklist)
            )
        )

    @cached_property
    def inbox_files(self) -> DataFrame:
        return self._open("inbox_files", schemas.INBOX_FILES)

    @cached_property
    def verdicts(self) -> DataFrame:
        return self._open("fraud_verdicts", schemas.VERDICTS)

"""Backfill a warehouse from batches that are already staged as tables."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field
from datetime import date, datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from tillwatch.functions.times import utc_now
from tillwatch.operators.frames import union_by_name
from tillwatch.rules.holders import RuleInputs
from tillwatch.rules.settings import RuleConfig
from tillwatch.runtime import run_in_parallel, own_scratch
from tillwatch.sources.staged import StagedTables
from tillwatch.warehouse.dimensions import refresh_bank
from tillwatch.warehouse.feeds import store_hits, with_validity
from tillwatch.warehouse.layout import Warehouse


@dataclass(frozen=True)
class Backfill:
    """Loads multiple batches per pass and marks them finished after each pass, so an interrupted
    backfill loses at most one pass. The current bank dimension tables apply to every batch.
    """

    staged: StagedTables
    warehouse: Warehouse
    run_time: datetime = field(default_factory=utc_now)
    rules: RuleConfig = RuleConfig()
    batches_per_pass: int = 31

    def batches(self) -> dict[date, bool]:
        """Map each batch date with transactions, in order, to whether the other two feeds are also present."""
        feeds = self.staged.feeds
        batch_feeds_df = union_by_name(
            df.select("batch_date", lit(feed).alias("feed"))
            for feed, df in feeds.items()
        )
        batch_feeds = {tuple(row) for row in batch_feeds_df.distinct().collect()}
        batch_dates = sorted(
            batch_date
            for batch_date, feed in batch_feeds
            if feed == "card_transactions"
        )
        return {
            batch_date: all((batch_date, feed) in batch_feeds for feed in feeds)
            for batch_date in batch_dates
        }

    def run(self, most_batches: int | None = None) -> list[date]:
        """Refresh the bank tables, load pending batches that have all feeds, oldest first, and return their dates."""
        finished_dates = set(self.warehouse.ledger.finished())
        pending_dates = [
            batch_date
            for batch_date, is_complete in self.batches().items()
            if is_complete and batch_date not in finished_dates
        ]
        pending_dates = pending_dates[:most_batches]
        with own_scratch(self.warehouse.spark):
            cardholders_df = refresh_bank(self.warehouse, self.staged.bank)
            for start in range(0, len(pending_dates), self.batches_per_pass):
                self._load(
                    pending_dates[start : start + self.batches_per_pass], cardholders_df
                )
        return pending_dates

    def screen(self, batch_dates: Sequence[date]) -> None:
        """Refresh the bank tables and overwrite the rule hits of the given staged batches, without loading their feeds."""
        with own_scratch(self.warehouse.spark):
            inputs = self._inputs(refresh_bank(self.warehouse, self.staged.bank))
            store_hits(self.warehouse, inputs, batch_dates, self.run_time, self.rules)

    def _inputs(self, cardholders_df: DataFrame) -> RuleInputs:
        return RuleInputs(
            self.staged.transactions,
            cardholders_df,
            self.staged.terminals,
            self.staged.blacklist,
        )

    def _load(self, batch_dates: Sequence[date], cardholders_df: DataFrame) -> None:
        warehouse = self.warehouse
        inputs = self._inputs(cardholders_df).of_batches(batch_dates)
        run_in_parallel(
            warehouse.spark,
            lambda: warehouse.transactions.replace(
                inputs.transactions, batch_dates, compact=False
            ),
            lambda: warehouse.terminals.replace(
                with_validity(inputs.terminals, self.run_time), batch_dates
            ),
            lambda: warehouse.blacklist.replace(inputs.blacklist, batch_dates),
            lambda: store_hits(
                warehouse, inputs, batch_dates, self.run_time, self.rules
            ),
        )
        warehouse.ledger.mark_finished(batch_dates, self.run_time)

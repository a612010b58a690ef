"""Predefined approximate queries over a folder of staged tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillwatch.estimates import screens, sketches
from tillwatch.estimates.samples import sample_hits
from tillwatch.functions.measures import rejected
from tillwatch.rules.documents import current_blacklist
from tillwatch.rules.holders import staged_inputs
from tillwatch.rules.screening import find_hits
from tillwatch.runtime import new_work_folder
from tillwatch.sources.staged import StagedTables
from tillwatch.sources.tables import DailyTable, SnapshotTable


def approx_active_cards(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate daily and rolling seven-day distinct active cards per city from stored daily sketches."""
    staged = StagedTables(spark, folder)
    sketch_table = DailyTable(spark, new_work_folder(spark, "card-sketches"))
    sketches.store_card_sketches(sketch_table, staged.transactions, staged.terminals)
    return sketches.estimate_active_cards(sketch_table.read())


def approx_amount_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the p50, p90 and p99 amounts per operation type and result, for setting limits."""
    return sketches.estimate_amount_quantiles(StagedTables(spark, folder).transactions)


def approx_heavy_hitters(spark: SparkSession, folder: str) -> DataFrame:
    """Find the cards and terminals that account for at least 0.5% of rejected transactions."""
    rejected_df = StagedTables(spark, folder).transactions.filter(rejected())
    heavy_hitters = sketches.find_heavy_hitters(
        rejected_df, {"card": "card_num", "terminal": "terminal"}
    )
    return heavy_hitters.withColumnsRenamed(
        {"key_rows": "rejects", "all_rows": "total_rejects"}
    )


def approx_blacklist_screen(spark: SparkSession, folder: str) -> DataFrame:
    """Store a Bloom filter of the current blacklist and check every client's passport against it."""
    staged = StagedTables(spark, folder)
    bloom_table = SnapshotTable(spark, new_work_folder(spark, "blacklist-screen"))
    screens.build_bloom_filter(bloom_table, current_blacklist(staged.blacklist))
    passports = staged.clients.select("client_id", "passport_num")
    return screens.probe_bloom_filter(
        bloom_table, passports, "passport_num", "maybe_listed"
    )


def hit_review_sample(spark: SparkSession, folder: str) -> DataFrame:
    """Return a deterministic sample of up to 20 hits per batch and rule, with sampling weights."""
    return sample_hits(find_hits(staged_inputs(spark, folder)))

"""Predefined audit queries over a folder of staged tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillwatch.audits import batches, keys, spellings
from tillwatch.audits.inbox import audit_files
from tillwatch.audits.text import profile_text
from tillwatch.rules.holders import staged_inputs
from tillwatch.rules.screening import find_hits
from tillwatch.rules.settings import CITY_HOP, RuleConfig
from tillwatch.runtime import new_work_folder
from tillwatch.sources.inbox import Inbox
from tillwatch.sources.staged import StagedTables
from tillwatch.sources.tables import SnapshotTable


def audit_orphans(spark: SparkSession, folder: str) -> DataFrame:
    """Find values that violate the warehouse's four foreign keys."""
    return keys.find_orphans(StagedTables(spark, folder))


def audit_duplicate_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Find duplicate natural keys, which would fail a load or duplicate rule hits."""
    return keys.find_duplicate_keys(StagedTables(spark, folder))


def inbox_file_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Report each inbox file's feed, read status and number of unparsable values."""
    unparsable_table = SnapshotTable(spark, new_work_folder(spark, "unparsable-values"))
    return audit_files(Inbox(StagedTables(spark, folder).inbox_files), unparsable_table)


def batch_control_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Compute per-batch totals of rows, amounts, redeliveries and rows the rules cannot evaluate."""
    return batches.compute_control_totals(staged_inputs(spark, folder))


def late_arrival_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Summarise arrival delays. The rules evaluate a late transaction separately from the rest of its day."""
    return batches.summarise_late_arrivals(StagedTables(spark, folder).transactions)


def text_column_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Count null, padded and overlong values in every text column of the warehouse's inputs."""
    staged = StagedTables(spark, folder)
    return profile_text(staged.bank | staged.feeds)


def feed_volume_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Classify each feed's daily volume as missing, low, normal or high relative to the preceding week."""
    return batches.check_feed_volumes(StagedTables(spark, folder).feeds)


def blacklist_near_matches(spark: SparkSession, folder: str) -> DataFrame:
    """Find clients whose passport differs from a current blacklist entry only in whitespace or case."""
    staged = StagedTables(spark, folder)
    return spellings.find_blacklist_near_matches(staged.clients, staged.blacklist)


def city_spelling_hops(spark: SparkSession, folder: str) -> DataFrame:
    """Find city hops between two spellings of the same city, with the terminals whose records need correcting."""
    return spellings.find_spelling_variant_hops(
        find_hits(staged_inputs(spark, folder), RuleConfig((CITY_HOP,)))
    )

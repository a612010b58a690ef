"""Link analysis queries over a folder of staged tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillwatch.networks import identities
from tillwatch.rules.holders import staged_inputs
from tillwatch.rules.screening import find_hits
from tillwatch.rules.settings import SEQUENCE_RULES, RuleConfig
from tillwatch.sources.staged import StagedTables


def identity_rings(spark: SparkSession, folder: str) -> DataFrame:
    """Find clients who are connected through shared passports or phones and may be the same person."""
    return identities.find_rings(StagedTables(spark, folder).clients)


def blacklist_link_distance(spark: SparkSession, folder: str) -> DataFrame:
    """Find clients connected to a blacklisted person through shared passports or phones, with the hop count."""
    staged = StagedTables(spark, folder)
    return identities.distances_from_blacklist(staged.clients, staged.blacklist)

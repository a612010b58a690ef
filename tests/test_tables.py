"""Tests for atomic writes to stored tables."""

from __future__ import annotations

from datetime import date
from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, raise_error

from tests.helpers import make_df, collect_tuples
from tillwatch.schemas import BLACKLIST
from tillwatch.sources.tables import DailyTable, SnapshotTable

MONDAY, TUESDAY, WEDNESDAY = (date(2024, 1, day) for day in (1, 2, 3))


def entries(spark, **batch_dates):
    return make_df(
        spark,
        [
            {"passport_num": passport, "batch_date": day}
            for passport, day in batch_dates.items()
        ],
        BLACKLIST,
    )


def names(df):
    return sorted(row.passport_num for row in df.collect())


def test_unwritten_table_reads_as_empty_only_with_known_schema(spark, tmp_path):
    empty_df = DailyTable(spark, str(tmp_path), BLACKLIST).read()
    assert (empty_df.schema, collect_tuples(empty_df)) == (BLACKLIST, [])
    with pytest.raises(FileNotFoundError):
        SnapshotTable(spark, str(tmp_path)).read()


def test_partitions_are_overwritten_and_cleared_independently(spark, tmp_path):
    table = DailyTable(spark, f"file://{tmp_path}/with space")
    table.replace(entries(spark, a=MONDAY, b=TUESDAY, c=WEDNESDAY))
    old_snapshot_df = table.read()
    table.replace(entries(spark, d=TUESDAY), [TUESDAY, WEDNESDAY])

    assert names(table.read()) == ["a", "d"]
    assert names(table.read([TUESDAY])) == ["d"]
    assert table.days() == [MONDAY, TUESDAY]
    assert names(old_snapshot_df) == ["a", "b", "c"]
    assert [folder[-10:] for folder in table.superseded_folders()] == [
        str(TUESDAY),
        str(WEDNESDAY),
    ]


def test_failed_write_leaves_table_unchanged(spark, tmp_path):
    table = DailyTable(spark, str(tmp_path))
    table.replace(entries(spark, a=MONDAY), notes={"step": 1})
    failing_df = table.read().withColumn(
        "passport_num", raise_error(col("passport_num")).cast("string")
    )
    with pytest.raises(PySparkException):
        table.replace(failing_df, [MONDAY], {"step": 2})
    assert (names(table.read()), table.notes()) == (["a"], {"step": 1})


def test_conflicting_concurrent_commit_is_rejected(spark, tmp_path):
    table = SnapshotTable(spark, str(tmp_path))
    pending_write = table.draft(entries(spark, slow=MONDAY))
    table.replace(entries(spark, fast=MONDAY))
    with pytest.raises(FileExistsError):
        pending_write.publish()
    assert names(table.read()) == ["fast"]


def test_superseded_folders_are_listed_but_not_deleted(spark, tmp_path):
    table = SnapshotTable(spark, str(tmp_path))
    table.replace(entries(spark, a=MONDAY))
    (old_folder,) = table.current_folders()
    table.replace(table.read().unionByName(entries(spark, b=TUESDAY)))
    assert names(table.read()) == ["a", "b"]
    assert table.superseded_folders() == [old_folder] and Path(old_folder).is_dir()

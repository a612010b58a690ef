"""Tests for loading clients, accounts and cards from database extracts into dimension tables."""

from __future__ import annotations

import uuid
from datetime import date

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.helpers import assert_same_rows, make_df, collect_tuples
from tillwatch.runtime import new_work_folder
from tillwatch.schemas import CARDS
from tillwatch.sources.extracts import UTF_8, WINDOWS_1251, read_extract
from tillwatch.sources.staged import StagedTables
from tillwatch.sources.tables import CsvExtractTable, SnapshotTable
from tillwatch.warehouse.dimensions import (
    DuplicateKeyError,
    try_refresh_dimension,
    refresh_dimensions,
    get_duplicate_keys_table,
    sync_dimension_changes,
)
from tillwatch.warehouse.layout import Warehouse

EDGE_CASE_TEXT = st.none() | st.text(
    st.sampled_from(list(' \t\r\n",;\\#0aЯ№\x00\x98\ufeff\ufffd\U0001f600'))
)


def cards(spark, *rows):
    return make_df(spark, [dict(zip(CARDS.names, row)) for row in rows], CARDS)


@pytest.mark.parametrize("charset", [UTF_8, WINDOWS_1251])
@settings(max_examples=4, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.tuples(EDGE_CASE_TEXT, EDGE_CASE_TEXT, st.none() | st.dates()),
        min_size=40,
        max_size=60,
    )
)
def test_extract_round_trips_arbitrary_text(spark, charset, rows):
    extract = CsvExtractTable(spark, new_work_folder(spark, "extract"), CARDS, charset)

    def round_trip(text):
        return text.encode(charset, "replace").decode(charset) if text else None

    expected = [
        (round_trip(card), round_trip(account), day, None)
        for card, account, day in rows
    ]
    assert_same_rows(collect_tuples(extract.replace(cards(spark, *rows))), expected)


def test_second_extract_replaces_first(spark, tmp_path):
    extract = CsvExtractTable(spark, str(tmp_path), CARDS)
    extract.replace(cards(spark, ["1"], ["2"]))
    assert collect_tuples(extract.replace(cards(spark, ["3"])).select("card_num")) == [
        ("3",)
    ]


def test_reads_externally_written_extract(spark, tmp_path):
    text = '007 ,"Иванов, ""мл.""",2024-01-02 00:00:00,\r\n008,,soon,2024-01-03\r\n'
    (tmp_path / "cards.csv").write_bytes(text.encode(WINDOWS_1251))
    assert collect_tuples(
        read_extract(spark, str(tmp_path / "cards.csv"), CARDS, WINDOWS_1251)
    ) == [
        ("007 ", 'Иванов, "мл."', date(2024, 1, 2), None),
        ("008", None, None, date(2024, 1, 3)),
    ]


def test_duplicate_key_leaves_all_snapshots_unchanged(spark, awkward_folder, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path))
    bank_tables = StagedTables(spark, awkward_folder).bank
    refresh_dimensions(warehouse, bank_tables)
    incoming_tables = {
        "bank_accounts": bank_tables["bank_accounts"].limit(1),
        "bank_cards": cards(spark, ["1"], ["1"], ["1 "]),
    }
    with pytest.raises(DuplicateKeyError, match="bank_cards has 1 repeated"):
        refresh_dimensions(warehouse, incoming_tables)

    for name in incoming_tables:
        assert_same_rows(
            collect_tuples(warehouse.bank[name].read()),
            collect_tuples(bank_tables[name]),
        )
    assert collect_tuples(
        get_duplicate_keys_table(warehouse.bank["bank_cards"]).read()
    ) == [("1", 2)]
    result_df = try_refresh_dimension(
        warehouse, "bank_cards", incoming_tables["bank_cards"].distinct()
    )
    assert collect_tuples(result_df) == [("bank_cards", 2, 0, True, 2)]


def test_sync_applies_changes_and_reinserts_deleted_card(spark, tmp_path):
    table = SnapshotTable(spark, str(tmp_path))
    old_date = date(2020, 1, 1)
    recent_date = date(2024, 1, 1)

    def sync(day, *rows):
        synced_df = sync_dimension_changes(
            table, cards(spark, *rows), date(2024, 1, day)
        )
        return {
            row.card_num: (row.account_num, row.sync_action)
            for row in synced_df.collect()
        }

    sync(1, ["same", "A", old_date], ["moved", "A", old_date], ["gone", "A", old_date])
    source_rows = [
        ["same", "A", old_date],
        ["moved", "B", old_date, recent_date],
        ["backdated", "C", old_date],
    ]
    assert sync(2, *source_rows) == {
        "same": ("A", "unchanged"),
        "moved": ("B", "updated"),
        "gone": ("A", "deleted"),
        "backdated": ("C", "inserted"),
    }
    third_sync = sync(3, *source_rows, ["gone", "D", old_date])
    assert (third_sync["moved"], third_sync["gone"]) == (
        ("B", "unchanged"),
        ("D", "inserted"),
    )

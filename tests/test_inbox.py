"""Tests for reading and loading the three file feeds. All file contents are synthetic."""

from __future__ import annotations

from datetime import date, datetime
from decimal import Decimal

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.helpers import (
    assert_same_rows,
    make_df,
    read_table,
    collect_tuples,
    session_settings,
    unpack_inbox,
    write_tables,
)
from tests.plain_loaders import read_inbox
from tillwatch.audits.inbox import audit_files
from tillwatch.audits.queries import inbox_file_audit
from tillwatch.functions.times import DEFAULT_RUN_TIME
from tillwatch.schemas import INBOX_FILES
from tillwatch.sources.inbox import BLACKLIST_FEED, FolderInbox, Inbox
from tillwatch.sources.tables import SnapshotTable
from tillwatch.sources.transaction_files import to_transactions
from tillwatch.streaming.deliveries import replay_feeds
from tillwatch.streaming.inbox import TransactionIngestJob, read_file_stream

DAY = date(2024, 1, 2)


def make_inbox(spark, files):
    rows = [
        {"path": path, "arrived_at": DEFAULT_RUN_TIME, "content": data}
        for path, data in files.items()
    ]
    return Inbox(make_df(spark, rows, INBOX_FILES))


@pytest.fixture(params=["awkward_folder", "sample_folder"])
def folder(request):
    return request.getfixturevalue(request.param)


def test_feed_files_require_exact_name_and_valid_date(spark):
    invalid_paths = [
        "transactions_02012024.txt.backup",
        "transactions_02012024.txt\n",
        "Transactions_02012024.txt",
        "transactions_02012024.xlsx",
        "transactions_29022023.txt",
        "transactions_01010000.txt",
        "~$terminals_02012024.xlsx",
        "terminals_02012024.xlsx/notes",
    ]
    inbox = make_inbox(
        spark,
        dict.fromkeys([*invalid_paths, "a_b/passport_blacklist_29022024.xlsx"], b"x"),
    )
    assert collect_tuples(inbox.delivered().select("feed", "batch_date")) == [
        (BLACKLIST_FEED, date(2024, 2, 29))
    ]


def test_malformed_lines_are_not_dropped(spark):
    noon = datetime(2024, 1, 2, 12)
    expected_by_line = {
        "007;2024-01-02 12:00:00;10,50; C1 ": ("007", noon, Decimal("10.50"), " C1 "),
        '2;2024-01-02 12:00:00.999;-0.005;"a;""b""";;;;surplus': (
            "2",
            noon,
            Decimal("-0.01"),
            'a;"b"',
        ),
        '#3;2024-01-02T12:00:00;99999999.995;""': ("#3", None, None, None),
        "4;2024-02-30 12:00:00;1e3;back\\slash": ("4", None, None, "back\\slash"),
        "5;2024-01-02 24:00:00; 7": ("5", None, None, None),
        "6;2023-03-12 02:30:00;99999999,994": (
            "6",
            datetime(2023, 3, 12, 2, 30),
            Decimal("99999999.99"),
            None,
        ),
        "7;;;" + "x" * 100_000: ("7", None, None, "x" * 100_000),
        " ": (" ", None, None, None),
        ";;;;;;": (None, None, None, None),
    }
    content = (
        "\r\n\n".join(["\ufeffany header", *expected_by_line]).encode() + b"\n\xff"
    )
    parsed_df = to_transactions(
        make_inbox(spark, {"transactions_02012024.txt": content}).transaction_records()
    )
    actual = collect_tuples(
        parsed_df.orderBy("row_no").select("trans_id", "trans_date", "amt", "card_num")
    )
    assert actual == [*expected_by_line.values(), ("\ufffd", None, None, None)]


def test_table_folder_and_stream_sources_parse_edge_cases_identically(spark, tmp_path):
    bulk_ids = [str(n) for n in range(10_000)]
    contents = {
        "a [1]": "\nafter an empty header\n   \r\n\r\n",
        "b": 'header\n"lone\rreturn";;1\nwide;;2' + ";x" * 21_000,
        "c": "\n".join(["header", *bulk_ids, ""]),
    }
    expected = ["after an empty header", "   ", "lone\rreturn", "wide", *bulk_ids]
    files = [
        {
            "path": f"{office}/transactions_02012024.txt",
            "arrived_at": DEFAULT_RUN_TIME,
            "content": text.encode(),
        }
        for office, text in contents.items()
    ]
    inbox_path = unpack_inbox(
        write_tables(tmp_path / "tables", inbox_files=files), tmp_path / "inbox"
    )
    files_df = make_df(spark, files, INBOX_FILES)

    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "8k"}):
        table_rows, folder_rows = (
            collect_tuples(
                source.transaction_records()
                .orderBy("row_no")
                .select("trans_id", "row_no")
            )
            for source in (Inbox(files_df), FolderInbox(spark, inbox_path))
        )
        stream_job = TransactionIngestJob(spark, f"{tmp_path}/watching")
        stream_job.start(read_file_stream(spark, inbox_path)).awaitTermination()
    assert (
        table_rows == folder_rows
        and [trans_id for trans_id, _ in folder_rows] == expected
    )
    assert "content" not in read_file_stream(spark, inbox_path).columns
    for ingested_df in (
        stream_job.result(),
        replay_feeds(
            TransactionIngestJob(spark, f"{tmp_path}/held"), [files_df.union(files_df)]
        ),
    ):
        assert sorted(row.trans_id for row in ingested_df.collect()) == sorted(expected)


def test_file_audit_matches_reference_loader(spark, folder, tmp_path):
    _, expected = read_inbox(read_table(folder, "inbox_files"))
    unparsable_table = SnapshotTable(spark, str(tmp_path))
    assert_same_rows(collect_tuples(inbox_file_audit(spark, folder)), expected)

    audit_files(
        Inbox(spark.read.parquet(f"{folder}/inbox_files.parquet")), unparsable_table
    )
    unparsable_count = sum(row[5] + row[6] for row in expected if row[3] == "ok")
    assert (
        unparsable_table.read().agg(F.sum("occurrences")).first()[0]
        == unparsable_count
        > 0
    )

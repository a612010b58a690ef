"""Tests for streaming behaviour beyond final results: late data, state eviction and failure recovery."""

from __future__ import annotations

from datetime import date, datetime
from functools import partial
from unittest.mock import patch

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import col, median

from tests.awkward_bank import BATCHES
from tests.helpers import (
    assert_matches_sql,
    make_df,
    collect_tuples,
    unpack_inbox,
    write_tables,
)
from tillwatch.functions.times import DEFAULT_RUN_TIME
from tillwatch.operators.frames import split_by_batch_range
from tillwatch.rules.holders import staged_inputs
from tillwatch.rules.settings import CITY_HOP, SEQUENCE_RULES, RuleConfig
from tillwatch.schemas import TRANSACTIONS
from tillwatch.sources.staged import StagedTables
from tillwatch.sources.tables import DailyTable
from tillwatch.streaming import sql
from tillwatch.streaming.alerts import (
    FraudReportJob,
    PassportAlertsJob,
    build_blacklist_alerts,
)
from tillwatch.streaming.deliveries import LandingZone, replay_feeds
from tillwatch.streaming.inbox import (
    BatchReadinessJob,
    TransactionIngestJob,
    read_file_stream,
)
from tillwatch.streaming.late_rows import (
    CardSessionsJob,
    TerminalRejectWindowsJob,
    SequenceAlertsJob,
)
from tillwatch.streaming.tables import TerminalUpsertJob, TransactionDeduplicationJob
from tillwatch.warehouse.redeliveries import merge_transactions
from tillwatch.warehouse.sql import LOAD_TRANSACTIONS, TRANSACTIONS_MERGE


def batch(spark, batch_day, *row_specs):
    """Build a single-card batch for a day in January 2024 from "id day time terminal result" strings."""
    rows = []
    for row_no, spec in enumerate(row_specs):
        trans_id, event_day, time, terminal, result = spec.split()
        rows.append(
            {
                "trans_id": trans_id,
                "trans_date": datetime.fromisoformat(f"2024-01-{event_day} {time}"),
                "card_num": "C",
                "oper_result": result,
                "terminal": terminal,
                "batch_date": date(2024, 1, batch_day),
                "row_no": row_no,
            }
        )
    return make_df(spark, rows, TRANSACTIONS)


def test_late_rows_add_and_retract_hits_and_old_state_is_evicted(spark, tmp_path):
    folder = write_tables(
        tmp_path / "tables",
        bank_clients=[{"client_id": "1"}],
        bank_accounts=[{"account_num": "1", "client": "1"}],
        bank_cards=[{"card_num": "C", "account_num": "1"}],
        terminal_snapshots=[
            {
                "terminal_id": city,
                "terminal_city": city,
                "batch_date": date(2024, 1, day),
                "row_no": ord(city),
            }
            for day in (2, 5, 20)
            for city in "AB"
        ],
    )
    job = SequenceAlertsJob(
        spark,
        f"{tmp_path}/job",
        lambda: staged_inputs(spark, folder),
        RuleConfig(SEQUENCE_RULES),
    )

    def collect_hits():
        return sorted(collect_tuples(job.result().select("trans_id", "event_type")))

    job.process(
        batch(
            spark,
            2,
            "a 01 23:50 A REJECT",
            "b 01 23:55 A REJECT",
            "d 02 00:05 B SUCCESS",
        )
    )
    assert collect_hits() == [("d", "city_hop")]
    job.process(
        batch(
            spark,
            5,
            "c 02 00:00 B REJECT",
            "stale 01 23:59 A SUCCESS",
            "early 06 00:00 A SUCCESS",
        )
    )
    assert collect_hits() == [("c", "city_hop"), ("d", "amount_guessing")]
    job.process(batch(spark, 20, "e 20 12:00 A SUCCESS"))
    assert collect_hits() == [("c", "city_hop"), ("d", "amount_guessing")]

    assert sorted(row.trans_id for row in job.set_aside.read().collect()) == [
        "early",
        "stale",
    ]
    assert [row.trans_id for row in job.recent.read().collect()] == ["e"]
    with pytest.raises(ValueError, match="delivered after"):
        job.process(batch(spark, 10, "f 10 12:00 A SUCCESS"))


def test_late_row_merges_sessions_across_midnight(spark, tmp_path):
    job = CardSessionsJob(spark, str(tmp_path))
    job.process(
        batch(
            spark,
            2,
            "a 01 23:41 A SUCCESS",
            "c 02 00:19 A REJECT",
            "d 02 00:39 A SUCCESS",
        )
    )
    assert job.result().count() == 3
    for _ in range(2):
        job.process(batch(spark, 5, "b 02 00:00 A REJECT"))
    assert sorted(collect_tuples(job.result().select("transactions", "rejects"))) == [
        (1, 0),
        (3, 2),
    ]


def test_row_at_max_lateness_updates_windows_from_previous_day(spark, tmp_path):
    job = TerminalRejectWindowsJob(spark, str(tmp_path))
    job.process(batch(spark, 1, "a 01 23:50 A REJECT", "b 01 23:59 A REJECT"))
    job.process(batch(spark, 4, "x 04 12:00 A SUCCESS"))
    job.process(batch(spark, 5, "c 02 00:00 A REJECT"))
    window_starts = sorted(row.window_start for row in job.result().collect())
    assert window_starts == [datetime(2024, 1, 1, 23, 45), datetime(2024, 1, 1, 23, 50)]


def test_recovers_from_crash_between_writes_without_loss_or_duplicates(
    spark, awkward_folder, tmp_path
):
    inputs = staged_inputs(spark, awkward_folder)
    landing_zone = LandingZone(spark, f"{tmp_path}/in", TRANSACTIONS)
    job = SequenceAlertsJob(
        spark,
        f"{tmp_path}/job",
        lambda: inputs,
        RuleConfig((CITY_HOP,)),
        DEFAULT_RUN_TIME,
    )
    first, second = split_by_batch_range(inputs.transactions, 2)
    landing_zone.deliver(first)
    job.start(landing_zone.stream()).awaitTermination()

    landing_zone.deliver(second)
    with patch.object(job.results, "replace", side_effect=OSError), pytest.raises(
        StreamingQueryException
    ):
        job.start(landing_zone.stream()).awaitTermination()
    job.start(landing_zone.stream()).awaitTermination()
    assert_matches_sql(job.result(), awkward_folder, sql.STREAM_CITY_HOP)


@pytest.mark.parametrize(
    "leader", [0, 1], ids=["transactions first", "blacklists first"]
)
def test_passport_alerts_are_independent_of_stream_arrival_order(
    spark, awkward_folder, tmp_path, leader
):
    inputs = staged_inputs(spark, awkward_folder)
    feeds = [[None, inputs.transactions], [None, inputs.blacklist]]
    feeds[leader].reverse()
    job = PassportAlertsJob(spark, str(tmp_path), lambda: inputs)
    assert_matches_sql(
        replay_feeds(job, *feeds), awkward_folder, sql.STREAM_PASSPORT_ALERTS
    )
    assert job.waiting["transactions"].days() == []


@pytest.mark.parametrize(
    ("job_type", "feed", "expected"),
    [
        (TransactionDeduplicationJob, "transactions", sql.STREAM_FIRST_DELIVERIES),
        (TerminalUpsertJob, "terminals", sql.STREAM_TERMINAL_UPSERT),
    ],
    ids=["first deliveries", "current terminals"],
)
def test_reprocessing_a_delivery_is_idempotent(
    spark, awkward_folder, tmp_path, job_type, feed, expected
):
    job = job_type(spark, str(tmp_path))
    first, second = split_by_batch_range(
        getattr(StagedTables(spark, awkward_folder), feed), 2
    )
    for delivery in (first, second, second):
        job.process(delivery)
    assert_matches_sql(job.result(), awkward_folder, expected)


def test_redelivered_files_are_released_and_ingested_once(
    spark, awkward_folder, tmp_path
):
    files_df = StagedTables(spark, awkward_folder).inbox_files
    released_df = replay_feeds(
        BatchReadinessJob(spark, f"{tmp_path}/gate"), [files_df, files_df]
    )
    assert_matches_sql(released_df, awkward_folder, sql.STREAM_BATCH_GATE)
    ingested_df = replay_feeds(
        TransactionIngestJob(spark, f"{tmp_path}/ingest"), [files_df, files_df]
    )
    assert_matches_sql(ingested_df.drop("path"), awkward_folder, LOAD_TRANSACTIONS)


def test_running_query_processes_deliveries_incrementally(
    spark, awkward_folder, tmp_path
):
    landing_zone = LandingZone(spark, f"{tmp_path}/in", TRANSACTIONS)
    job = CardSessionsJob(spark, f"{tmp_path}/job")
    query = job.start(landing_zone.stream(), every="100 milliseconds")
    try:
        for delivery in split_by_batch_range(
            StagedTables(spark, awkward_folder).transactions, 4
        ):
            landing_zone.deliver(delivery)
            query.processAllAvailable()
    finally:
        query.stop()
    assert_matches_sql(job.result(), awkward_folder, sql.STREAM_CARD_SESSIONS)


def test_file_stream_ingests_inbox_once_across_restarts(
    spark, awkward_folder, tmp_path
):
    inbox = unpack_inbox(awkward_folder, tmp_path / "inbox")
    job = TransactionIngestJob(spark, f"{tmp_path}/job")
    for _ in range(2):
        job.start(read_file_stream(spark, inbox)).awaitTermination()
    assert_matches_sql(job.result().drop("path"), awkward_folder, LOAD_TRANSACTIONS)


def split_batch_across_deliveries(transactions_df):
    """Split transactions into two deliveries at the median row number of the middle batch."""
    batch_date = col("batch_date")
    middle_batch = BATCHES[len(BATCHES) // 2]
    (median_row_no,) = (
        transactions_df.filter(batch_date == middle_batch).agg(median("row_no")).first()
    )
    is_first = (batch_date < middle_batch) | (
        (batch_date == middle_batch) & (col("row_no") < median_row_no)
    )
    return transactions_df.filter(is_first), transactions_df.filter(~is_first)


@pytest.mark.parametrize(
    ("start", "expected"),
    [
        (
            lambda spark, root, _: TransactionDeduplicationJob(spark, root),
            sql.STREAM_FIRST_DELIVERIES,
        ),
        (lambda spark, root, _: CardSessionsJob(spark, root), sql.STREAM_CARD_SESSIONS),
        (
            lambda spark, root, _: TerminalRejectWindowsJob(spark, root),
            sql.STREAM_TERMINAL_REJECT_WINDOWS,
        ),
        (
            partial(
                SequenceAlertsJob,
                rules=RuleConfig((CITY_HOP,)),
                run_time=DEFAULT_RUN_TIME,
            ),
            sql.STREAM_CITY_HOP,
        ),
        (partial(FraudReportJob, run_time=DEFAULT_RUN_TIME), sql.STREAM_FRAUD_REPORT),
    ],
    ids=["first deliveries", "sessions", "reject bursts", "sequence alerts", "report"],
)
def test_split_batch_is_processed_idempotently(
    spark, awkward_folder, tmp_path, start, expected
):
    inputs = staged_inputs(spark, awkward_folder)
    job, (first, second) = start(
        spark, str(tmp_path), lambda: inputs
    ), split_batch_across_deliveries(inputs.transactions)
    for delivery in (first, second, second, first):
        job.process(delivery)
    assert_matches_sql(job.result(), awkward_folder, expected)


def test_merge_handles_batch_split_across_deliveries(spark, awkward_folder, tmp_path):
    fact_table = DailyTable(spark, str(tmp_path))
    first, second = split_batch_across_deliveries(
        StagedTables(spark, awkward_folder).transactions
    )
    for delivery in (second, first, second):
        merge_transactions(fact_table, delivery)
    assert_matches_sql(fact_table.read(), awkward_folder, TRANSACTIONS_MERGE)


def test_merge_handles_full_batches_after_partial_batch(
    spark, awkward_folder, tmp_path
):
    fact_table = DailyTable(spark, str(tmp_path))
    full_df = StagedTables(spark, awkward_folder).transactions
    for delivery in (split_batch_across_deliveries(full_df)[0], full_df, full_df):
        merge_transactions(fact_table, delivery)
    assert_matches_sql(fact_table.read(), awkward_folder, TRANSACTIONS_MERGE)


def test_sessions_deduplicate_partial_batch_followed_by_full_batch(spark, tmp_path):
    job = CardSessionsJob(spark, str(tmp_path))
    full_df = batch(
        spark, 3, "a 03 12:00 A SUCCESS", "b 03 12:05 A REJECT", "c 03 12:10 A SUCCESS"
    )
    for delivery in (full_df.filter("row_no = 1"), full_df, full_df):
        job.process(delivery)
    assert collect_tuples(job.result().select("transactions", "rejects")) == [(3, 1)]


def test_partial_batch_rows_for_closed_days_are_quarantined_once(spark, tmp_path):
    job = CardSessionsJob(spark, str(tmp_path))
    job.process(batch(spark, 3, "a 03 12:00 A SUCCESS"))
    job.process(batch(spark, 6, "b 06 12:00 A SUCCESS"))
    for _ in range(2):
        job.process(
            batch(spark, 3, "open 03 12:05 A SUCCESS", "closed 02 12:00 A SUCCESS")
        )
    assert sorted(row.transactions for row in job.result().collect()) == [1, 2]
    assert [row.trans_id for row in job.set_aside.read().collect()] == ["closed"]


def test_rows_arriving_after_alerts_are_emitted_are_quarantined_once(
    spark, awkward_folder, tmp_path
):
    inputs = staged_inputs(spark, awkward_folder)
    first, second = split_batch_across_deliveries(inputs.transactions)
    job = PassportAlertsJob(spark, str(tmp_path), lambda: inputs)
    replay_feeds(job, [first, second, second], [inputs.blacklist, None, None])

    missed_alerts_df = build_blacklist_alerts(
        job.set_aside["transactions"].read(), inputs.blacklist, inputs.holders
    )
    assert len(job.set_aside["transactions"].days()) == 1
    assert_matches_sql(
        job.result().unionByName(missed_alerts_df),
        awkward_folder,
        sql.STREAM_PASSPORT_ALERTS,
    )

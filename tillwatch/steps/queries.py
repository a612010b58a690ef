"""Standalone queries for each step of the daily job, run against a folder of staged tables.

They call the same functions as the job itself, in the job's order: read, store, join, compare, report.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tillwatch.functions.text import full_name, strip_trailing_spaces
from tillwatch.functions.times import (
    DEFAULT_RUN_TIME,
    epoch_seconds,
    is_gap_under,
    span,
    utc_now,
)
from tillwatch.operators.frames import split_by_batch_range, union_by_name
from tillwatch.operators.joins import skew_safe_join
from tillwatch.operators.timelines import Timelines
from tillwatch.rules import documents
from tillwatch.rules.holders import join_client_accounts, staged_inputs
from tillwatch.rules.places import with_all_listings
from tillwatch.rules.queries import fraud_report
from tillwatch.rules.report import RUSSIAN_LABELS, format_report, with_labels
from tillwatch.rules.screening import find_hits, build_card_sequences
from tillwatch.rules.sequences import city_changed, succeeded_after_rejects
from tillwatch.rules.settings import AMOUNT_GUESSING, CITY_HOP, RuleConfig
from tillwatch.runtime import materialize, new_work_folder
from tillwatch.schemas import ACCOUNTS, CLIENTS, ROW_ID, TRANSACTIONS
from tillwatch.sources.extracts import WINDOWS_1251, to_delimited_lines
from tillwatch.sources.inbox import BLACKLIST_FEED, Inbox, list_batches
from tillwatch.sources.staged import StagedTables
from tillwatch.sources.tables import CsvExtractTable
from tillwatch.sources.transaction_files import FILE_FIELDS, cast_fields
from tillwatch.streaming.deliveries import replay_feeds
from tillwatch.streaming.inbox import TransactionIngestJob
from tillwatch.warehouse.dimensions import (
    extract_bank,
    refresh_bank,
    refresh_dimensions,
)
from tillwatch.warehouse.layout import Warehouse

TRACE_COLUMNS = (*ROW_ID, "trans_id", "trans_date", "card_num")


def _load_inbox(spark: SparkSession, folder: str) -> Inbox:
    return Inbox(StagedTables(spark, folder).inbox_files)


def _new_warehouse(spark: SparkSession) -> Warehouse:
    return Warehouse(spark, new_work_folder(spark, "warehouse"))


def _transactions_with_holders(
    spark: SparkSession,
    folder: str,
    condition: Column,
    *extra_cols: str,
    blacklist: bool = False,
) -> DataFrame:
    inputs = staged_inputs(spark, folder)
    holders_df = (
        documents.with_listings(inputs.holders, inputs.blacklist)
        if blacklist
        else inputs.holders
    )
    return (
        skew_safe_join(inputs.transactions, holders_df, ["card_num"])
        .filter(condition)
        .select(*TRACE_COLUMNS, "client_id", *extra_cols)
    )


def fn_batch_date(spark: SparkSession, folder: str) -> DataFrame:
    """Return the feed and batch date parsed from each inbox file name, if any."""
    return _load_inbox(spark, folder).files.select("path", "feed", "batch_date")


def next_batch(spark: SparkSession, folder: str) -> DataFrame:
    """Return the batch that an initial run would process, and whether it is complete."""
    return (
        list_batches(_load_inbox(spark, folder).files)
        .filter("is_next")
        .select("batch_date", "complete")
    )


def scan_transactions(spark: SparkSession, folder: str) -> DataFrame:
    """Return the source path and the raw string fields of each transaction, with columns in file order."""
    return (
        _load_inbox(spark, folder)
        .transaction_records(numbered=False)
        .select("path", *FILE_FIELDS)
    )


def project_by_position(spark: SparkSession, folder: str) -> DataFrame:
    """Return the raw string fields of each transaction, using the fact table's column names and order."""
    records_df = _load_inbox(spark, folder).transaction_records(numbered=False)
    return records_df.select(
        *(name for name in TRANSACTIONS.names if name in records_df.columns)
    )


def fn_coerce_types(spark: SparkSession, folder: str) -> DataFrame:
    """Return each record's parsed timestamp and amount, with the raw value wherever parsing failed."""
    typed_df = cast_fields(
        _load_inbox(spark, folder).transaction_records(numbered=False)
    )
    return typed_df.select(
        "path", "trans_id", "trans_date", "amt", "bad_date", "bad_amount"
    )


def ingest_once(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ingested rows after two runs over the same inbox. Each file is ingested exactly once."""
    files_df = StagedTables(spark, folder).inbox_files
    return replay_feeds(
        TransactionIngestJob(spark, new_work_folder(spark, "ingest")), [files_df, None]
    )


def surrogate_key(spark: SparkSession, folder: str) -> DataFrame:
    """Add a sequential ``id`` to the staged terminal snapshots, starting at 1 in each batch."""
    terminals_df = StagedTables(spark, folder).terminals
    numbered_df = Timelines.plan(terminals_df, "batch_date", ["row_no"]).number(
        terminals_df, "id"
    )
    return numbered_df.select("id", *terminals_df.columns)


def sink_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Write CSV extracts of the three bank tables and return their contents."""
    extracts = extract_bank(
        spark, StagedTables(spark, folder).bank, new_work_folder(spark, "extracts")
    )
    return union_by_name(to_delimited_lines(df, name) for name, df in extracts.items())


def scan_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Return the accounts read back from their CSV extract, before key validation."""
    return CsvExtractTable(spark, new_work_folder(spark, "extract"), ACCOUNTS).replace(
        StagedTables(spark, folder).accounts
    )


def scan_csv_encoded(spark: SparkSession, folder: str) -> DataFrame:
    """Return the clients read back from a Windows-1251 extract, before key validation."""
    extract = CsvExtractTable(
        spark, new_work_folder(spark, "extract"), CLIENTS, WINDOWS_1251
    )
    return extract.replace(StagedTables(spark, folder).clients)


def load_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """Refresh all three bank tables after a single key validation and return the stored rows."""
    warehouse = _new_warehouse(spark)
    refresh_dimensions(warehouse, StagedTables(spark, folder).bank)
    return union_by_name(
        to_delimited_lines(table.read(), name) for name, table in warehouse.bank.items()
    )


def fn_full_name(spark: SparkSession, folder: str) -> DataFrame:
    """Return each client's full name as it appears in the report."""
    name = full_name(col("last_name"), col("first_name"), col("patronymic"))
    return StagedTables(spark, folder).clients.select("client_id", name.alias("fio"))


def fn_trim_card(spark: SparkSession, folder: str) -> DataFrame:
    """Return each stored card number and the trimmed value used as the join key for transactions."""
    return StagedTables(spark, folder).cards.select(
        "card_num", strip_trailing_spaces(col("card_num")).alias("matched_as")
    )


def join_client_account(spark: SparkSession, folder: str) -> DataFrame:
    """Join each account to its client."""
    staged = StagedTables(spark, folder)
    return join_client_accounts(staged.clients, staged.accounts)


def join_account_card(spark: SparkSession, folder: str) -> DataFrame:
    """Join each card to its account and client, directly from the source tables."""
    return staged_inputs(spark, folder).holders


def materialize_table(spark: SparkSession, folder: str) -> DataFrame:
    """Return the cardholder table as the job stores it, built from the refreshed snapshots."""
    warehouse = _new_warehouse(spark)
    refresh_bank(warehouse, StagedTables(spark, folder).bank)
    return warehouse.cardholders.read()


def join_transaction_cardholder(spark: SparkSession, folder: str) -> DataFrame:
    """Join transactions to cardholders. Only matched transactions can be reported by the rules."""
    return _transactions_with_holders(spark, folder, lit(True), "account_num")


def semi_join_blacklist(spark: SparkSession, folder: str) -> DataFrame:
    """Return transactions whose cardholder's passport is on the blacklist for their batch."""
    return _transactions_with_holders(
        spark, folder, documents.passport_listed(), "passport_num", blacklist=True
    )


def filter_passport_expired(spark: SparkSession, folder: str) -> DataFrame:
    """Return transactions made after the cardholder's passport expired, with its expiry date."""
    return _transactions_with_holders(
        spark, folder, documents.passport_expired(), "passport_valid_to"
    )


def filter_passport_invalid(spark: SparkSession, folder: str) -> DataFrame:
    """Return transactions with a blacklisted or expired passport, without duplicates when both apply."""
    is_invalid = documents.passport_invalid(RuleConfig())
    return _transactions_with_holders(
        spark, folder, is_invalid, "passport_num", "passport_valid_to", blacklist=True
    )


def filter_account_expired(spark: SparkSession, folder: str) -> DataFrame:
    """Return transactions made after the account expired, with the account number and expiry date."""
    return _transactions_with_holders(
        spark, folder, documents.account_expired(), "account_num", "valid_to"
    )


def join_transaction_terminal(spark: SparkSession, folder: str) -> DataFrame:
    """Join each transaction to the city of every matching terminal record in the same batch."""
    staged = StagedTables(spark, folder)
    return with_all_listings(staged.transactions, staged.terminals).select(
        *TRACE_COLUMNS, "terminal", "terminal_city"
    )


def window_previous_location(spark: SparkSession, folder: str) -> DataFrame:
    """Return each transaction in a known city, with the card's previous city and timestamp."""
    sequences_df, _ = build_card_sequences(
        staged_inputs(spark, folder), RuleConfig((CITY_HOP,))
    )
    return sequences_df.filter(col("terminal_city").isNotNull()).select(
        *TRACE_COLUMNS, "terminal_city", "prev_city", "prev_date"
    )


def filter_city_changed(spark: SparkSession, folder: str) -> DataFrame:
    """Return transactions in a different city from the previous one, regardless of elapsed time."""
    return window_previous_location(spark, folder).filter(city_changed())


def filter_within_interval(spark: SparkSession, folder: str) -> DataFrame:
    """Return transactions within the city-hop interval of the previous one, regardless of location."""
    is_within_interval = is_gap_under(
        col("prev_date"), col("trans_date"), RuleConfig().city_hop_seconds
    )
    return window_previous_location(spark, folder).filter(is_within_interval)


def window_result_history(spark: SparkSession, folder: str) -> DataFrame:
    """Return each transaction with the card's three previous results, including unknown cards."""
    sequences_df, _ = build_card_sequences(
        staged_inputs(spark, folder), RuleConfig((AMOUNT_GUESSING,))
    )
    return sequences_df.select(
        *TRACE_COLUMNS, "oper_result", "result_1", "result_2", "result_3", "date_3"
    )


def filter_result_pattern(spark: SparkSession, folder: str) -> DataFrame:
    """Return successful transactions that follow three consecutive rejects, regardless of elapsed time."""
    return window_result_history(spark, folder).filter(
        succeeded_after_rejects(RuleConfig().guessing_rejects)
    )


def fn_epoch_seconds(spark: SparkSession, folder: str) -> DataFrame:
    """Return each transaction's timestamp in Unix epoch seconds."""
    seconds = epoch_seconds(col("trans_date")).alias("epoch_seconds")
    return StagedTables(spark, folder).transactions.select(*TRACE_COLUMNS, seconds)


def fn_shift_time(spark: SparkSession, folder: str) -> DataFrame:
    """Return the start of both sequence rules' lookback windows for each transaction."""
    event_time = col("trans_date")
    rules = RuleConfig()
    return StagedTables(spark, folder).transactions.select(
        *TRACE_COLUMNS,
        (event_time - span(rules.city_hop_seconds)).alias("city_hop_after"),
        (event_time - span(rules.guessing_seconds)).alias("guessing_after"),
    )


def fn_run_timestamp(
    spark: SparkSession, folder: str, run_time: datetime | None = DEFAULT_RUN_TIME
) -> DataFrame:
    """Return the report timestamp on each batch's hits: ``run_time`` for the whole run, or the current time if None."""
    report_df = format_report(
        find_hits(staged_inputs(spark, folder)), run_time or utc_now()
    )
    return report_df.select("batch_date", "report_dt").distinct()


def union_rule_hits(spark: SparkSession, folder: str) -> DataFrame:
    """Return the hits of all four rules, each with its source row, card and client."""
    return find_hits(staged_inputs(spark, folder)).select(
        *TRACE_COLUMNS, "client_id", "event_type"
    )


def project_report_row(spark: SparkSession, folder: str) -> DataFrame:
    """Format the hits of all four rules as report rows, without storing them."""
    return format_report(find_hits(staged_inputs(spark, folder)), DEFAULT_RUN_TIME)


def append_report(spark: SparkSession, folder: str) -> DataFrame:
    """Return the cumulative report after two runs. The second run must preserve the first run's rows."""
    report = _new_warehouse(spark).report
    for run_df in split_by_batch_range(
        materialize(project_report_row(spark, folder)), 2
    ):
        report.replace(run_df)
    return report.read()


def scan_report(spark: SparkSession, folder: str) -> DataFrame:
    """Return the stored report as consumers see it, with Russian rule labels."""
    return with_labels(fraud_report(spark, folder), RUSSIAN_LABELS)

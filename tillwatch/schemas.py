"""Explicit schemas. Avoiding inference keeps all-digit keys as strings and preserves leading zeros."""

from __future__ import annotations

from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

TEXT = StringType()
DATE = DateType()
TIMESTAMP = TimestampNTZType()
LONG = LongType()
DOUBLE = DoubleType()
AMOUNT = DecimalType(10, 2)
TOTAL = DecimalType(20, 2)


def schema_of(**columns: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


CLIENTS = schema_of(
    client_id=TEXT,
    last_name=TEXT,
    first_name=TEXT,
    patronymic=TEXT,
    date_of_birth=DATE,
    passport_num=TEXT,
    passport_valid_to=DATE,
    phone=TEXT,
    create_dt=DATE,
    update_dt=DATE,
)
ACCOUNTS = schema_of(
    account_num=TEXT, valid_to=DATE, client=TEXT, create_dt=DATE, update_dt=DATE
)
CARDS = schema_of(card_num=TEXT, account_num=TEXT, create_dt=DATE, update_dt=DATE)

# Ingested rows are keyed by (batch_date, row_no); trans_id may be null or duplicated.
TRANSACTIONS = schema_of(
    trans_id=TEXT,
    trans_date=TIMESTAMP,
    card_num=TEXT,
    oper_type=TEXT,
    amt=AMOUNT,
    oper_result=TEXT,
    terminal=TEXT,
    batch_date=DATE,
    row_no=LONG,
)
TERMINALS = schema_of(
    terminal_id=TEXT,
    terminal_type=TEXT,
    terminal_city=TEXT,
    terminal_address=TEXT,
    batch_date=DATE,
    row_no=LONG,
)
BLACKLIST = schema_of(passport_num=TEXT, entry_dt=DATE, batch_date=DATE)

REPORT = schema_of(
    event_dt=TIMESTAMP,
    passport=TEXT,
    fio=TEXT,
    phone=TEXT,
    event_type=TEXT,
    report_dt=TIMESTAMP,
    trans_id=TEXT,
    batch_date=DATE,
)

INBOX_FILES = schema_of(path=TEXT, arrived_at=TIMESTAMP, content=BinaryType())
VERDICTS = schema_of(
    verdict_id=LONG, trans_id=TEXT, decided_at=TIMESTAMP, is_fraud=BooleanType()
)

# Source tables in the bank's database. The first column of each is its primary key.
BANK_TABLES = {"bank_clients": CLIENTS, "bank_accounts": ACCOUNTS, "bank_cards": CARDS}

# Tables delivered in daily batches.
FEED_TABLES = {
    "card_transactions": TRANSACTIONS,
    "terminal_snapshots": TERMINALS,
    "passport_blacklist": BLACKLIST,
}

ROW_ID = ("batch_date", "row_no")
TERMINAL_DETAILS = ("terminal_type", "terminal_city", "terminal_address")

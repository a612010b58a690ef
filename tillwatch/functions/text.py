"""String helpers for names and card numbers, and parsers from raw text to typed columns."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import concat, date_add, lit, nullif, replace, rtrim, when

from tillwatch.schemas import AMOUNT, DATE, TIMESTAMP

# Accepted date, timestamp and amount formats. Spark's casts alone are much more permissive.
DAY_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\d\z"
TIME_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\d \d\d:\d\d:\d\d(\.\d+)?\z"
AMOUNT_PATTERN = r"\A-?\d+([.,]\d+)?\z"

# The date that corresponds to spreadsheet serial number 0.
SPREADSHEET_EPOCH = date(1899, 12, 30)


def full_name(last_name: Column, first_name: Column, patronymic: Column) -> Column:
    """Join the three name parts with spaces, returning null if any part is null."""
    return concat(last_name, lit(" "), first_name, lit(" "), patronymic)


def strip_trailing_spaces(card_num: Column) -> Column:
    """Strip the trailing spaces that pad a fixed-width card number. Tabs are preserved."""
    return rtrim(card_num)


def null_if_empty(text: Column) -> Column:
    return nullif(text, lit(""))


def parse_timestamp(text: Column) -> Column:
    """Parse ``yyyy-MM-dd HH:mm:ss``, truncating fractional seconds. Return null for invalid input."""
    return when(text.rlike(TIME_PATTERN), text.substr(1, 19).try_cast(TIMESTAMP))


def parse_date(text: Column) -> Column:
    """Parse a ``yyyy-MM-dd`` date. Return null for other formats and invalid dates."""
    return when(text.rlike(DAY_PATTERN), text.try_cast(DATE))


def parse_amount(text: Column) -> Column:
    """Parse an amount with a decimal point or comma to two places. Return null if malformed or on overflow."""
    normalized = replace(text, lit(","), lit("."))
    return when(text.rlike(AMOUNT_PATTERN), normalized.try_cast(AMOUNT))


def spreadsheet_serial_to_date(serial: Column) -> Column:
    """Convert a spreadsheet serial number to a date. Return null if it is out of range."""
    in_range = (serial >= 0) & (serial < (date.max - SPREADSHEET_EPOCH).days + 1)
    return when(in_range, date_add(lit(SPREADSHEET_EPOCH), serial.try_cast("int")))

"""Transaction outcome predicates and aggregate expressions shared across jobs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, date_diff, lit, to_date, when

from tillwatch.schemas import TOTAL

# The only recognized values of oper_result. Both are matched exactly.
SUCCESS = "SUCCESS"
REJECT = "REJECT"


def is_successful() -> Column:
    return col("oper_result") == SUCCESS


def rejected() -> Column:
    return col("oper_result") == REJECT


def successful_amount() -> Column:
    """Return the amount if the transaction succeeded, otherwise null."""
    return when(is_successful(), col("amt"))


def days_late() -> Column:
    """Return the days from transaction to batch date: negative for clock skew, null if the timestamp is missing."""
    return date_diff("batch_date", to_date("trans_date"))


def total(amount: Column | str) -> Column:
    """Sum the non-null amounts, returning 0 if there are none."""
    return coalesce(F.sum(amount), lit(0)).cast(TOTAL)


def is_true(condition: Column) -> Column:
    """Return ``condition`` with null coalesced to false."""
    return coalesce(condition, lit(False))

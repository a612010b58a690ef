"""Fraud report formatting and per-batch writes."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import date, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from tillwatch.functions.times import moment
from tillwatch.rules.holders import RuleInputs
from tillwatch.rules.screening import find_hits
from tillwatch.rules.settings import (
    ACCOUNT_EXPIRED,
    AMOUNT_GUESSING,
    CITY_HOP,
    PASSPORT_INVALID,
    RuleConfig,
)
from tillwatch.sources.tables import DailyTable

# Rule labels for Russian-language reports. The third intentionally starts with a Latin "c" for
# compatibility with existing downstream consumers.
RUSSIAN_LABELS = {
    PASSPORT_INVALID: "просроченный или заблокированный паспорт",
    ACCOUNT_EXPIRED: "недействующий договор",
    CITY_HOP: "cовершение операций в разных городах в течение одного часа",
    AMOUNT_GUESSING: "попытка подбора суммы",
}


def format_report(
    hits: DataFrame, run_time: datetime, *extra_cols: Column | str
) -> DataFrame:
    """Project rule hits onto the report schema, followed by any ``extra_cols``."""
    return hits.select(
        col("trans_date").alias("event_dt"),
        col("passport_num").alias("passport"),
        "fio",
        "phone",
        "event_type",
        moment(run_time).alias("report_dt"),
        "trans_id",
        "batch_date",
        *extra_cols,
    )


def with_labels(report: DataFrame, labels: Mapping[str, str]) -> DataFrame:
    """Replace the rule codes in ``event_type`` with display labels. The stored report keeps the codes."""
    return report.replace(dict(labels), subset=["event_type"])


def screen_batches(
    inputs: RuleInputs,
    batches: Sequence[date],
    run_time: datetime,
    rules: RuleConfig,
    *extra_cols: str,
) -> DataFrame:
    """Return the report rows for ``batches``, evaluating each batch independently."""
    if rules.across_batches:
        raise ValueError(
            "A report that is kept batch by batch cannot follow cards across batches."
        )
    return format_report(
        find_hits(inputs.of_batches(batches), rules), run_time, *extra_cols
    )


def replace_batches(
    report: DailyTable,
    inputs: RuleInputs,
    batches: Sequence[date],
    run_time: datetime,
    rules: RuleConfig = RuleConfig(),
) -> None:
    """Screen ``batches`` and overwrite their partitions in the report.

    A batch that now has no hits or no transactions is cleared. Other batches are left unchanged,
    and rerunning does not create duplicates.
    """
    report.replace(screen_batches(inputs, batches, run_time, rules), batches)

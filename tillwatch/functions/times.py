"""Date and wall-clock timestamp arithmetic. All results are independent of the session time zone."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date, datetime, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql.functions import date_diff, floor, get, lit, split, unix_seconds

from tillwatch.schemas import DATE, TIMESTAMP

HOUR_SECONDS = 3600
DAY_SECONDS = 24 * HOUR_SECONDS

# Sentinel end timestamp for a validity period that is still open.
OPEN_END_TIMESTAMP = datetime(2999, 12, 31, 23, 59, 59)

# A fixed default run time keeps the predefined queries reproducible.
DEFAULT_RUN_TIME = datetime(2024, 1, 4, 12, 30)


def utc_now() -> datetime:
    """Return the current UTC time in whole seconds. Each run calls this once so all rows share a timestamp."""
    return datetime.now(timezone.utc).replace(tzinfo=None, microsecond=0)


def moment(value: datetime) -> Column:
    """Return a wall-clock timestamp literal."""
    return lit(value.isoformat(sep=" ")).cast(TIMESTAMP)


def span(seconds: int) -> Column:
    """Return an interval literal, to add to a timestamp or compare with a timestamp difference."""
    return lit(seconds).cast("interval second")


def seconds_between(start: Column, end: Column) -> Column:
    """Return the number of whole seconds from ``start`` to ``end``."""
    return (end - start).cast("long")


def epoch_seconds(timestamp: Column) -> Column:
    """Return the number of whole seconds since the Unix epoch."""
    return seconds_between(moment(datetime(1970, 1, 1)), timestamp)


def to_utc_time(instant: Column) -> Column:
    """Convert a time-zone-aware timestamp to UTC wall-clock time."""
    return moment(datetime(1970, 1, 1)) + unix_seconds(instant).cast("interval second")


def time_bucket(timestamp: Column, seconds: int) -> Column:
    """Return the index of the epoch-aligned bucket of width ``seconds`` that contains ``timestamp``."""
    return floor(epoch_seconds(timestamp) / seconds)


def is_gap_under(start: Column, end: Column, seconds: int) -> Column:
    """Return true if ``end - start`` is strictly less than ``seconds``, or null if either timestamp is null."""
    return end - start < span(seconds)


def is_after_day_start(timestamp: Column, day: Column) -> Column:
    """Return true if ``timestamp`` is strictly after midnight at the start of ``day``."""
    return timestamp > day.cast(TIMESTAMP)


def date_range(start: date, end: date) -> list[date]:
    """Return every date from ``start`` to ``end``, inclusive."""
    return [start + timedelta(days=offset) for offset in range((end - start).days + 1)]


def map_days(day: Column, mapping: Mapping[date, date]) -> Column:
    """Map dates in constant time using an array with one entry per calendar day. Unmapped dates return null."""
    if not mapping:
        return lit(None).cast(DATE)
    targets_csv = ",".join(
        str(mapping.get(source, ""))
        for source in date_range(min(mapping), max(mapping))
    )
    lookup_array = split(lit(targets_csv), ",").try_cast("array<date>")
    return get(lookup_array, date_diff(day, lit(min(mapping))))

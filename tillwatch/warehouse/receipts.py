"""Idempotent ingestion: distinguish redelivered data from a new part of the same batch.

A part is the set of rows that one delivery adds to one batch. Its fingerprint and row number range are committed
atomically with the resulting rows, so a table's record of ingested parts stays accurate if the job is interrupted.
"""

from __future__ import annotations

import operator
from dataclasses import dataclass
from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count_if,
    lit,
    struct,
    to_json,
    when,
    xxhash64,
    zeroifnull,
)

from tillwatch.sources.tables import VersionedStore


@dataclass(frozen=True)
class PendingParts:
    """The ``rows`` and ``batches`` a table has not ingested yet, and the ``receipt`` metadata to commit with them."""

    rows: DataFrame
    batches: list[date]
    receipt: dict


def list_ingested_batches(table: VersionedStore) -> list[date]:
    """Return the sorted batch dates for which the table has ingested at least one part."""
    return sorted(map(date.fromisoformat, table.notes().get("parts", {})))


def _compute_fingerprint(df: DataFrame, condition: Column) -> Column:
    row_hash = xxhash64(to_json(struct(*sorted(df.columns)))).cast("decimal(28, 0)")
    return concat_ws(":", count_if(condition), F.sum(when(condition, row_hash)))


def find_pending_parts(table: VersionedStore, incoming_df: DataFrame) -> PendingParts:
    """Filter out the parts of ``incoming_df`` that the table has already ingested.

    A part is recognized only if it is redelivered in full, either alone or among rows outside its row number
    range, as when an office sends the start of a batch and later the whole batch. Any other row counts as new.
    """
    ingested_parts = table.notes().get("parts", {})
    batch_date = col("batch_date")
    row_no = zeroifnull("row_no") if "row_no" in incoming_df.columns else lit(0)
    incoming_parts = (
        incoming_df.groupBy(batch_date)
        .agg(_compute_fingerprint(incoming_df, lit(True)), F.min(row_no), F.max(row_no))
        .collect()
    )
    new_parts = {
        batch: part
        for batch, *part in incoming_parts
        if part not in ingested_parts.get(str(batch), [])
    }
    pending_df = incoming_df.filter(batch_date.isin(*new_parts))

    ingested_ranges = [
        (fingerprint, (batch_date == batch) & row_no.between(min_row_no, max_row_no))
        for batch in new_parts
        for fingerprint, min_row_no, max_row_no in ingested_parts.get(str(batch), [])
    ]
    incoming_fingerprints = (
        pending_df.agg(
            *(
                _compute_fingerprint(pending_df, in_range)
                for _, in_range in ingested_ranges
            )
        ).first()
        if ingested_ranges
        else ()
    )
    if duplicate_conditions := [
        in_range
        for (fingerprint, in_range), incoming_fingerprint in zip(
            ingested_ranges, incoming_fingerprints
        )
        if incoming_fingerprint == fingerprint
    ]:
        return find_pending_parts(
            table, pending_df.filter(~reduce(operator.or_, duplicate_conditions))
        )

    updated_parts = {
        str(batch): [*ingested_parts.get(str(batch), []), part]
        for batch, part in new_parts.items()
    }
    return PendingParts(
        pending_df, sorted(new_parts), {"parts": ingested_parts | updated_parts}
    )

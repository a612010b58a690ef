"""Transaction deduplication: rows that share a ``trans_id`` are deliveries of one transaction, and one is kept.

Deduplication uses aggregations, so partial aggregation shrinks hot keys before the shuffle. Rows with a
null id are grouped by their own row id, so they are neither merged nor skewed into one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, lit, struct, when

from tillwatch.operators.frames import distinct_days
from tillwatch.schemas import ROW_ID, TRANSACTIONS
from tillwatch.sources.tables import DailyTable
from tillwatch.warehouse.receipts import find_pending_parts

PAYLOAD_COLUMNS = (
    "trans_date",
    "card_num",
    "oper_type",
    "amt",
    "oper_result",
    "terminal",
)


def _group_by_transaction(df: DataFrame) -> GroupedData:
    has_null_id = col("trans_id").isNull()
    return df.groupBy("trans_id", *(when(has_null_id, col(name)) for name in ROW_ID))


def _build_delivery_struct(payload_columns: Sequence[str] = PAYLOAD_COLUMNS) -> Column:
    """Pack a row into a struct that sorts by arrival order."""
    return struct(*ROW_ID, *payload_columns)


def _deduplicate_transactions(
    transactions_df: DataFrame, agg_expr: Column
) -> DataFrame:
    deduplicated_df = (
        _group_by_transaction(transactions_df)
        .agg(agg_expr.alias("kept"))
        .select("trans_id", "kept.*")
    )
    return deduplicated_df.select(
        *(name for name in TRANSACTIONS.names if name in deduplicated_df.columns)
    )


def first_deliveries(transactions_df: DataFrame) -> DataFrame:
    """Return the first delivered record for each transaction."""
    return _deduplicate_transactions(transactions_df, F.min(_build_delivery_struct()))


def get_latest_transactions(
    transactions_df: DataFrame, without: Sequence[str] = ()
) -> DataFrame:
    """Return the latest record for each transaction, including any corrections.

    Spark shuffles all payload columns, even those unused downstream, unless they are excluded via ``without``.
    """
    return _deduplicate_transactions(
        transactions_df,
        F.max(
            _build_delivery_struct(
                [name for name in PAYLOAD_COLUMNS if name not in without]
            )
        ),
    )


def filter_by_id_range(stored_df: DataFrame, incoming_df: DataFrame) -> DataFrame:
    """Filter stored rows to the ``trans_id`` range of ``incoming_df``. Ids increase roughly with time, so
    predicate pushdown on Parquet min/max statistics skips most of a long history."""
    min_id, max_id = incoming_df.agg(F.min("trans_id"), F.max("trans_id")).first()
    return stored_df.filter(col("trans_id").between(lit(min_id), lit(max_id)))


def _aggregate_deliveries(deliveries_df: DataFrame) -> DataFrame:
    """Aggregate to one row per transaction. Associative and commutative, so the input may include earlier results."""
    payload = struct(*PAYLOAD_COLUMNS)
    return (
        _group_by_transaction(deliveries_df)
        .agg(
            F.max(_build_delivery_struct()).alias("kept"),
            F.sum("deliveries").alias("deliveries"),
            F.min("first_batch").alias("first_batch"),
            (bool_or("corrected") | (F.min(payload) != F.max(payload))).alias(
                "corrected"
            ),
        )
        .select("*", "kept.*")
        .select(*deliveries_df.columns)
    )


def merge_transactions(fact_table: DailyTable, transactions_df: DataFrame) -> None:
    """Upsert full or partial batches, in any order, into a table of the latest record for each transaction.

    Only partitions that receive rows or contain a redelivered id are rewritten. The record of merged
    parts is committed with the rows, so the merge is idempotent.
    """
    pending = find_pending_parts(fact_table, transactions_df)
    if fact_table.exists() and not pending.batches:
        return

    deliveries_df = pending.rows.select(
        *TRANSACTIONS.names,
        lit(1).cast("long").alias("deliveries"),
        col("batch_date").alias("first_batch"),
        lit(False).alias("corrected"),
    )
    affected_days = []
    if fact_table.exists():
        stored_ids_df = filter_by_id_range(fact_table.read(), deliveries_df).select(
            "trans_id", "batch_date"
        )
        affected_days = pending.batches + distinct_days(
            stored_ids_df.join(deliveries_df.select("trans_id").distinct(), "trans_id")
        )
        deliveries_df = deliveries_df.unionByName(fact_table.read(affected_days))
    fact_table.replace(
        _aggregate_deliveries(deliveries_df), affected_days, pending.receipt
    )

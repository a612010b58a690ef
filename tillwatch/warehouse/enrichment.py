"""Denormalized transaction views for analysts. Unlike the rules, they keep every row exactly once."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    lit,
    struct,
    to_date,
    unix_date,
)

from tillwatch.operators.frames import union_by_name
from tillwatch.operators.joins import skew_safe_join
from tillwatch.rules import documents
from tillwatch.rules.holders import RuleInputs
from tillwatch.rules.places import LISTING_KEY, get_latest_listings, with_latest_listing
from tillwatch.schemas import ROW_ID, TRANSACTIONS
from tillwatch.sources.tables import DailyTable

ROWS_PER_WRITER = 1_000_000
MIN_ROWS_PER_FILE = 20_000


def enrich_transactions(inputs: RuleInputs) -> DataFrame:
    """Add cardholder details, terminal details and document status flags to each transaction."""
    holder_struct = struct(
        "client_id",
        "account_num",
        "fio",
        "passport_num",
        "passport_valid_to",
        "valid_to",
    )
    holders_df = (
        inputs.holders.groupBy("card_num")
        .agg(F.min(holder_struct).alias("one"))
        .select("card_num", "one.*")
    )
    with_terminal_df = with_latest_listing(
        inputs.transactions,
        inputs.terminals,
        "terminal_type",
        "terminal_city",
        how="left",
    )
    return skew_safe_join(
        with_terminal_df,
        documents.with_listings(holders_df, inputs.blacklist),
        ["card_num"],
        "left",
    ).select(
        *TRANSACTIONS.names,
        "client_id",
        "account_num",
        "fio",
        "terminal_type",
        "terminal_city",
        documents.passport_listed().alias("passport_listed"),
        documents.passport_expired().alias("passport_expired"),
        documents.account_expired().alias("account_expired"),
    )


def write_enriched_transactions(table: DailyTable, inputs: RuleInputs) -> None:
    """Overwrite the partitions of ``table`` covered by ``inputs`` with their enriched transactions.

    Repartitioning the wide rows by day costs more than all the joins, so each task writes one file per
    day from its own rows, unless there are so many days that this would produce small files.
    """
    row_count, day_count = inputs.transactions.agg(
        count("*"), count_distinct("batch_date")
    ).first()
    enriched_df = enrich_transactions(inputs)
    should_compact = day_count * MIN_ROWS_PER_FILE > ROWS_PER_WRITER
    if not should_compact:
        enriched_df = enriched_df.coalesce(row_count // ROWS_PER_WRITER + 1)
    # Cardholder columns make up most of a row and compress well when rows are sorted by card.
    table.replace(
        enriched_df.sortWithinPartitions("batch_date", "card_num"),
        compact=should_compact,
    )


def join_terminals_as_of(
    transactions_df: DataFrame, terminals_df: DataFrame
) -> DataFrame:
    """Join each transaction to its terminal's latest listing as of the transaction date, and to the city
    listed in its own batch. The two differ for late-arriving rows and for delisted terminals.

    The as-of lookup runs once per terminal, batch and day, by unioning those keys with the listings and
    forward-filling over a window. The result is joined back to the transactions in a single equi-join.
    """
    listings_df = get_latest_listings(terminals_df, "terminal_city", "terminal_address")
    listing_struct = struct("batch_date", "terminal_city", "terminal_address").alias(
        "listing"
    )

    # Map null timestamps to a sentinel that sorts before every listing, to avoid a null-safe join key.
    day_no = coalesce(unix_date(to_date("trans_date")), lit(-(2**31)))
    dated_transactions_df = transactions_df.withColumn("day_no", day_no)
    lookup_keys_df = (
        dated_transactions_df.filter(col("terminal").isNotNull())
        .select(*LISTING_KEY, "day_no")
        .distinct()
    )
    dated_listings_df = listings_df.select(
        "terminal", unix_date("batch_date").alias("day_no"), listing_struct
    )
    as_of_window = Window.partitionBy("terminal").orderBy("day_no")
    as_of_lookup_df = (
        union_by_name([lookup_keys_df, dated_listings_df])
        .withColumn("listing", F.max("listing").over(as_of_window))
        .filter(col("batch_date").isNotNull())
        .join(
            listings_df.select(
                *LISTING_KEY, col("terminal_city").alias("city_in_batch")
            ),
            list(LISTING_KEY),
            "left",
        )
    )
    return skew_safe_join(
        dated_transactions_df, as_of_lookup_df, [*LISTING_KEY, "day_no"], "left"
    ).select(
        *ROW_ID,
        "trans_id",
        "trans_date",
        "terminal",
        col("listing.batch_date").alias("listed_on"),
        col("listing.terminal_city").alias("city_then"),
        col("listing.terminal_address").alias("address_then"),
        "city_in_batch",
    )

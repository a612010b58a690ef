"""Referential integrity and key uniqueness checks."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from tillwatch.functions.text import strip_trailing_spaces
from tillwatch.operators.frames import union_by_name
from tillwatch.operators.joins import count_by
from tillwatch.sources.staged import StagedTables


def find_unmatched_keys(
    child_df: DataFrame, parent_df: DataFrame, key_cols: Sequence[str]
) -> DataFrame:
    """Return child keys with no matching parent, including nulls, and their ``child_rows`` counts,
    per batch if ``child_df`` has a ``batch_date`` column.

    ``parent_df`` holds the key columns in the same order, under any names. Both sides are reduced to one row
    per key before the join. A left join is used because Spark would push an anti join below the aggregation.
    """
    parent_keys_df = parent_df.toDF(*key_cols).distinct().withColumn("known", lit(True))
    group_cols = [
        name for name in child_df.columns if name in key_cols or name == "batch_date"
    ]
    counts_df = count_by(child_df, group_cols, "child_rows").join(
        parent_keys_df, list(key_cols), "left"
    )
    return counts_df.filter(col("known").isNull()).drop("known")


def _select_card_numbers(cards_df: DataFrame) -> DataFrame:
    return cards_df.select(strip_trailing_spaces(col("card_num")).alias("card_num"))


def find_orphans(staged: StagedTables) -> DataFrame:
    """Return the values that violate the warehouse's four foreign keys, with affected row counts."""
    terminal_keys_df = staged.terminals.select("terminal_id", "batch_date")
    relations = {
        "account_client": (
            staged.accounts,
            staged.clients.select("client_id"),
            ["client"],
        ),
        "card_account": (
            staged.cards,
            staged.accounts.select("account_num"),
            ["account_num"],
        ),
        "transaction_card": (
            staged.transactions,
            _select_card_numbers(staged.cards),
            ["card_num"],
        ),
        "transaction_terminal": (
            staged.transactions,
            terminal_keys_df,
            ["terminal", "batch_date"],
        ),
    }
    orphans_df = union_by_name(
        find_unmatched_keys(
            child_df.dropna(subset=key_cols), parent_df, key_cols
        ).withColumns({"relation": lit(relation), "missing_key": col(key_cols[0])})
        for relation, (child_df, parent_df, key_cols) in relations.items()
    )
    return orphans_df.select("relation", "missing_key", "batch_date", "child_rows")


def find_duplicate_keys(staged: StagedTables) -> DataFrame:
    """Return duplicate natural keys, checked per batch for terminals and the blacklist, otherwise per table."""
    checks = {
        "client_id": (staged.clients, ["client_id"]),
        "client_passport": (staged.clients, ["passport_num"]),
        "account_num": (staged.accounts, ["account_num"]),
        "card_num": (_select_card_numbers(staged.cards), ["card_num"]),
        "trans_id": (staged.transactions, ["trans_id"]),
        "terminal_id": (staged.terminals, ["terminal_id", "batch_date"]),
        "blacklist_passport": (staged.blacklist, ["passport_num", "batch_date"]),
    }
    counts_df = union_by_name(
        count_by(df.dropna(subset=key_cols), key_cols, "row_count").withColumns(
            {"check_name": lit(check_name), "key_value": col(key_cols[0])}
        )
        for check_name, (df, key_cols) in checks.items()
    )
    return counts_df.filter(col("row_count") > 1).select(
        "check_name", "batch_date", "key_value", "row_count"
    )

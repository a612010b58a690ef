"""The cardholder table and the other input tables for the fraud rules."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tillwatch.functions.text import full_name, strip_trailing_spaces
from tillwatch.operators.joins import skew_safe_join
from tillwatch.sources.staged import StagedTables


def join_client_accounts(clients: DataFrame, accounts: DataFrame) -> DataFrame:
    """Join accounts to their clients, dropping accounts with no matching client."""
    client_details = clients.select(
        "client_id",
        full_name(col("last_name"), col("first_name"), col("patronymic")).alias("fio"),
        "phone",
        "passport_num",
        "passport_valid_to",
    )
    contracts = accounts.select(
        col("client").alias("client_id"),
        "account_num",
        "valid_to",
        col("create_dt").alias("acc_create_dt"),
        col("update_dt").alias("acc_update_dt"),
    )
    return skew_safe_join(contracts, client_details, ["client_id"]).select(
        *client_details.columns, *contracts.columns[1:]
    )


def build_cardholders(
    clients: DataFrame, accounts: DataFrame, cards: DataFrame
) -> DataFrame:
    """Join cards to their accounts and clients, stripping trailing spaces from card numbers.

    Cards that differ only in padding are not deduplicated, so ``card_num`` is not a unique key.
    """
    client_accounts = join_client_accounts(clients, accounts)
    card_details = cards.select(
        "account_num",
        strip_trailing_spaces(col("card_num")).alias("card_num"),
        col("create_dt").alias("card_create_dt"),
        col("update_dt").alias("card_update_dt"),
    )
    return skew_safe_join(card_details, client_accounts, ["account_num"]).select(
        *client_accounts.columns, *card_details.columns[1:]
    )


@dataclass(frozen=True)
class RuleInputs:
    """Transactions, cardholders, and the per-batch terminal and blacklist snapshots."""

    transactions: DataFrame
    holders: DataFrame
    terminals: DataFrame
    blacklist: DataFrame

    def of_batches(self, batches: Iterable[date]) -> RuleInputs:
        """Return a copy with the transactions, terminals and blacklist filtered to ``batches``."""
        batch_filter = col("batch_date").isin(*batches)
        return RuleInputs(
            self.transactions.filter(batch_filter),
            self.holders,
            self.terminals.filter(batch_filter),
            self.blacklist.filter(batch_filter),
        )


def staged_inputs(spark: SparkSession, folder: str) -> RuleInputs:
    """Load the rule inputs from a folder of staged tables."""
    staged = StagedTables(spark, folder)
    holders = build_cardholders(staged.clients, staged.accounts, staged.cards)
    return RuleInputs(staged.transactions, holders, staged.terminals, staged.blacklist)

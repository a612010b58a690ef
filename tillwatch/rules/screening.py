"""Apply any set of rules in a single pass over the transactions.

Running all four rules shuffles the transactions once by card, and both sequence rules and the cardholder
join reuse that partitioning. The city lookup adds a shuffle only if the terminal table is too large to
broadcast. A count and a sample first detect skewed cards. If there are any, an extra pass over only their
rows collects the boundary rows of their slices.
"""

from __future__ import annotations

import operator
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, bool_or, col, explode, lit, when

from tillwatch.operators.joins import skew_safe_join
from tillwatch.rules import documents
from tillwatch.rules.holders import RuleInputs
from tillwatch.rules.sequences import CardSequences, is_amount_guessing, is_city_hop
from tillwatch.rules.settings import (
    ACCOUNT_EXPIRED,
    AMOUNT_GUESSING,
    CITY_HOP,
    PASSPORT_INVALID,
    SEQUENCE_RULES,
    RuleConfig,
)
from tillwatch.runtime import materialize
from tillwatch.schemas import ROW_ID


def build_card_sequences(
    inputs: RuleInputs, rules: RuleConfig
) -> tuple[DataFrame, CardSequences]:
    """Return the transactions with lag columns for the enabled sequence rules, and their ``CardSequences``."""
    sequences = CardSequences(inputs.transactions, rules.across_batches)
    lagged_df = sequences.follow(
        attempts=rules.guessing_rejects if AMOUNT_GUESSING in rules.enabled else 0,
        terminals=inputs.terminals if CITY_HOP in rules.enabled else None,
    )
    return lagged_df, sequences


def _with_evidence(inputs: RuleInputs, rules: RuleConfig) -> DataFrame:
    holders = inputs.holders
    if PASSPORT_INVALID in rules.enabled:
        join_blacklist = (
            documents.with_dated_listings
            if rules.listed_from_entry
            else documents.with_listings
        )
        holders = join_blacklist(holders, inputs.blacklist)
    if not set(SEQUENCE_RULES) & set(rules.enabled):
        # Few cardholders are suspect. Once their size is known, Spark can often broadcast them and avoid a shuffle.
        suspects = materialize(
            documents.filter_suspect_holders(holders, inputs.transactions, rules),
            "at-fault",
        )
        return skew_safe_join(inputs.transactions, suspects, ["card_num"])
    lagged_df, sequences = build_card_sequences(inputs, rules)
    return sequences.cards.join(lagged_df, holders)


def _rule_conditions(rules: RuleConfig) -> dict[str, Column]:
    is_first_copy = col("is_first_copy") if CITY_HOP in rules.enabled else lit(True)
    conditions = {
        PASSPORT_INVALID: is_first_copy & documents.passport_invalid(rules),
        ACCOUNT_EXPIRED: is_first_copy & documents.account_expired(),
        CITY_HOP: is_city_hop(rules),
        AMOUNT_GUESSING: is_first_copy & is_amount_guessing(rules),
    }
    return {rule: conditions[rule] for rule in rules.enabled}


def find_hits(inputs: RuleInputs, rules: RuleConfig = RuleConfig()) -> DataFrame:
    """Return one row per transaction, cardholder and triggered rule, with the rule code in ``event_type``.

    Each hit has all transaction and cardholder columns, plus the lag columns of the enabled
    sequence rules. With column pruning, Spark reads and shuffles only those used downstream.
    Transactions on unknown cards produce no hits.
    """
    conditions = _rule_conditions(rules)
    triggered_rules = array(
        *(when(condition, rule) for rule, condition in conditions.items())
    )
    return (
        _with_evidence(inputs, rules)
        .filter(reduce(operator.or_, conditions.values()))
        .withColumn("event_type", explode(triggered_rules))
        .filter(col("event_type").isNotNull())
    )


def flagged_transactions(
    inputs: RuleInputs, *columns: str, rules: RuleConfig = RuleConfig()
) -> DataFrame:
    """Return one row per flagged transaction: its row ID, ``columns`` and a flag named after each enabled rule."""
    flags = (bool_or(col("event_type") == rule).alias(rule) for rule in rules.enabled)
    return find_hits(inputs, rules).groupBy(*ROW_ID, *columns).agg(*flags)

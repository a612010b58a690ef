"""Discovery of short, interpretable rules for confirmed fraud that the four existing rules miss.

Rules are found by sequential covering: select the best combination of conditions, remove the
examples it covers, and repeat. Examples are pre-aggregated by the conditions they meet, so the
search reads one row per pattern regardless of the number of verdicts. Patterns and rules are both
bitmasks over the list of conditions.
"""

from __future__ import annotations

import math
from itertools import combinations
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    coalesce,
    col,
    count,
    count_if,
    explode,
    get,
    greatest,
    lit,
    percentile,
    sqrt,
    try_divide,
    when,
)

from tillwatch.operators.frames import union_by_name
from tillwatch.rules.settings import ALL_RULES
from tillwatch.runtime import materialize

AMOUNT_QUANTILES = (0.5, 0.75, 0.9)


class Condition(NamedTuple):
    """A threshold condition, ``feature >= least``, with ``phrase`` as its human-readable description."""

    phrase: str
    feature: str
    least: float


RELATIVE_CONDITIONS = (
    Condition("made at night", "at_night", 1),
    Condition("rejected", "is_rejected", 1),
    *(
        Condition(
            f"amount at least {n} times the card's usual",
            "log_amount_over_usual",
            math.log(n),
        )
        for n in (2, 4)
    ),
    *(
        Condition(
            f"day at least {n} times as busy as usual",
            "log_day_over_usual",
            math.log(n),
        )
        for n in (2, 3)
    ),
    Condition(
        "a third or more of the day's transactions rejected", "day_reject_share", 1 / 3
    ),
    Condition(
        "a new terminal for every other transaction of the day",
        "day_new_terminal_share",
        0.5,
    ),
    Condition(
        "a new terminal for each transaction of the day", "day_new_terminal_share", 1
    ),
    Condition(
        "more cities that day than usual", "log_cities_over_usual", math.log(1.5)
    ),
)


def _build_amount_conditions(examples: DataFrame) -> list[Condition]:
    """Derive thresholds from the amount quantiles, to two significant digits, so that no currency is assumed.

    The exact percentile keeps a counter per distinct value; rounding limits these to a few thousand.
    """
    (quantiles,) = examples.agg(
        percentile(F.round("log_amount", 2), list(AMOUNT_QUANTILES))
    ).first()
    thresholds = sorted(
        {int(float(f"{math.expm1(quantile):.2g}")) for quantile in quantiles or []}
        - {0}
    )
    return [
        Condition(
            f"amount of {amount} or more", "log_amount", math.log1p(amount - 0.005)
        )
        for amount in thresholds
    ]


def _count_condition_patterns(
    examples: DataFrame, conditions: list[Condition], split: str
) -> DataFrame:
    bits = (
        when(col(c.feature) >= c.least, 1 << bit).otherwise(0)
        for bit, c in enumerate(conditions)
    )
    return examples.groupBy(sum(bits, lit(0)).alias("met")).agg(
        count("*").alias(f"{split}_cases"), count_if("is_fraud").alias(f"{split}_fraud")
    )


def _build_candidate_rules(conditions: list[Condition], max_conditions: int) -> Column:
    """Return an array of the bitmasks of all rules that use each feature at most once.

    The array is parsed from one string literal, which is much faster to build than hundreds of literals.
    """
    rules = (
        sum(1 << bit for bit in bits)
        for size in range(1, max_conditions + 1)
        for bits in combinations(range(len(conditions)), size)
        if len({conditions[bit].feature for bit in bits}) == size
    )
    return F.split(lit(" ".join(map(str, rules))), " ").cast("array<int>")


def _matches_rule(rule: Column | int) -> Column:
    return col("met").bitwiseAND(rule) == rule


def _wilson_lower_bound(fraud: Column, cases: Column, z: float = 1.96) -> Column:
    """Return the lower bound of the Wilson interval for precision, which penalises rules with low support."""
    margin = z * sqrt(fraud / cases * (cases - fraud) + z * z / 4)
    return (fraud + z * z / 2 - margin) / (cases + z * z)


def discover_rules(
    training: DataFrame,
    holdout: DataFrame,
    max_rules: int = 5,
    max_conditions: int = 3,
    min_precision: float = 0.6,
) -> DataFrame:
    """Learn an ordered rule list from ``training`` and evaluate each rule on ``training`` and ``holdout``.

    Among candidates whose Wilson lower bound reaches ``min_precision``, the best maximises true
    positives minus false positives. Each case is attributed to the first rule that covers it, so recall
    is additive. Recall is measured against the confirmed fraud that the existing rules miss.
    """
    is_unflagged = greatest(*ALL_RULES) == 0
    splits = {
        "training": materialize(training.filter(is_unflagged), "examples"),
        "held_out": holdout.filter(is_unflagged),
    }
    conditions = [*RELATIVE_CONDITIONS, *_build_amount_conditions(splits["training"])]
    counts = union_by_name(
        _count_condition_patterns(examples, conditions, split)
        for split, examples in splits.items()
    )
    patterns = materialize(counts.fillna(0), "patterns")

    fraud, cases = col("fraud"), col("cases")
    uncovered = patterns.filter(col("training_cases") > 0)
    rules = {}
    while len(rules) < max_rules:
        best = (
            uncovered.withColumn(
                "rule", explode(_build_candidate_rules(conditions, max_conditions))
            )
            .filter(_matches_rule(col("rule")))
            .groupBy("rule")
            .agg(
                F.sum("training_fraud").alias("fraud"),
                F.sum("training_cases").alias("cases"),
            )
            .filter(_wilson_lower_bound(fraud, cases) >= min_precision)
            .orderBy((fraud - (cases - fraud)).desc(), bit_count("rule"), "rule")
            .first()
        )
        if best is None:
            break
        rules[best.rule] = " and ".join(
            c.phrase for bit, c in enumerate(conditions) if best.rule >> bit & 1
        )
        uncovered = uncovered.filter(~_matches_rule(best.rule))
    return _summarise_rules(patterns, rules)


def _summarise_rules(patterns: DataFrame, rules: dict[int, str]) -> DataFrame:
    """Compute each rule's case counts, precision and recall on both splits.

    Uncovered patterns get ``rule_no`` 0, so the global window over these few rows includes all fraud.
    """
    first_match = coalesce(
        *(when(_matches_rule(rule), rule_no) for rule_no, rule in enumerate(rules, 1)),
        lit(0),
    )
    totals = patterns.groupBy(first_match.alias("rule_no")).agg(
        *(F.sum(name).alias(name) for name in patterns.columns if name != "met")
    )
    metrics = []
    for split in ("training", "held_out"):
        cases = col(f"{split}_cases")
        fraud = col(f"{split}_fraud")
        precision = try_divide(fraud, cases).alias(f"{split}_precision")
        recall = try_divide(fraud, F.sum(fraud).over(Window.partitionBy())).alias(
            f"{split}_recall"
        )
        metrics += [cases, fraud, precision, recall]
    description = get(lit(["", *rules.values()]), "rule_no")
    summary = totals.select("rule_no", description.alias("rule"), *metrics)
    return summary.filter(col("rule_no") > 0).orderBy("rule_no")

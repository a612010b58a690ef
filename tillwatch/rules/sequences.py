"""City hop and amount guessing rules, which compare a transaction with previous ones on the same card."""

from __future__ import annotations

import operator
from functools import reduce
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, posexplode_outer

from tillwatch.functions.measures import REJECT, is_true, is_successful
from tillwatch.functions.times import is_gap_under
from tillwatch.operators.cuts import Transform
from tillwatch.operators.timelines import Timelines
from tillwatch.rules.places import make_listed_cities_transform
from tillwatch.rules.settings import RuleConfig


class CardSequences:
    """Each card's transactions in time order, within a batch or across all batches.

    Ties are broken by ``trans_id``, then by the column the rule compares, then by ingestion order,
    so results do not depend on the order of input files or rows.
    """

    def __init__(self, transactions: DataFrame, across_batches: bool = False):
        self.transactions = transactions.filter(col("card_num").isNotNull())
        self.scope = () if across_batches else ("batch_date",)
        self.delivery = ("batch_date", "row_no") if across_batches else ("row_no",)
        self.cards = Timelines.plan(
            transactions, "card_num", [*self.scope, "trans_date", "trans_id"]
        )

    def follow(
        self, attempts: int = 0, terminals: DataFrame | None = None
    ) -> DataFrame:
        """Return the transactions with a non-null card number, adding the lag columns the rules need.

        For n up to ``attempts``, adds ``result_n``, ``date_n`` and ``amt_n`` at lag offset n.
        With ``terminals``, explodes each row by the cities listed for its terminal, marks one copy as
        ``is_first_copy``, and adds ``terminal_city``, ``prev_city`` and ``prev_date``.
        """
        if terminals is None:
            return self._with_earlier_attempts(
                self.transactions, attempts, self.transactions
            )
        add_location = _make_location_transform(terminals)
        boundary_df = self.cards.slice_ends(
            self.transactions,
            max(attempts, 1),
            [*self.scope, "is_located"],
            add_location,
        )
        located_df = self._with_earlier_attempts(
            add_location(self.transactions), attempts, boundary_df
        )
        return self._with_previous_place(located_df, add_location, boundary_df)

    def _with_earlier_attempts(
        self, df: DataFrame, attempts: int, boundary_df: DataFrame
    ) -> DataFrame:
        if not attempts:
            return df
        lags = {
            f"{prefix}_{offset}": (column, offset)
            for prefix, column in (
                ("result", "oper_result"),
                ("date", "trans_date"),
                ("amt", "amt"),
            )
            for offset in range(1, attempts + 1)
        }
        timelines = self.cards.then_by(self.transactions, "oper_result", *self.delivery)
        return timelines.lag(df, lags, self.scope, boundary_df)

    def _with_previous_place(
        self, df: DataFrame, add_location: Transform, boundary_df: DataFrame
    ) -> DataFrame:
        """Add ``prev_city`` and ``prev_date``.

        Rows at unlisted terminals get a separate window partition, so the lag of other rows skips them.
        """

        def to_city_rows(transactions: DataFrame) -> DataFrame:
            return _explode_cities(add_location(transactions))

        lags = {"prev_city": ("terminal_city", 1), "prev_date": ("trans_date", 1)}
        timelines = self.cards.then_by(
            self.transactions, "terminal_city", *self.delivery, prepare=to_city_rows
        )
        return timelines.lag(
            _explode_cities(df),
            lags,
            [*self.scope, "is_located"],
            _explode_cities(boundary_df),
        )


def _make_location_transform(terminals: DataFrame) -> Transform:
    with_cities = make_listed_cities_transform(terminals)
    return lambda transactions: with_cities(transactions).withColumn(
        "is_located", col("cities").isNotNull()
    )


def _explode_cities(df: DataFrame) -> DataFrame:
    exploded_df = df.select(
        "*", posexplode_outer("cities").alias("copy", "terminal_city")
    )
    return exploded_df.withColumn("is_first_copy", coalesce("copy", lit(0)) == 0)


def city_changed() -> Column:
    """Check whether the city differs from the previous one. Returns null (no hit) if either is null."""
    return col("terminal_city") != col("prev_city")


def is_city_hop(rules: RuleConfig) -> Column:
    """Check for impossible travel: a change of city in less than ``rules.city_hop_seconds``."""
    within_threshold = is_gap_under(
        col("prev_date"), col("trans_date"), rules.city_hop_seconds
    )
    return is_true(city_changed() & within_threshold)


def succeeded_after_rejects(num_rejects: int) -> Column:
    """Check for a success directly after ``num_rejects`` consecutive rejects, with no time limit."""
    return reduce(
        operator.and_,
        (col(f"result_{n}") == REJECT for n in range(1, num_rejects + 1)),
        is_successful(),
    )


def is_amount_guessing(rules: RuleConfig) -> Column:
    """Check for rejects in quick succession followed by a success, which suggests balance probing."""
    num_rejects = rules.guessing_rejects
    conditions = [
        succeeded_after_rejects(num_rejects),
        is_gap_under(
            col(f"date_{num_rejects}"), col("trans_date"), rules.guessing_seconds
        ),
    ]
    if rules.falling_amounts:
        amounts_newest_first = [
            col("amt"),
            *(col(f"amt_{n}") for n in range(1, num_rejects + 1)),
        ]
        conditions += [
            later < earlier for later, earlier in pairwise(amounts_newest_first)
        ]
    return is_true(reduce(operator.and_, conditions))

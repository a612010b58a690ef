"""Fraud rule configuration: enabled rules and their thresholds."""

from __future__ import annotations

from dataclasses import dataclass

from tillwatch.functions.times import HOUR_SECONDS

PASSPORT_INVALID = "passport_invalid"
ACCOUNT_EXPIRED = "account_expired"
CITY_HOP = "city_hop"
AMOUNT_GUESSING = "amount_guessing"

DOCUMENT_RULES = (PASSPORT_INVALID, ACCOUNT_EXPIRED)
SEQUENCE_RULES = (CITY_HOP, AMOUNT_GUESSING)
ALL_RULES = DOCUMENT_RULES + SEQUENCE_RULES


@dataclass(frozen=True)
class RuleConfig:
    """Fraud rule settings. The defaults match the daily report.

    Attributes:
        enabled: The rules to apply. Tables and shuffles needed only by disabled rules are skipped.
        city_hop_seconds: Exclusive upper bound on the time between transactions in different cities.
        guessing_seconds: Exclusive upper bound on the time between the first reject and the success.
        guessing_rejects: Number of consecutive rejects that must directly precede the success.
        falling_amounts: Also require strictly decreasing amounts across attempts.
        across_batches: Evaluate sequence rules over a card's full history instead of per batch.
        listed_from_entry: Apply a blacklist entry only on or after its entry date.
    """

    enabled: tuple[str, ...] = ALL_RULES
    city_hop_seconds: int = HOUR_SECONDS
    guessing_seconds: int = 20 * 60
    guessing_rejects: int = 3
    falling_amounts: bool = False
    across_batches: bool = False
    listed_from_entry: bool = False

    def __post_init__(self) -> None:
        if not self.enabled or not set(self.enabled) <= set(ALL_RULES):
            raise ValueError(
                f"Choose one or more rules from {ALL_RULES}, not {self.enabled}."
            )
        if min(self.city_hop_seconds, self.guessing_seconds, self.guessing_rejects) < 1:
            raise ValueError("Time spans and the number of rejects must be at least 1.")

"""Boundary tests for the fraud rules, checked against hand-computed hits.

Each case has its own synthetic client, account and card. Transactions are written as "time city result",
where city "?" is an unlisted terminal and "-" is a listed terminal with a null city. Amounts increase
with each transaction.
"""

from __future__ import annotations

from collections import defaultdict
from datetime import date, datetime
from decimal import Decimal

import pytest

from tests.helpers import write_tables
from tillwatch.rules.holders import staged_inputs
from tillwatch.rules.screening import find_hits
from tillwatch.rules.settings import ACCOUNT_EXPIRED as ACCOUNT
from tillwatch.rules.settings import AMOUNT_GUESSING as GUESS
from tillwatch.rules.settings import CITY_HOP as HOP
from tillwatch.rules.settings import PASSPORT_INVALID as PASSPORT
from tillwatch.rules.settings import RuleConfig

DAY = date(2024, 1, 2)
EVE = date(2024, 1, 1)
FAR = date(2030, 1, 1)

CASES = {
    "passport ends at midnight": (
        {"passport": DAY},
        "00:00:00 A S; 00:00:01 A S",
        [(2, PASSPORT)],
    ),
    "contract ends at midnight": (
        {"contract": DAY},
        "00:00:00 A S; 00:00:01 A R",
        [(2, ACCOUNT)],
    ),
    "no end dates": ({"passport": None, "contract": None}, "10:00:00 A S", []),
    "listed twice": (
        {"passport": None, "entries": [DAY, DAY]},
        "10:00:00 A S",
        [(1, PASSPORT)],
    ),
    "barred only later": ({"entries": [FAR]}, "10:00:00 A R", [(1, PASSPORT)]),
    "every fault": (
        {"passport": EVE, "contract": EVE, "entries": [DAY]},
        "10:00:00 A S",
        [(1, ACCOUNT), (1, PASSPORT)],
    ),
    "unknown card": (
        {"issued": False, "entries": [DAY]},
        "10:00:00 A S; 10:01:00 B S",
        [],
    ),
    "just under an hour": ({}, "10:00:00 A S; 10:59:59 B S", [(2, HOP)]),
    "exactly an hour": ({}, "10:00:00 A S; 11:00:00 B S", []),
    "there and back": (
        {},
        "10:00:00 A S; 10:10:00 B S; 10:20:00 B S; 10:30:00 A S",
        [(2, HOP), (4, HOP)],
    ),
    "unlisted terminal between": (
        {},
        "10:00:00 A S; 10:10:00 ? S; 10:20:00 B S",
        [(3, HOP)],
    ),
    "no city between": ({}, "10:00:00 A S; 10:10:00 - S; 10:20:00 B S", []),
    "same second": ({}, "10:00:00 B S; 10:00:00 A S", [(2, HOP)]),
    "just under 20 minutes": (
        {},
        "10:00:00 A R; 10:05:00 A R; 10:10:00 A R; 10:19:59 A S",
        [(4, GUESS)],
    ),
    "exactly 20 minutes": (
        {},
        "10:00:00 A R; 10:05:00 A R; 10:10:00 A R; 10:20:00 A S",
        [],
    ),
    "a fourth, older reject": (
        {},
        "09:00:00 A R; 10:00:00 A R; 10:01:00 A R; 10:02:00 A R; 10:03:00 A S; 10:04:00 A S",
        [(5, GUESS)],
    ),
    "interrupted rejects": (
        {},
        "10:00:00 A R; 10:01:00 A R; 10:02:00 A S; 10:03:00 A R; 10:04:00 A S",
        [],
    ),
    "reject at an unlisted terminal": (
        {},
        "10:00:00 A R; 10:01:00 ? R; 10:02:00 A R; 10:03:00 A S",
        [(4, GUESS)],
    ),
}


@pytest.fixture(scope="module")
def inputs(spark, tmp_path_factory):
    tables = defaultdict(list)
    for row_no, (terminal, city) in enumerate({"A": "A", "B": "B", "-": None}.items()):
        terminal_row = {
            "terminal_id": terminal,
            "terminal_city": city,
            "batch_date": DAY,
            "row_no": row_no,
        }
        tables["terminal_snapshots"].append(terminal_row)
    for name, (overrides, transaction_specs, _) in CASES.items():
        client = {
            "client_id": name,
            "passport_num": name,
            "passport_valid_to": overrides.get("passport", FAR),
        }
        tables["bank_clients"].append(client)
        account = {
            "account_num": name,
            "client": name,
            "valid_to": overrides.get("contract", FAR),
        }
        tables["bank_accounts"].append(account)
        if overrides.get("issued", True):
            tables["bank_cards"].append({"card_num": f"{name}  ", "account_num": name})
        for entry_date in overrides.get("entries", []):
            tables["passport_blacklist"].append(
                {"passport_num": name, "entry_dt": entry_date, "batch_date": DAY}
            )
        for seq_no, spec in enumerate(transaction_specs.split("; "), 1):
            time, terminal, result = spec.split()
            tables["card_transactions"].append(
                {
                    "trans_id": str(seq_no),
                    "trans_date": datetime.fromisoformat(f"{DAY} {time}"),
                    "amt": Decimal(100 * seq_no),
                    "card_num": name,
                    "oper_result": {"S": "SUCCESS", "R": "REJECT"}[result],
                    "terminal": terminal,
                    "batch_date": DAY,
                    "row_no": -len(tables["card_transactions"]),
                }
            )
    return staged_inputs(
        spark, write_tables(tmp_path_factory.mktemp("edges"), **tables)
    )


def hits_by_case(inputs, rules):
    grouped_hits = defaultdict(list)
    for hit in (
        find_hits(inputs, rules).select("client_id", "trans_id", "event_type").collect()
    ):
        grouped_hits[hit.client_id].append((int(hit.trans_id), hit.event_type))
    return grouped_hits


@pytest.fixture(scope="module")
def hits(inputs):
    return hits_by_case(inputs, RuleConfig())


@pytest.mark.parametrize("case", CASES)
def test_default_rules_produce_expected_hits(hits, case):
    assert sorted(hits[case]) == CASES[case][2]


def test_thresholds_are_configurable(inputs):
    rules = RuleConfig(
        city_hop_seconds=3601,
        guessing_seconds=1201,
        guessing_rejects=2,
        listed_from_entry=True,
    )
    hits = hits_by_case(inputs, rules)
    assert hits["exactly an hour"] == [(2, HOP)]
    assert hits["exactly 20 minutes"] == [(4, GUESS)]
    assert hits["interrupted rejects"] == [(3, GUESS)]
    assert hits["barred only later"] == []


@pytest.mark.parametrize(
    "settings", [{"enabled": ()}, {"enabled": ("typo",)}, {"guessing_rejects": 0}]
)
def test_rejects_invalid_rule_config(settings):
    with pytest.raises(ValueError):
        RuleConfig(**settings)

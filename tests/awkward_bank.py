"""Generate a small bank dataset dense in edge cases that are rare in real data.

All people, cards and numbers are synthetic. Values are drawn from small pools and timestamps from a
five-minute grid, so ties, nulls, duplicates and gaps exactly equal to a threshold occur frequently.
"""

from __future__ import annotations

import random
from datetime import date, datetime, time, timedelta
from decimal import Decimal

from tests.helpers import make_workbook, write_tables

# The batches span a daylight saving time transition and include a gap longer than the allowed lateness.
BATCHES = [date(2023, 3, day) for day in (9, 10, 11, 12, 13, 15, 21, 22)]
INBOX_BATCHES = [
    date(2023, 3, 31),
    date(2023, 4, 1),
    date(2023, 4, 2),
    date(2023, 4, 3),
]
CITY_VARIANTS = ["Ayr", "Ayr", "Ayr ", "AYR", "Бор", "\U0001d538yr", "Ａyr", "", None]
TERMINALS = [f"T{n}" for n in range(9)]
PASSPORTS = [f"P{n}" for n in range(14)] + ["P1 ", "", None]
RESULTS = ["REJECT"] * 9 + ["SUCCESS"] * 5 + ["success", "REJECT ", None]
EXPIRY_DATES = [None, date(2023, 3, 11), date(2030, 1, 1), date(2030, 1, 1)]
EXPIRY_DATES += [date(2024, 1, 4), date(2024, 1, 5), date(2024, 2, 3), date(2024, 2, 4)]
AUDIT_DATES = [
    None,
    date(2020, 1, 1),
    date(2023, 9, 30),
    date(2023, 10, 1),
    date(2023, 11, 5),
]
NAMES = [
    "Иванов",
    " Lee ",
    'O"Neil, Jr',
    "back\\slash",
    "two\nlines",
    "cr\r\nlf",
    "cr\ronly",
]
NAMES += ["Łukasz \U0001f600", "#hash", "x" * 300, "", None]


def _generate_bank_tables(choice):
    clients = [
        {
            "client_id": f"{n:03d}",
            "last_name": NAMES[n % len(NAMES)],
            "first_name": choice(NAMES[:-1]),
            "patronymic": choice(NAMES),
            "date_of_birth": choice([None, date(1980, 2, 29)]),
            "passport_num": choice(PASSPORTS),
            "passport_valid_to": choice(EXPIRY_DATES),
            "phone": choice([f"+{n}" for n in range(25)] + ["P2", "", None]),
            "create_dt": choice(AUDIT_DATES),
            "update_dt": choice(AUDIT_DATES),
        }
        for n in range(24)
    ]
    accounts = [
        {
            "account_num": f"{n:020d}",
            "valid_to": choice(EXPIRY_DATES),
            "client": f"{n // 2:03d}" if n < 20 else choice(["999", "", None]),
            "create_dt": choice(AUDIT_DATES),
            "update_dt": choice(AUDIT_DATES),
        }
        for n in range(24)
    ]
    card_account_pairs = [(f"C{n}" + " " * (n % 2), n) for n in range(22)]
    card_account_pairs += [
        ("C0 ", 1),
        ("C0  ", 7),
        ("C1", 1),
        ("C2\t", 2),
        (" C3", 3),
        ("C30", 99),
        ("C31", None),
    ]
    cards = [
        {
            "card_num": card,
            "account_num": None if account is None else f"{account:020d}",
            "create_dt": choice(AUDIT_DATES),
            "update_dt": choice(AUDIT_DATES),
        }
        for card, account in card_account_pairs
    ]
    return {"bank_clients": clients, "bank_accounts": accounts, "bank_cards": cards}


def _generate_transactions(choice, batch_date, num_rows):
    cards = (
        ["C0"] * 22
        + ["C1"] * 8
        + ["C2"] * 6
        + [f"C{n}" for n in range(3, 23)]
        + ["C1 ", "C30", "", None]
    )
    rows = []
    for position in range(num_rows):
        day = batch_date - timedelta(days=choice([0] * 14 + [1, 1, 2, 3, 4, 9, -1]))
        start = datetime.combine(
            day, choice([time(0, 0), time(0, 0), time(1, 30), time(23, 20)])
        )
        event_time = start + timedelta(
            minutes=5 * choice(range(13)), seconds=choice([0, 0, 0, 0, 1, -1])
        )
        row = {
            "trans_id": choice([f"{choice(range(1500)):04d}"] * 12 + ["0007", None]),
            "trans_date": choice([event_time] * 30 + [None]),
            "amt": choice(
                [Decimal(-event_time.minute * 100 + choice(range(3000))) / 100] * 9
                + [Decimal(0), None]
            ),
            "card_num": choice(cards),
            "oper_type": choice(["PAYMENT", "WITHDRAW", None]),
            "oper_result": choice(RESULTS),
            "terminal": choice(TERMINALS * 3 + ["T0"] * 10 + ["T99", "", None]),
        }
        if rows and choice(range(8)) == 0:
            corrected_column = choice(["amt", "oper_result", "terminal", "oper_type"])
            row = choice(rows) | {corrected_column: row[corrected_column]}
        rows.append(
            row | {"batch_date": batch_date, "row_no": 3 * position + choice(range(3))}
        )
    return rows


def _generate_terminals(choice, batch_dates):
    def random_attributes():
        types = ["POS", "ATM", None]
        addresses = ["1 High St", "y" * 200, None]
        return {
            "terminal_type": choice(types),
            "terminal_city": choice(CITY_VARIANTS),
            "terminal_address": choice(addresses),
        }

    defaults = {terminal: random_attributes() for terminal in [*TERMINALS, "", None]}
    rows = []
    for batch_date in batch_dates:
        snapshot_ids = [
            terminal
            for terminal in defaults
            for _ in range(choice([0, 1, 1, 1, 1, 2, 3]))
        ]
        for position, terminal in enumerate(snapshot_ids):
            attributes = choice(
                [defaults[terminal]] * 4
                + [random_attributes(), defaults[terminal] | {"terminal_type": "WEB"}]
            )
            rows.append(
                {
                    "terminal_id": terminal,
                    **attributes,
                    "batch_date": batch_date,
                    "row_no": 2 * position,
                }
            )
    return rows


def _generate_blacklist(choice, batch_dates):
    entry_dates = [None, *BATCHES, date(2023, 1, 1)]
    rows = [
        {
            "passport_num": choice(PASSPORTS),
            "entry_dt": choice(entry_dates),
            "batch_date": batch_date,
        }
        for batch_date in batch_dates
        for _ in range(5)
    ]
    return rows + [
        {"passport_num": f"p {n}", "batch_date": batch_dates[-1]} for n in range(8)
    ]


def _generate_inbox_files(choice):
    transaction_columns = [
        "trans_id",
        "trans_date",
        "amt",
        "card_num",
        "oper_type",
        "oper_result",
        "terminal",
    ]
    terminal_columns = [
        "terminal_city",
        "terminal_id",
        "terminal_type",
        "terminal_address",
    ]
    edge_case_lines = [
        "",
        "1;2023-02-30 10:00:00;1 000;C0",
        '2;2023-03-31 10:00:00.9;-1,005;C0;"a;""b""";;;;x',
    ]
    files = {
        "inbox/a/notes.txt": b"hello",
        "inbox/a/transactions_30022023.txt": b"h\n1",
    }
    for batch_date in INBOX_BATCHES:
        for prefix in ("inbox/a/", "inbox/b b/", ""):
            lines = [
                ";".join(
                    "" if row[column] is None else str(row[column])
                    for column in transaction_columns
                )
                for row in _generate_transactions(choice, batch_date, 40)
            ]
            blacklist_rows = [
                [choice([45000, "2023-03-01", "soon", None]), choice(PASSPORTS)]
                for _ in range(3)
            ]
            terminal_rows = [
                [row[column] for column in terminal_columns]
                for row in _generate_terminals(choice, [batch_date])
            ]
            text = choice(["\n", "\r\n"]).join(["header", *lines, *edge_case_lines])
            files[f"{prefix}transactions_{batch_date:%d%m%Y}.txt"] = text.encode()
            files[f"{prefix}passport_blacklist_{batch_date:%d%m%Y}.xlsx"] = (
                make_workbook([["date", "passport"], *blacklist_rows])
            )
            files[f"{prefix}terminals_{batch_date:%d%m%Y}.xlsx"] = make_workbook(
                [terminal_columns, *terminal_rows]
            )
    files["inbox/a/terminals_01042023.xlsx"] = b""
    files["inbox/a/terminals_02042023.xlsx"] = files["inbox/a/terminals_02042023.xlsx"][
        :300
    ]
    return [
        {
            "path": path,
            "arrived_at": datetime(2023, 4, choice([1, 2, 3]), choice([9, 10])),
            "content": content,
        }
        for path, content in files.items()
    ]


def write_edge_case_tables(folder, seed=1):
    """Write the edge-case staging tables to ``folder`` and return its path."""
    choice = random.Random(seed).choice
    verdicts = [
        {
            "verdict_id": n,
            "trans_id": choice([f"{choice(range(300)):04d}"] * 20 + [None]),
            "decided_at": choice([None, datetime(2023, 3, 14), datetime(2023, 4, 2)]),
            "is_fraud": choice([True, False, False, None]),
        }
        for n in range(400)
    ]
    return write_tables(
        folder,
        **_generate_bank_tables(choice),
        card_transactions=[
            row
            for batch_date in BATCHES
            for row in _generate_transactions(choice, batch_date, 250)
        ],
        terminal_snapshots=_generate_terminals(
            choice, [date(2023, 3, 7), *BATCHES[:3], *BATCHES[4:]]
        ),
        passport_blacklist=_generate_blacklist(
            choice, [*BATCHES[1:], date(2023, 3, 25)]
        ),
        inbox_files=_generate_inbox_files(choice),
        fraud_verdicts=verdicts,
    )

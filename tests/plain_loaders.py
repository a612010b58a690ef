"""Standard-library reference implementation of the inbox loaders, used to cross-check the Spark loaders."""

from __future__ import annotations

import csv
import io
import re
import zipfile
from collections import defaultdict
from datetime import date, datetime, timedelta
from decimal import ROUND_HALF_UP, Decimal
from xml.dom.minidom import parseString

SHEET_COLUMNS = {
    "passport_blacklist": ["passport", "date"],
    "terminals": ["terminal_id", "terminal_type", "terminal_city", "terminal_address"],
}
LINE_FIELDS = [
    "trans_id",
    "trans_date",
    "amt",
    "card_num",
    "oper_type",
    "oper_result",
    "terminal",
]


def _try_parse_datetime(text, pattern):
    try:
        return datetime.strptime(text, pattern)
    except (TypeError, ValueError):
        return None


def _parse_csv_lines(content):
    for line in re.split(r"\r?\n", content.decode())[1:]:
        if line:
            fields = next(csv.reader([line], delimiter=";")) + [""] * 7
            row = {name: text or None for name, text in zip(LINE_FIELDS, fields)}
            timestamp = _try_parse_datetime(
                re.sub(r"\.\d+$", "", fields[1]), "%Y-%m-%d %H:%M:%S"
            )
            amount = None
            if re.fullmatch(r"-?\d+([.,]\d+)?", fields[2]):
                amount = Decimal(fields[2].replace(",", ".")).quantize(
                    Decimal("0.01"), ROUND_HALF_UP
                )
                amount = amount if abs(amount) < 10**8 else None
            error_flags = {
                "bad_date": bool(fields[1]) and not timestamp,
                "bad_amount": bool(fields[2]) and amount is None,
            }
            yield row | {"trans_date": timestamp, "amt": amount} | error_flags


def _parse_sheet(content, columns):
    archive = zipfile.ZipFile(io.BytesIO(content))

    def find_elements(part, tag):
        return (
            parseString(archive.read(part)).getElementsByTagName(tag)
            if part in archive.namelist()
            else []
        )

    def get_text(node, tag):
        return "".join(
            child.data
            for element in node.getElementsByTagName(tag)
            for child in element.childNodes
        )

    def parse_cell(cell):
        cell_type = cell.getAttribute("t")
        raw_value = get_text(cell, "v")
        return (
            shared_strings[int(raw_value)]
            if cell_type == "s"
            else get_text(cell, "t") if cell_type else float(raw_value)
        )

    shared_strings = [
        get_text(item, "t") for item in find_elements("xl/sharedStrings.xml", "si")
    ]
    relationships = find_elements("xl/_rels/workbook.xml.rels", "Relationship")
    targets = {
        rel.getAttribute("Id"): rel.getAttribute("Target") for rel in relationships
    }
    sheet_path = targets[
        find_elements("xl/workbook.xml", "sheet")[0].getAttribute("r:id")
    ]
    header, *rows = (
        {
            re.sub(r"\d", "", cell.getAttribute("r")): parse_cell(cell)
            for cell in row.getElementsByTagName("c")
        }
        for row in find_elements("xl/" + sheet_path.removeprefix("/xl/"), "row")
    )
    column_letters = [
        {name: letter for letter, name in header.items()}[name] for name in columns
    ]
    projected_rows = (
        [
            None if row.get(letter) == "" else row.get(letter)
            for letter in column_letters
        ]
        for row in rows
    )
    return [
        dict(zip(columns, cells))
        for cells in projected_rows
        if cells != [None] * len(columns)
    ]


def _parse_blacklist_entry(row):
    raw_date = row["date"]
    if isinstance(raw_date, float):
        entry_date = date(2024, 1, 2) + timedelta(days=int(raw_date) - 45293)
    else:
        entry_date = (
            parsed := _try_parse_datetime(raw_date, "%Y-%m-%d")
        ) and parsed.date()
    return {
        "passport_num": row["passport"],
        "entry_dt": entry_date,
        "bad_date": raw_date is not None and not entry_date,
    }


def read_inbox(files):
    """Return the rows of each feed, numbered within each batch, and one audit record per file."""
    feeds = defaultdict(list)
    audit_records = []
    row_counts = defaultdict(int)
    for file in sorted(files, key=lambda file: file["path"]):
        path, content = file["path"], file["content"]
        name_match = re.fullmatch(
            r"(transactions|terminals|passport_blacklist)_(\d{8})\.(\w+)",
            path.split("/")[-1],
        )
        file_date = name_match and _try_parse_datetime(name_match[2], "%d%m%Y")
        if not file_date or name_match[3] != (
            "txt" if name_match[1] == "transactions" else "xlsx"
        ):
            audit_records.append((path, None, None, "ignored", None, None, None))
            continue
        feed, batch_date = name_match[1], file_date.date()
        if not content:
            audit_records.append((path, feed, batch_date, "empty", None, None, None))
            continue
        try:
            rows = (
                list(_parse_csv_lines(content))
                if feed == "transactions"
                else _parse_sheet(content, SHEET_COLUMNS[feed])
            )
        except (zipfile.BadZipFile, KeyError):
            audit_records.append(
                (path, feed, batch_date, "unreadable", None, None, None)
            )
            continue
        rows = (
            list(map(_parse_blacklist_entry, rows))
            if feed == "passport_blacklist"
            else rows
        )
        error_counts = [
            sum(row.get(flag, False) for row in rows)
            for flag in ("bad_date", "bad_amount")
        ]
        audit_records.append((path, feed, batch_date, "ok", len(rows), *error_counts))
        for row in rows:
            row_counts[feed, batch_date] += 1
            feeds[feed].append(
                row | {"batch_date": batch_date, "row_no": row_counts[feed, batch_date]}
            )
    return feeds, audit_records

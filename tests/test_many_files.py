"""Tests that an inbox with many small files causes no per-file work on the driver."""

from __future__ import annotations

from datetime import date
from unittest.mock import patch

import pytest

from tillwatch.audits.inbox import reconcile_files
from tillwatch.sources.files import Folder
from tillwatch.sources.inbox import FolderInbox
from tillwatch.sources.listing import list_files
from tillwatch.warehouse.layout import Warehouse

NUM_FILES = 1500
NAME = "transactions_02012024.txt"


@pytest.fixture
def crowded_inbox(tmp_path):
    inbox_path = tmp_path / "in box+%41"
    for office in range(NUM_FILES):
        (inbox_path / f"офис {office}").mkdir(parents=True)
        (inbox_path / f"офис {office}" / NAME).write_text("x" * (office % 3))
    return inbox_path


@pytest.fixture(params=["mounted", "through Hadoop"])
def any_file_system(request, monkeypatch):
    if request.param != "mounted":
        monkeypatch.setattr(Folder, "for_tasks", lambda _: None)


def count_jvm_calls(spark, action):
    """Run an action and return its result and the number of Py4J method calls it made."""
    client = spark.sparkContext._gateway._gateway_client
    with patch.object(client, "send_command", wraps=client.send_command) as send_spy:
        result = action()
    return result, sum(
        call.args[0].startswith("c\n") for call in send_spy.call_args_list
    )


def test_archiving_avoids_per_file_jvm_calls(spark, crowded_inbox):
    inbox = FolderInbox(spark, str(crowded_inbox), archive=True)
    _, num_calls = count_jvm_calls(spark, lambda: inbox.put_away([date(2024, 1, 2)]))
    assert len(list(crowded_inbox.glob(f"*/archive/{NAME}.backup"))) == NUM_FILES
    assert not list(crowded_inbox.glob(f"*/{NAME}"))
    assert num_calls < NUM_FILES


def test_reconciliation_avoids_per_file_jvm_calls(spark, crowded_inbox, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path / "warehouse"))
    _, baseline_calls = count_jvm_calls(
        spark, lambda: reconcile_files(str(crowded_inbox / "офис 0"), warehouse)
    )
    reconciliation_df, num_calls = count_jvm_calls(
        spark, lambda: reconcile_files(str(crowded_inbox), warehouse)
    )
    sizes = sorted((row.path, row.size_bytes) for row in reconciliation_df.collect())
    assert sizes == sorted(
        (f"офис {office}/{NAME}", office % 3) for office in range(NUM_FILES)
    )
    assert num_calls - baseline_calls < NUM_FILES


def test_list_files_includes_hidden_and_empty_files_but_not_checksums(
    spark, tmp_path, any_file_system
):
    root = Folder(spark, str(tmp_path))
    contents = {".lock": "", "_drafts/a": "12", "b/c/d/e": "123"}
    assert list_files(root).count() == 0
    root.make("empty")
    for name, text in contents.items():
        root.create_text(name, text)
    assert sorted(map(tuple, list_files(root).collect())) == [
        (name, len(text)) for name, text in contents.items()
    ]

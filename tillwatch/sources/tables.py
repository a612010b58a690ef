"""Versioned Parquet tables that are updated atomically by writing first and then publishing.

Overwriting in place would expose partial data to readers, lose data in a crash, and could not clear
a partition that has no new rows. Instead, every write goes to a new ``load=<id>`` folder, and a small
versioned manifest lists the current folders. Each table supports only one writer at a time.

Cleanup is explicit. :meth:`VersionedStore.release_own_copies` deletes superseded data written by the
same instance, and :meth:`VersionedStore.superseded_folders` lists the rest for a retention policy.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterable
from dataclasses import dataclass
from datetime import date, datetime
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tillwatch.operators.frames import create_small_df
from tillwatch.sources.extracts import UTF_8, read_extract, write_extract
from tillwatch.sources.files import Folder, ManagedFolder


class VersionedStore:
    """A set of load folders and a manifest that tracks which of them are current."""

    def __init__(
        self, spark: SparkSession, path: str, schema: StructType | None = None
    ):
        """If ``schema`` is given, the table reads as empty before its first write."""
        self.spark = spark
        self.folder = Folder(spark, path)
        self.path = self.folder.path
        self._unwritten = {
            "number": 0,
            "folders": {},
            "notes": {},
            "schema": schema and schema.jsonValue(),
        }
        self._own_loads: list[ManagedFolder] = []

    def exists(self) -> bool:
        return self._current()["number"] > 0

    def notes(self) -> dict[str, Any]:
        """Return the metadata that writers committed with their data, such as a merge watermark."""
        return self._current()["notes"]

    def current_folders(self) -> list[str]:
        return sorted(
            f"{self.path}/{folder}" for folder in self._current()["folders"].values()
        )

    def superseded_folders(self) -> list[str]:
        """List the load and partition folders not in the current manifest. Call only while no job uses the table."""
        current_folders = set(self._current()["folders"].values())
        partitioned_loads = {
            folder.split("/")[0] for folder in current_folders
        } - current_folders
        loads = {name for name in self.folder.names(".") if name.startswith("load=")}
        partitions = {
            f"{load}/{name}"
            for load in partitioned_loads
            for name in self.folder.names(load)
        }
        return sorted(
            f"{self.path}/{folder}"
            for folder in ((loads - partitioned_loads) | partitions) - current_folders
        )

    def release_own_copies(self) -> None:
        """Delete superseded data written by this instance, invalidating DataFrames and pending writes that read it."""
        current_paths = [
            folder.partition("/") for folder in self._current()["folders"].values()
        ]
        for load in list(self._own_loads):
            referenced_parts = frozenset(
                part for name, _, part in current_paths if name == load.name
            )
            if "" not in referenced_parts:
                load.remove(keep=referenced_parts)
            if not referenced_parts:
                self._own_loads.remove(load)

    def _current(self) -> dict[str, Any]:
        manifest_name = self.folder.last_name("_published/*.json")
        return (
            json.loads(self.folder.read_text(f"_published/{manifest_name}"))
            if manifest_name
            else self._unwritten
        )

    def _new_load(self) -> str:
        self._own_loads.append(load := ManagedFolder(self.folder, "load="))
        return load.name

    def _publish(
        self, base_manifest: dict, schema: StructType, folders: dict, notes: dict | None
    ) -> None:
        manifest = {
            "number": base_manifest["number"] + 1,
            "folders": folders,
            "notes": base_manifest["notes"] | (notes or {}),
            "schema": schema.jsonValue(),
        }
        self.folder.create_text(
            f"_published/{manifest['number']:010d}.json", json.dumps(manifest)
        )

    def _schema(self, manifest: dict) -> StructType:
        if not manifest["schema"]:
            raise FileNotFoundError(f"Nothing has been stored in {self.path}.")
        return StructType.fromJson(manifest["schema"])

    def _read(self, schema: StructType, folders: Iterable[str]) -> DataFrame:
        paths = [f"{self.path}/{folder}" for folder in folders]
        if not paths:
            return create_small_df(self.spark, [], schema)
        reader = self.spark.read.schema(
            StructType(schema.fields[:]).add("load", "string")
        )
        return (
            reader.option("basePath", self.path).parquet(*paths).select(*schema.names)
        )


@dataclass(frozen=True)
class PendingWrite:
    """Data that has been written but is not visible to readers until it is published."""

    rows: DataFrame
    publish: Callable[[], None]


class SnapshotTable(VersionedStore):
    """A table that is fully replaced on every write."""

    def read(self) -> DataFrame:
        manifest = self._current()
        return self._read(self._schema(manifest), manifest["folders"].values())

    def draft(self, rows: DataFrame, notes: dict | None = None) -> PendingWrite:
        """Write ``rows`` without publishing, so they can be validated before they replace the table."""
        base_manifest = self._current()
        load = self._new_load()
        rows.write.parquet(f"{self.path}/{load}")
        written_df = self.spark.read.schema(rows.schema).parquet(f"{self.path}/{load}")
        return PendingWrite(
            written_df,
            lambda: self._publish(base_manifest, rows.schema, {"all": load}, notes),
        )

    def replace(self, rows: DataFrame, notes: dict | None = None) -> DataFrame:
        """Replace the table with ``rows``, which may be derived from it, and return the written data."""
        pending_write = self.draft(rows, notes)
        pending_write.publish()
        return pending_write.rows


class CsvExtractTable(VersionedStore):
    """A table stored as headerless CSV for external systems and fully replaced on every write."""

    def __init__(
        self, spark: SparkSession, path: str, schema: StructType, charset: str = UTF_8
    ):
        super().__init__(spark, path, schema)
        self.schema, self.charset = schema, charset

    def read(self) -> DataFrame:
        return read_extract(
            self.spark, self.current_folders(), self.schema, self.charset
        )

    def replace(self, rows: DataFrame) -> DataFrame:
        base_manifest = self._current()
        load = self._new_load()
        write_extract(
            rows.select(*self.schema.names), f"{self.path}/{load}", self.charset
        )
        self._publish(base_manifest, self.schema, {"all": load}, None)
        return self.read()


class DailyTable(VersionedStore):
    """A table partitioned by a non-null date column, with per-partition overwrite and append.

    The ``lineage`` columns record each row's source. They are stored, but only :meth:`traced` returns them.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | None = None,
        by: str = "batch_date",
        lineage: StructType = StructType(),
    ):
        super().__init__(spark, path, schema)
        self.by, self.lineage = by, lineage

    def days(self) -> list[date]:
        """Return the dates of the non-empty partitions. Does not trigger a Spark job."""
        return sorted({_parse_part_date(part) for part in self._current()["folders"]})

    def read(self, days: Iterable[date] | None = None) -> DataFrame:
        """Read the partitions for ``days``, or all by default. Other partitions are pruned before file listing."""
        return self.traced(days).drop(*self.lineage.names)

    def traced(self, days: Iterable[date] | None = None) -> DataFrame:
        """Like :meth:`read`, but include the lineage columns, which are null for rows written without them."""
        manifest = self._current()
        selected_days = None if days is None else set(days)
        data_fields = [
            field
            for field in self._schema(manifest)
            if field.name not in self.lineage.names
        ]
        folders = (
            folder
            for part, folder in manifest["folders"].items()
            if selected_days is None or _parse_part_date(part) in selected_days
        )
        return self._read(StructType([*data_fields, *self.lineage]), folders)

    def replace(
        self,
        rows: DataFrame,
        days: Iterable[date] = (),
        notes: dict | None = None,
        compact: bool = True,
    ) -> None:
        """Atomically overwrite the partitions present in ``rows`` and clear any others listed in ``days``.

        ``compact`` adds a shuffle to produce a few evenly sized files per partition. Without it, each task writes
        one file per date it holds, so disable it only for a single date or data already partitioned by date.
        """
        base_manifest = self._current()
        new_folders = self._write(rows, compact)
        retained_folders = _exclude_days(
            base_manifest["folders"], [*days, *map(_parse_part_date, new_folders)]
        )
        self._publish(base_manifest, rows.schema, retained_folders | new_folders, notes)

    def append(
        self, rows: DataFrame, notes: dict | None = None, compact: bool = True
    ) -> None:
        """Atomically append ``rows`` to their partitions without rewriting existing data."""
        base_manifest = self._current()
        new_folders = self._write(rows, compact)
        self._publish(
            base_manifest, rows.schema, base_manifest["folders"] | new_folders, notes
        )

    def lacking(self, rows: DataFrame, days: Iterable[date]) -> DataFrame:
        """Return the ``rows`` not yet stored in the partitions for ``days``. New partitions need no comparison."""
        existing_days = set(days) & set(self.days())
        return (
            rows.exceptAll(self.read(existing_days).select(*rows.columns))
            if existing_days
            else rows
        )

    def forget(self, days: Iterable[date], notes: dict | None = None) -> None:
        """Drop the partitions for ``days`` from the manifest. Does not trigger a Spark job."""
        base_manifest = self._current()
        retained_folders = _exclude_days(base_manifest["folders"], days)
        if retained_folders != base_manifest["folders"]:
            self._publish(
                base_manifest, self._schema(base_manifest), retained_folders, notes
            )

    def _write(self, rows: DataFrame, compact: bool) -> dict[str, str]:
        load = self._new_load()
        output_df = rows.hint("rebalance", self.by) if compact else rows
        output_df.write.partitionBy(self.by).parquet(f"{self.path}/{load}")
        return {
            f"{name.partition('=')[2]} {load}": f"{load}/{name}"
            for name in self.folder.names(load)
        }


def _parse_part_date(part: str) -> date:
    """Parse the partition date from a manifest key of the form ``<date> <load>``."""
    return date.fromisoformat(part.split()[0])


def _exclude_days(folders: dict[str, str], days: Iterable[date]) -> dict[str, str]:
    excluded_days = set(days)
    return {
        part: folder
        for part, folder in folders.items()
        if _parse_part_date(part) not in excluded_days
    }


class BatchLedger(VersionedStore):
    """A persistent log of a warehouse's completed batches and the run time at which each completed."""

    def __init__(self, spark: SparkSession, warehouse: str):
        super().__init__(spark, f"{warehouse}/finished_batches")

    def finished(self) -> list[date]:
        return sorted(
            date.fromisoformat(day)
            for day, finished_at in self.notes().items()
            if finished_at
        )

    def mark_finished(self, batches: Iterable[date], run_time: datetime) -> None:
        self._publish(
            self._current(),
            StructType(),
            {},
            dict.fromkeys(map(str, batches), str(run_time)),
        )

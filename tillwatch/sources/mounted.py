"""Executor-side file operations for a folder that is mounted on every node.

This module has no tillwatch imports, so it can be pickled by value and shipped to executors.
"""

from __future__ import annotations

import os
from collections.abc import Iterator


class MountedFolder:
    """A mounted folder. As in Hadoop, ``.<name>.crc`` checksums are hidden and move with their data files."""

    def __init__(self, path: str):
        self.path = path

    def has(self, name: str) -> bool:
        return os.path.exists(f"{self.path}/{name}")

    def entries(self, prefix: str) -> Iterator[tuple[str, int | None]]:
        """Yield the relative path and size of each entry in a subfolder. Folders have a trailing slash and size None."""
        with os.scandir(f"{self.path}/{prefix}") as dir_entries:
            for entry in dir_entries:
                if entry.name.startswith(".") and entry.name.endswith(".crc"):
                    continue
                if entry.is_dir():
                    yield f"{prefix}{entry.name}/", None
                elif entry.is_file():
                    yield prefix + entry.name, entry.stat().st_size

    def rename(self, old_name: str, new_name: str) -> None:
        """Rename a file. The target must not already exist."""
        source = f"{self.path}/{old_name}"
        target = f"{self.path}/{new_name}"
        os.makedirs(os.path.dirname(target), exist_ok=True)
        if os.path.lexists(target):
            raise FileExistsError(f"{target} was written by another run.")
        os.rename(source, target)
        if os.path.exists(_checksum_path(source)):
            os.rename(_checksum_path(source), _checksum_path(target))


def _checksum_path(path: str) -> str:
    folder, name = os.path.split(path)
    return f"{folder}/.{name}.crc"

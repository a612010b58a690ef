"""Small file operations through Hadoop, so that any path Spark can write works here too."""

from __future__ import annotations

import uuid
from collections.abc import Iterator

from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession

from tillwatch.sources import mounted

cloudpickle.register_pickle_by_value(mounted)


def input_files(df: DataFrame) -> list[str]:
    """Return the input file URIs of ``df``, fetched from the JVM in one call instead of one per file."""
    return (
        df.sparkSession._jvm.scala.Predef.genericWrapArray(df._jdf.inputFiles())
        .mkString("\n")
        .splitlines()
    )


class Folder:
    """A folder on the cluster's file system. Does not support deleting or overwriting."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path.rstrip("/")
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._files = self._hadoop_path(self.path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def _at(self, name: str):
        return self._hadoop_path(f"{self.path}/{name}")

    def uri(self) -> str:
        """Return the fully qualified, percent-encoded URI of the folder, as Spark reports it."""
        return (
            self._files.makeQualified(self._hadoop_path(self.path)).toUri().toString()
        )

    def for_tasks(self) -> mounted.MountedFolder | None:
        """Return a handle for use on executors, or None if the folder is only accessible through Hadoop."""
        uri = self._files.makeQualified(self._hadoop_path(self.path)).toUri()
        return (
            mounted.MountedFolder(uri.getPath()) if uri.getScheme() == "file" else None
        )

    def has(self, name: str) -> bool:
        return self._files.exists(self._at(name))

    def names(self, subfolder: str) -> list[str]:
        """Return the sorted non-hidden entry names in a subfolder, or an empty list if it doesn't exist."""
        if not self.has(subfolder):
            return []
        names = (
            status.getPath().getName()
            for status in self._files.listStatus(self._at(subfolder))
        )
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def walk(self, prefix: str = "") -> Iterator[tuple[str, int]]:
        """Recursively yield the relative path and size of every file, including hidden and empty files."""
        for status in self._files.listStatus(self._at(prefix)):
            relative_path = prefix + status.getPath().getName()
            if status.isDirectory():
                yield from self.walk(f"{relative_path}/")
            else:
                yield relative_path, status.getLen()

    def size(self) -> int:
        """Return the total size in bytes of all files in the folder."""
        return self._files.getContentSummary(self._at("")).getLength()

    def last_name(self, pattern: str) -> str | None:
        """Return the name of the lexicographically last glob match, without fetching the others from the JVM."""
        matches = self._files.globStatus(self._at(pattern))
        return matches[-1].getPath().getName() if matches else None

    def make(self, subfolder: str) -> None:
        self._files.mkdirs(self._at(subfolder))

    def read_text(self, name: str) -> str:
        stream = self._files.open(self._at(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Create a text file atomically by writing a temporary file and renaming it."""
        temp_name = f"_draft-{uuid.uuid4().hex}"
        stream = self._files.create(self._at(temp_name), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self.rename(temp_name, name)

    def rename(self, old_name: str, new_name: str) -> None:
        """Rename a file or folder. The target must not already exist."""
        target = self._at(new_name)
        self._files.mkdirs(target.getParent())
        if self._files.exists(target) or not self._files.rename(
            self._at(old_name), target
        ):
            raise FileExistsError(f"{self.path}/{new_name} was written by another run.")


class ManagedFolder(Folder):
    """A new folder with a generated unique name. This is the only kind of folder the library deletes.

    It cannot point to an existing folder, so it only contains data written by the current process.
    """

    def __init__(self, parent: Folder, prefix: str):
        self.name = f"{prefix}{uuid.uuid4().hex}"
        super().__init__(parent.spark, f"{parent.path}/{self.name}")

    def remove(self, keep: frozenset[str] = frozenset()) -> None:
        """Delete the folder or, if ``keep`` is non-empty, the entries not listed in it. Idempotent."""
        for entry in set(self.names("")) - keep if keep else [""]:
            self._files.delete(self._at(entry), True)

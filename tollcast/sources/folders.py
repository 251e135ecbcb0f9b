"""Directory operations on the Hadoop file system that Spark resolves for a path."""

import uuid
from collections.abc import Callable
from datetime import datetime, timezone

from pyspark.sql import SparkSession


class Folder:
    """A directory on HDFS, an object store or the local disk. It does not have to exist yet."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path.rstrip("/")
        self._spark = spark
        self._to_path = spark._jvm.org.apache.hadoop.fs.Path
        self._root = self._to_path(self.path)
        self._fs = self._root.getFileSystem(spark._jsc.hadoopConfiguration())
        self._own_entries: set[str] = set()

    def __truediv__(self, name: str) -> str:
        return f"{self.path}/{name}"

    @property
    def uri(self) -> str:
        """The fully qualified URI, which resolves the same way on every node."""
        return self._fs.makeQualified(self._root).toUri().toASCIIString()

    def exists(self) -> bool:
        return self._fs.exists(self._root)

    def is_single_file(self) -> bool:
        return self._fs.isFile(self._root)

    def create(self, name: str = "") -> None:
        """Create the directory, or its subdirectory `name`, if it does not exist."""
        self._fs.mkdirs(self._to_path(self / name))

    def contains(self, name: str) -> bool:
        return self._fs.exists(self._to_path(self / name))

    def names(self, prefix: str = "") -> list[str]:
        """Return the sorted entry names that start with `prefix`, with the prefix stripped."""
        if not self.exists():
            return []
        names = (entry.getPath().getName() for entry in self._fs.listStatus(self._root))
        return sorted(
            name.removeprefix(prefix) for name in names if name.startswith(prefix)
        )

    def matches(self) -> list[str]:
        """Return the URIs that match the path, treating it as a glob only if the literal path does not exist."""
        if self.exists():
            return [self.uri]
        return [
            entry.getPath().toUri().toASCIIString()
            for entry in self._fs.globStatus(self._root) or ()
        ]

    def move_in(self, source: str, name: str) -> None:
        """Move `source` into this directory as `name`. Atomic if the file system supports atomic renames."""
        self.create()
        if self.contains(name) or not self._fs.rename(
            self._to_path(source), self._to_path(self / name)
        ):
            raise OSError(f"Cannot move {source} to {self / name}.")

    def commit(self, name: str, write_fn: Callable[[str], None]) -> bool:
        """Call `write_fn` on a hidden staging path, then rename it to `name`. Return False if `name` already exists."""
        if self.contains(name):
            return False
        self._reveal(name, write_fn)
        return True

    def replace(self, name: str, write_fn: Callable[[str], None]) -> None:
        """Like `commit`, but replace any existing entry once the staged write is complete.

        The previous entry is not deleted. It is archived in the sibling directory `<folder>_replaced`, where
        readers of this directory do not pick it up.
        """

        def write_and_archive_previous(staging_path: str) -> None:
            write_fn(staging_path)
            if self.contains(name):
                archive = Folder(
                    self._spark,
                    f"{self._fs.makeQualified(self._root).toString()}_replaced",
                )
                archive.move_in(
                    self / name, datetime.now(timezone.utc).strftime("%Y%m%dT%H%M%S%f")
                )

        self._reveal(name, write_and_archive_previous)

    def discard_own(self, name: str) -> None:
        """Delete an entry only if this instance wrote it. Entries from other runs or tools are never deleted."""
        if name in self._own_entries:
            self._own_entries.remove(name)
            self._fs.delete(self._to_path(self / name), True)

    def _reveal(self, name: str, write_fn: Callable[[str], None]) -> None:
        staging_name = f"_draft-{uuid.uuid4().hex}"
        self._own_entries.add(staging_name)
        try:
            write_fn(self / staging_name)
            self.move_in(self / staging_name, name)
            self._own_entries.add(name)
        finally:
            self.discard_own(staging_name)

"""Basic file operations on any Hadoop-compatible file system."""

from __future__ import annotations

import uuid
from collections.abc import Iterator

from pyspark.sql import SparkSession


class Folder:
    """A directory on local disk, HDFS or an object store. Names are paths relative to it."""

    def __init__(self, spark: SparkSession, path: str):
        self._path_class = spark._jvm.org.apache.hadoop.fs.Path
        root = self._path_class(str(path))
        self._system = root.getFileSystem(spark._jsc.hadoopConfiguration())
        self.path: str = self._system.makeQualified(root).toString()

    def _at(self, name: str):
        return self._path_class(f"{self.path}/{name}")

    def has(self, name: str) -> bool:
        """Return whether a file or subdirectory exists."""
        return self._system.exists(self._at(name))

    def names(self, name: str = "") -> Iterator[str]:
        """Return an unordered snapshot of a subdirectory's entry names; empty if it is missing."""
        dir_path = self._at(name)
        entries = (
            self._system.listStatus(dir_path) if self._system.exists(dir_path) else []
        )
        return (entry.getPath().getName() for entry in entries)

    def empty_files(self) -> dict[str, int]:
        """Map each zero-byte file's name to its modification time in epoch milliseconds."""
        entries = self._system.listStatus(self._at(""))
        empty_entries = (
            entry for entry in entries if not entry.getLen() and entry.isFile()
        )
        return {
            entry.getPath().getName(): entry.getModificationTime()
            for entry in empty_entries
        }

    def make(self, name: str = "") -> None:
        """Create a subdirectory and any missing parents."""
        self._system.mkdirs(self._at(name))

    def read(self, name: str) -> bytes:
        """Read a small file into memory."""
        stream = self._system.open(self._at(name))
        try:
            return bytes(stream.readAllBytes())
        finally:
            stream.close()

    def write(self, name: str, content: bytes) -> None:
        """Atomically create a small file. The file must not already exist."""
        temp_name = f"_draft-{uuid.uuid4().hex}"
        stream = self._system.create(self._at(temp_name), False)
        try:
            stream.write(bytearray(content))
        finally:
            stream.close()
        self.rename(temp_name, name)

    def rename(self, name: str, new_name: str) -> None:
        """Rename a file or subdirectory, creating missing parents. The target must not exist."""
        target = self._at(new_name)
        if "/" in new_name and not self._system.exists(parent := target.getParent()):
            self._system.mkdirs(parent)
        if self._system.exists(target) or not self._system.rename(
            self._at(name), target
        ):
            raise FileExistsError(f"cannot create {self.path}/{new_name}")

    def remove_own(self, name: str = "") -> None:
        """Recursively delete a path. Callers must only delete paths they created in this run."""
        self._system.delete(self._at(name), True)


class TempFolder(Folder):
    """A temporary directory, deleted by ``remove`` or on application exit."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str):
        super().__init__(spark, f"{parent}/{prefix}{uuid.uuid4().hex}")
        self.make()
        self._system.deleteOnExit(self._at(""))

    def remove(self) -> None:
        """Delete the directory immediately."""
        self.remove_own()
        self._system.cancelDeleteOnExit(self._at(""))

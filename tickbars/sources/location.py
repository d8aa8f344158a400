"""File and directory operations on any file system that Spark can read."""

from __future__ import annotations

import re
from collections.abc import Callable
from copy import copy
from uuid import uuid4

from pyspark.sql import SparkSession


class Location:
    """A path accessed through the session's Hadoop FileSystem API (local, HDFS or an object store)."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = str(path).rstrip("/")
        self._parse = spark._jvm.org.apache.hadoop.fs.Path
        self._system = self._handle.getFileSystem(spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> Location:
        child = copy(self)
        child.path = f"{self.path}/{name}"
        return child

    @property
    def _handle(self):
        return self._parse(self.path)

    @property
    def uri(self) -> str:
        """The fully qualified URI, including the file system scheme."""
        return (
            self._system.makeQualified(self._handle)
            .toUri()
            .toString()
            .replace(":///", ":/", 1)
        )

    def exists(self) -> bool:
        return self._system.exists(self._handle)

    def make(self) -> Location:
        """Create this directory and its parents if they do not exist."""
        self._system.mkdirs(self._handle)
        return self

    def listing(self) -> dict[str, int]:
        """Map entry names to modification times (epoch milliseconds), excluding hidden entries that Spark ignores."""
        if not self.exists():
            return {}
        entries = {
            entry.getPath().getName(): entry
            for entry in self._system.listStatus(self._handle)
        }
        return {
            name: entries[name].getModificationTime()
            for name in sorted(entries)
            if name[0] not in "_."
        }

    def find(self, *patterns: str) -> list[str]:
        """Return the relative paths under this directory that match any of the glob patterns."""
        escaped_path = re.sub(r"[][{}*?\\]", r"\\\g<0>", self.path)
        return [
            "/".join(entry.getPath().toString().split("/")[-pattern.count("/") - 1 :])
            for pattern in patterns
            for entry in self._system.globStatus(
                self._parse(f"{escaped_path}/{pattern}")
            )
            or ()
        ]

    def move_to(self, target: Location) -> None:
        """Rename this file or directory, creating any missing parent directories of the target."""
        self._system.mkdirs(target._handle.getParent())
        if not self._system.rename(self._handle, target._handle):
            raise OSError(f"cannot move {self.path} to {target.path}")

    def set_modified(self, epoch_millis: int) -> None:
        self._system.setTimes(self._handle, epoch_millis, -1)

    def write_text(self, text: str) -> None:
        """Write ``text`` to a new file at this path. An existing file is never overwritten."""
        stream = self._system.create(self._handle, False)
        try:
            stream.write(bytearray(text, "utf-8"))
        finally:
            stream.close()

    def read_text(self) -> str:
        stream = self._system.open(self._handle)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def remember(self, name: str, compute_text: Callable[[], str]) -> str:
        """Return the text of file ``name`` in this directory, calling ``compute_text`` to create it only if missing."""
        target_file = self / name
        if target_file.exists():
            return target_file.read_text()
        text = compute_text()
        temp_file = self / f"_{uuid4().hex}"
        temp_file.write_text(text)
        temp_file.move_to(target_file)
        return text

    def remove(self) -> None:
        """Recursively delete this directory. Use only on directories the caller created in this run."""
        self._system.delete(self._handle, True)

    def remove_on_exit(self) -> None:
        """Delete this directory when the application exits. Use only on directories the caller created in this run."""
        self._system.deleteOnExit(self._handle)

"""Small-file I/O and directory listings on any file system accessible to Spark."""

from __future__ import annotations

import os
from collections.abc import Iterator
from contextlib import contextmanager, suppress
from uuid import uuid4

from pyspark.sql import SparkSession


class HadoopFileSystem:
    """Wrapper around the Hadoop file system for ``location``."""

    def __init__(self, spark: SparkSession, location: str):
        sc = spark.sparkContext
        self._path = getattr(sc._jvm, "org.apache.hadoop.fs.Path")
        self._system = self._path(location).getFileSystem(sc._jsc.hadoopConfiguration())
        self._own: set[str] = set()

    def qualified(self, path: str) -> str:
        """Return the fully qualified path, including its scheme."""
        return self._system.makeQualified(self._path(path)).toString()

    def exists(self, path: str) -> bool:
        """Return whether a file or folder exists at the path."""
        return self._system.exists(self._path(path))

    def is_file(self, path: str) -> bool:
        """Return whether the path is a file."""
        return self._system.isFile(self._path(path))

    def is_flat_folder(self, path: str) -> bool:
        """Return whether the path is a folder with no subfolders."""
        return self._system.getContentSummary(self._path(path)).getDirectoryCount() == 1

    def size(self, path: str) -> int:
        """Return the size in bytes of a file, or of all files under a folder."""
        return self._system.getContentSummary(self._path(path)).getLength()

    def subfolders(self, folder: str) -> list[str]:
        """Return the sorted paths of direct subfolders; empty if the folder does not exist."""
        statuses = (
            self._system.listStatus(self._path(folder)) if self.exists(folder) else []
        )
        return sorted(
            f"{folder}/{s.getPath().getName()}" for s in statuses if s.isDirectory()
        )

    def make_folder(self, path: str) -> None:
        """Create a folder and its parents if they do not exist."""
        self._system.mkdirs(self._path(path))

    def read_text(self, path: str) -> str:
        """Read the contents of a UTF-8 file."""
        stream = self._system.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, path: str, text: str) -> None:
        """Write a UTF-8 file, overwriting it if it exists."""
        self.write_bytes(path, text.encode())

    def write_bytes(self, path: str, content: bytes) -> None:
        """Write bytes to a file, overwriting it if it exists."""
        stream = self._system.create(self._path(path))
        try:
            stream.write(content)
        finally:
            stream.close()

    def new_path(self, parent: str, prefix: str = "") -> str:
        """Generate a unique folder path and track it as owned; only owned paths can be deleted."""
        path = f"{parent}/{prefix}{uuid4().hex}"
        self._own.add(path)
        return path

    def remove_own(self, path: str) -> None:
        """Delete a folder allocated by this instance's ``new_path``, or a direct subfolder."""
        parent, _, name = path.rpartition("/")
        if path not in self._own and (
            parent not in self._own or name in ("", ".", "..")
        ):
            raise PermissionError(f"{path} was not made by this run")
        self._system.delete(self._path(path), True)
        self._own.discard(path)

    @contextmanager
    def temporary_folder(self, parent: str, prefix: str) -> Iterator[str]:
        """Create a uniquely named folder and delete it recursively on exit."""
        folder = self.new_path(parent, f"{prefix}-")
        self.make_folder(folder)
        try:
            yield folder
        finally:
            self.remove_own(folder)

    def create_text(self, path: str, text: str) -> bool:
        """Atomically create a text file; return False if the path already exists."""
        folder, _, name = path.rpartition("/")
        staging_path = f"{folder}/_drafts/{name}.{uuid4().hex}"
        self.write_text(staging_path, text)
        if self._system.getScheme() == "file":
            # A local rename overwrites silently, whereas a hard link fails if the path exists.
            with suppress(OSError):
                os.link(
                    *(self._path(p).toUri().getPath() for p in (staging_path, path))
                )
                return True
        return not self.exists(path) and self._system.rename(
            self._path(staging_path), self._path(path)
        )

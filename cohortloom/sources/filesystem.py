"""File operations using the Hadoop FileSystem API, so they work on any storage that Spark supports."""

from __future__ import annotations

import uuid
from collections.abc import Callable
from functools import partial

from pyspark.sql import SparkSession


class FileSystem:
    """A wrapper around the Hadoop file system for `location`."""

    def __init__(self, spark: SparkSession, location: str) -> None:
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._hadoop = self._path(location).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def exists(self, path: str) -> bool:
        return self._hadoop.exists(self._path(path))

    def qualified(self, path: str) -> str:
        """Return the fully qualified path, including its scheme."""
        return self._hadoop.makeQualified(self._path(path)).toString()

    def glob(self, pattern: str) -> list[str]:
        statuses = self._hadoop.globStatus(self._path(pattern)) or []
        return sorted(
            statuses[index].getPath().toString() for index in range(len(statuses))
        )

    def partition_values(self, folder: str, column: str) -> list[str]:
        """List the values of `column` that have a partition folder under `folder`."""
        return [path.rpartition("=")[2] for path in self.glob(f"{folder}/{column}=*")]

    def size_and_time(self, path: str) -> tuple[int, int] | None:
        """Return a file's size in bytes and modification time in epoch milliseconds, or None for a folder."""
        status = self._hadoop.getFileStatus(self._path(path))
        return (
            (status.getLen(), status.getModificationTime()) if status.isFile() else None
        )

    def make_folder(self, path: str) -> None:
        self._hadoop.mkdirs(self._path(path))

    def application_folder(self, parent: str) -> str:
        """Create a temporary folder in `parent` that is deleted when the application exits."""
        folder = f"{parent}/cohortloom-{uuid.uuid4().hex}"
        self.make_folder(folder)
        self._hadoop.deleteOnExit(self._path(folder))
        return folder

    def working_folder(self, parent: str) -> tuple[str, Callable[[], None]]:
        """Create a staging folder in `parent` that readers ignore, and return its path and a cleanup callback."""
        folder = f"{parent}/_working-{uuid.uuid4().hex}"
        self.make_folder(folder)
        return folder, partial(self._hadoop.delete, self._path(folder), True)

    def rename(self, source: str, target: str) -> None:
        if self.exists(target) or not self._hadoop.rename(
            self._path(source), self._path(target)
        ):
            raise OSError(f"could not rename {source} to {target}")

    def read_text(self, path: str) -> str:
        stream = self._hadoop.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, path: str, text: str) -> None:
        """Create a small file atomically by writing a temporary file and renaming it."""
        temp_path = f"{path}.draft"
        stream = self._hadoop.create(self._path(temp_path), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self.rename(temp_path, path)

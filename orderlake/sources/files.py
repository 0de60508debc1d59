"""Small-file I/O on any Hadoop-compatible file system (HDFS, an object store or local disk)."""

import uuid
from collections.abc import Callable

from pyspark.sql import SparkSession


class Folder:
    """A directory accessed using Spark's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = str(path).rstrip("/")
        self._path_class = spark._jvm.org.apache.hadoop.fs.Path
        self._fs = self._path_class(self.path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def _child(self, name: str):
        return self._path_class(f"{self.path}/{name}")

    def __contains__(self, name: str) -> bool:
        return self._fs.exists(self._child(name))

    def exists(self) -> bool:
        return self._fs.exists(self._path_class(self.path))

    def uri(self) -> str:
        """Return the normalized, fully qualified URI."""
        return self._fs.makeQualified(self._path_class(self.path)).toString()

    def create(self) -> None:
        self._fs.mkdirs(self._path_class(self.path))

    def create_temporary_child(self, prefix: str) -> str:
        """Create a uniquely named subdirectory that is deleted when the application exits."""
        name = f"{prefix}-{uuid.uuid4().hex}"
        self._fs.mkdirs(self._child(name))
        self._fs.deleteOnExit(self._child(name))
        return f"{self.path}/{name}"

    def names(self) -> list[str]:
        """List the directory's entry names, or return an empty list if it does not exist."""
        return [
            status.getPath().getName()
            for status in self._fs.globStatus(self._child("*")) or []
        ]

    def last_name(self, pattern: str) -> str | None:
        """Return the lexicographically last name matching a glob pattern, or None if nothing matches."""
        matches = self._fs.globStatus(self._child(pattern))
        return matches[len(matches) - 1].getPath().getName() if matches else None

    def read_text(self, name: str) -> str:
        stream = self._fs.open(self._child(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_once(self, name: str, write: Callable[[str], None]) -> None:
        """Call `write` on a hidden temporary path, then rename it to `name` so that the output appears atomically.

        Raises `FileExistsError` if `name` already exists.
        """
        temp_name = f".pending-{uuid.uuid4().hex}"
        write(f"{self.path}/{temp_name}")
        if name in self or not self._fs.rename(
            self._child(temp_name), self._child(name)
        ):
            raise FileExistsError(f"{self.path}/{name}")

    def _fill(self, path: str, text: str) -> None:
        stream = self._fs.create(self._path_class(path), True)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def write_text(self, name: str, text: str) -> None:
        """Write a file in place. This is not atomic, so readers may see a partial file."""
        self._fill(f"{self.path}/{name}", text)

    def write_text_once(self, name: str, text: str) -> None:
        self.write_once(name, lambda path: self._fill(path, text))

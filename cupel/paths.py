"""Basic file operations on any file system Spark is configured for."""

from __future__ import annotations

from collections.abc import Iterator
from copy import copy

from pyspark.sql import SparkSession


class StoragePath:
    """A path on local disk, HDFS or an object store, accessed through the Hadoop FileSystem API."""

    def __init__(self, spark: SparkSession, location: str):
        self._jvm = spark._jvm
        self._path = getattr(self._jvm, "org.apache.hadoop.fs.Path")(location)
        self._files = self._path.getFileSystem(spark._jsc.hadoopConfiguration())
        self._created = False

    def __truediv__(self, name: str) -> StoragePath:
        child = copy(self)
        child._path, child._created = self._path.suffix(f"/{name}"), False
        return child

    def uri(self) -> str:
        """Return the fully qualified URI, including the file system scheme."""
        return self._files.makeQualified(self._path).toUri().toString()

    def exists(self) -> bool:
        return self._files.exists(self._path)

    def file_size(self) -> int | None:
        """Return the file size in bytes, or None for a directory."""
        status = self._files.getFileStatus(self._path)
        return status.getLen() if status.isFile() else None

    def total_size(self) -> int:
        """Return the total size in bytes of all files in a directory, recursively."""
        return self._files.getContentSummary(self._path).getLength()

    def matches(self) -> list[str]:
        """Expand this path as a glob pattern and return the matching paths."""
        statuses = self._files.globStatus(self._path)
        if not statuses:
            return []
        # Join the paths in the JVM so the listing takes one Py4J call instead of several per entry.
        paths = getattr(self._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(statuses)
        scala_paths = getattr(self._jvm, "scala.Predef").genericWrapArray(paths)
        return scala_paths.mkString("\0").split("\0")

    def has_matches(self) -> bool:
        return bool(self._files.globStatus(self._path))

    def child_names(self) -> Iterator[str]:
        """Yield the names of a directory's entries. Paginated listings are fetched lazily."""
        if self.exists():
            entries = self._files.listStatusIterator(self._path)
            while entries.hasNext():
                yield entries.next().getPath().getName()

    def read_text(self) -> str:
        stream = self._files.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, text: str) -> None:
        self.write_bytes(text.encode())

    def write_bytes(self, content: bytes) -> None:
        stream = self._files.create(self._path, True)
        try:
            stream.write(content)
        finally:
            stream.close()

    def move_to(self, destination: StoragePath) -> None:
        """Rename this path to `destination`, which must not already exist."""
        if destination.exists():
            raise FileExistsError(destination._path.toString())
        if not self._files.exists(parent := destination._path.getParent()):
            self._files.mkdirs(parent)
        if not self._files.rename(self._path, destination._path):
            raise OSError(f"cannot move {self._path.toString()}")

    def create_folder(self) -> None:
        """Create the directory, which must not already exist."""
        if self.exists():
            raise FileExistsError(self._path.toString())
        self._files.mkdirs(self._path)
        self._created = True

    def remove_created_folder(self) -> None:
        """Delete the directory tree. Raise `PermissionError` unless this instance created it."""
        if not self._created:
            raise PermissionError(f"{self._path.toString()} was not created here")
        self._files.delete(self._path, True)

    def create_temporary_folder(self) -> None:
        """Create a directory that is deleted on application exit. It must not already exist."""
        self.create_folder()
        self._files.deleteOnExit(self._path)

"""Directory utilities for any file system supported by Spark."""

import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from urllib.parse import quote

from pyarrow import fs
from pyspark.sql import SparkSession


class HadoopDirectory:
    """Directory operations for listing, renaming and storing small metadata files. Does not handle row data.

    Wraps the Hadoop FileSystem API because PySpark has no file API of its own.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._path_class = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
        hadoop_path = self._path_class(str(path))
        self._system = hadoop_path.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )
        self._reserved: set[str] = set()
        self.path: str = self._system.makeQualified(hadoop_path).toString()

    def path_of(self, name: str) -> str:
        """Resolve ``name`` against this directory. Fully qualified paths are returned unchanged."""
        return self._child(name).toString()

    def has(self, name: str) -> bool:
        return self._system.exists(self._child(name))

    def names(self, subdir: str = ".") -> list[str]:
        """List sorted entry names, excluding those Spark treats as hidden. Empty if the directory is missing."""
        if not self.has(subdir):
            return []
        names = (
            status.getPath().getName()
            for status in self._system.listStatus(self._child(subdir))
        )
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def size_of(self, name: str) -> int:
        """Return the size in bytes of a file, or of all files under a subdirectory."""
        return self._system.getContentSummary(self._child(name)).getLength()

    def make(self, name: str) -> None:
        """Create a subdirectory if it does not exist."""
        self._system.mkdirs(self._child(name))

    def reserve(self, prefix: str) -> str:
        """Reserve a unique random name for a file or directory that the caller will write."""
        name = f"{prefix}{uuid.uuid4().hex}"
        self._reserved.add(name)
        return name

    def discard(self, name: str) -> None:
        """Delete data written under a name reserved by this instance. No-op for any other path."""
        parent, _, child = name.rpartition("/")
        if name in self._reserved or (
            parent in self._reserved and not child.startswith(".")
        ):
            self._system.delete(self._child(name), True)
            self._reserved.discard(name)

    @contextmanager
    def temporary(self, prefix: str) -> Iterator[str]:
        """Yield a fully qualified temporary path and delete anything left there on exit."""
        name = self.reserve(prefix)
        try:
            yield self.path_of(name)
        finally:
            self.discard(name)

    def move_in(self, source: str, name: str) -> None:
        """Rename a fully written file or directory to its final name, which must not already exist."""
        target = self._child(name)
        self._system.mkdirs(target.getParent())
        if self.has(name):
            raise FileExistsError(
                f"{self.path_of(name)} exists already; is another job writing here?"
            )
        if not self._system.rename(self._child(source), target):
            raise OSError(
                f"could not move {self.path_of(source)} to {self.path_of(name)}"
            )
        self._reserved.discard(source)

    def read_note(self, name: str) -> str:
        stream = self._system.open(self._child(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_note(self, name: str, text: str) -> None:
        """Create a small text file atomically."""
        temp_name = self.reserve("_draft-")
        stream = self._system.create(self._child(temp_name), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self.move_in(temp_name, name)

    def _child(self, name: str):
        return self._path_class(self.path, name)


def resolve_arrow_path(path: str) -> tuple[fs.FileSystem, str]:
    """Resolve a full path to a PyArrow file system and path, for Python tasks, which cannot access Hadoop."""
    if path.startswith(("file:", "/")):
        return fs.LocalFileSystem(use_mmap=True), re.sub("^file:/*", "/", path)
    return fs.FileSystem.from_uri(quote(re.sub("^s3[an]:", "s3:", path), safe=":/@"))


def to_sql_literal(path: str) -> str:
    """Escape a path as an SQL string literal, for statements that cannot be parameterized."""
    return "'" + path.replace("\\", "\\\\").replace("'", "\\'") + "'"

"""Path utilities for any Hadoop-compatible file system: local, HDFS or an object store."""

from __future__ import annotations

import copy
import re
import uuid
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor, wait

from pyspark.sql import SparkSession

# Reuse threads across calls, because each new thread has to open its own JVM connection.
_IO_THREAD_POOL = ThreadPoolExecutor(16, "file-requests")


def map_concurrently[T, R](func: Callable[[T], R], items: Iterable[T]) -> list[R]:
    """Apply a file system operation to each item concurrently, since calls to remote stores are I/O-bound.

    All calls finish before any exception is raised.
    """
    futures = [_IO_THREAD_POOL.submit(func, item) for item in items]
    wait(futures)
    return [future.result() for future in futures]


def escape_glob(location: str) -> str:
    """Escape glob metacharacters, since Spark's readers treat every path as a glob pattern."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", location)


class LakePath:
    """A file or directory path with the metadata operations that the DataFrame API lacks.

    Py4J call overhead far exceeds the cost of the operations themselves, so paths derived with ``/``
    share their JVM handles, and a directory listing is fetched as a single string.
    """

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self._new_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._paths_of = getattr(spark._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths
        self._as_text = getattr(
            spark._jvm, "org.apache.commons.lang3.ArrayUtils"
        ).toString
        path = self._new_path(str(location))
        self._files = path.getFileSystem(spark._jsc.hadoopConfiguration())
        self.location: str = self._files.makeQualified(path).toString()

    def __str__(self) -> str:
        return self.location

    def __repr__(self) -> str:
        return f"LakePath({self.location!r})"

    def __truediv__(self, name: str) -> LakePath:
        child = copy.copy(self)
        child.location = f"{self.location.rstrip('/')}/{name}"
        return child

    @property
    def _path(self):
        return self._new_path(self.location)

    @property
    def name(self) -> str:
        return self.location.rpartition("/")[2]

    @property
    def literal(self) -> str:
        """The glob-escaped location, safe to pass to a Spark reader."""
        return escape_glob(self.location)

    @property
    def uri(self) -> str:
        """The location as a percent-encoded URI."""
        return self._path.toUri().toString()

    def exists(self) -> bool:
        return self._files.exists(self._path)

    def children(self) -> list[LakePath]:
        """List the directory entries visible to Spark. Return an empty list if the directory does not exist."""
        path = self._path
        if not self._files.exists(path):
            return []
        # The format is "{dir/a,dir/b}". Names cannot contain slashes, so splitting on the directory prefix is safe.
        listing = self._as_text(self._paths_of(self._files.listStatus(path)))
        names = f",{listing[1:-1]}".split(f",{self / ''}")[1:]
        return [
            self / name for name in sorted(names) if not name.startswith(("_", "."))
        ]

    def make(self) -> None:
        self._files.mkdirs(self._path)

    def move_to(self, target: LakePath) -> None:
        if not self._files.rename(self._path, target._path):
            raise OSError(f"Could not move {self} to {target}")

    def read_text(self) -> str:
        stream = self._files.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, text: str) -> None:
        stream = self._files.create(self._path, True)
        try:
            stream.write(text.encode())
        finally:
            stream.close()


class WorkFolder:
    """A uniquely named temporary directory. This library never deletes anything outside such directories."""

    def __init__(self, parent: LakePath, prefix: str):
        self.path = parent / f"{prefix}-{uuid.uuid4().hex}"
        self.path.make()

    def remove(self, name: str | None = None) -> None:
        """Recursively delete the named entry, or the whole directory if no name is given."""
        target = self.path / name if name else self.path
        target._files.delete(target._path, True)

    def remove_at_exit(self) -> None:
        self.path._files.deleteOnExit(self.path._path)

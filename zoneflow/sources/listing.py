"""Distributed file listing and file access on the executors.

Spark's file sources collect all paths in driver memory, skip empty files and names that start with ``_`` or ``.``,
and can fail on names containing a colon. Files named by external systems are therefore listed here, into a DataFrame.
"""

import logging
import os
import uuid
from collections import deque
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cached_property, partial
from itertools import batched

import pyarrow as pa
from pyarrow.fs import FileInfo, FileSelector, FileSystem, FileType, LocalFileSystem
from pyspark.sql import DataFrame

from zoneflow.operators.joins import union_by_name
from zoneflow.scratch import store
from zoneflow.sources.paths import LakePath
from zoneflow.workers import map_rows

log = logging.getLogger(__name__)

# ``location`` is relative to the listed directory.
FILES = pa.schema(
    {
        "location": pa.string(),
        "modified_at": pa.timestamp("us", "UTC"),
        "length": pa.int64(),
    }
)
# After listing this many entries, a task defers its unvisited subdirectories to other tasks.
ENTRIES_PER_TASK = 20_000
# Maximum number of entries held in memory when listing a directory on a local file system.
ENTRIES_PER_BATCH = 1024
# Non-retryable errors for a single file. Any other error fails the task, which Spark then retries.
LASTING_ERRORS = (
    FileNotFoundError,
    PermissionError,
    IsADirectoryError,
    NotADirectoryError,
)


@dataclass(frozen=True)
class SharedFolder:
    """A directory that Python workers access through PyArrow."""

    uri: str

    @classmethod
    def at(cls, folder: LakePath) -> "SharedFolder":
        # Arrow uses the s3:// scheme instead of Hadoop's s3a://.
        return cls(folder.uri.replace("s3a://", "s3://", 1))

    def entries(self, folder: str) -> Iterator[FileInfo]:
        """Yield a directory's entries. Local listings are batched; on other stores, Arrow loads the full listing."""
        fs, path = self._find(folder)
        if not isinstance(fs, LocalFileSystem):
            yield from fs.get_file_info(FileSelector(path, allow_not_found=True))
        elif fs.get_file_info(path).type != FileType.NotFound:
            with os.scandir(path.encode()) as dir_entries:
                for batch in batched(dir_entries, ENTRIES_PER_BATCH):
                    yield from fs.get_file_info([entry.path for entry in batch])

    def entry(self, name: str) -> FileInfo:
        fs, path = self._find(name)
        return fs.get_file_info(path)

    def open(self, name: str) -> pa.NativeFile:
        fs, path = self._find(name)
        return fs.open_input_file(path)

    def mapped(self, name: str) -> pa.Buffer:
        """Return the contents of an immutable file. Local files are memory-mapped, so pages are read on demand."""
        fs, path = self._find(name)
        with (
            pa.memory_map(path) if isinstance(fs, LocalFileSystem) else self.open(name)
        ) as file:
            return file.read_buffer()

    def write(self, name: str, content: Iterable[bytes]) -> None:
        """Write a file atomically."""
        fs, path = self._find(name)
        parent = path.rpartition("/")[0]
        temp_path = f"{parent}/_{uuid.uuid4().hex}"
        fs.create_dir(parent)
        with fs.open_output_stream(temp_path, compression=None) as file:
            for block in content:
                file.write(block)
        fs.move(temp_path, path)

    def _find(self, name: str) -> tuple[FileSystem, str]:
        fs, root = self._storage
        return fs, f"{root}/{name}".rstrip("/")

    @cached_property
    def _storage(self) -> tuple[FileSystem, str]:
        return FileSystem.from_uri(self.uri)


def list_files(root: LakePath, deep: bool = True) -> DataFrame:
    """List the files in ``root``, recursively if ``deep`` is set.

    Return a materialized DataFrame with the ``FILES`` schema, which is empty if the directory does not exist.
    """
    dirs_df = root.spark.range(1, numPartitions=1).selectExpr("'' AS location")
    file_dfs = []
    walk = partial(_walk, SharedFolder.at(root), deep, ENTRIES_PER_TASK)
    while True:
        entries_df = store(map_rows(dirs_df, walk, FILES), "files")
        file_dfs.append(entries_df.filter("length IS NOT NULL"))
        dirs_df = entries_df.filter("length IS NULL")
        if not deep or dirs_df.isEmpty():
            return union_by_name(file_dfs)
        dirs_df = dirs_df.repartition(4 * root.spark.sparkContext.defaultParallelism)


def stat_files(root: LakePath, locations_df: DataFrame) -> DataFrame:
    """Return a materialized DataFrame with one ``FILES`` row per ``location``. Missing files have a null length."""
    folder = SharedFolder.at(root)

    def stat_partition(rows: Iterator[dict]) -> Iterator[dict]:
        return (
            _file_metadata(row["location"], folder.entry(row["location"]))
            for row in rows
        )

    return store(
        map_rows(
            locations_df.repartition(root.spark.sparkContext.defaultParallelism),
            stat_partition,
            FILES,
        ),
        "files",
    )


def _walk(
    root: SharedFolder, deep: bool, allowance: int, folders: Iterator[dict]
) -> Iterator[dict]:
    """Yield file metadata for ``folders``. Subdirectories deferred to other tasks are yielded without a length."""
    queue = deque(folder["location"] for folder in folders)
    n_assigned = len(queue)
    while queue and (n_assigned > 0 or allowance > 0):
        prefix = queue.popleft()
        # Opening a directory takes about as long as listing 20 entries.
        n_assigned = n_assigned - 1
        allowance = allowance - 20
        try:
            for entry in root.entries(prefix):
                allowance -= 1
                if entry.is_file:
                    yield _file_metadata(prefix + _name(entry), entry)
                elif deep and entry.type == FileType.Directory:
                    subdir = f"{prefix}{_name(entry)}/"
                    if allowance > 0:
                        queue.append(subdir)
                    else:
                        yield {"location": subdir}
        except LASTING_ERRORS as error:
            log.warning("The folder %s cannot be listed: %s", prefix, error)
    yield from ({"location": prefix} for prefix in queue)


def _name(entry: FileInfo) -> str:
    try:
        return entry.base_name
    except UnicodeDecodeError as error:
        # Lossy decoding changes the name, so the file will be reported as missing.
        return error.object.decode(errors="replace")


def _file_metadata(location: str, entry: FileInfo) -> dict:
    if not entry.is_file:
        return {"location": location}
    # Truncate to milliseconds for consistent precision across file systems.
    return {
        "location": location,
        "modified_at": entry.mtime_ns // 10**6 * 1000,
        "length": entry.size,
    }

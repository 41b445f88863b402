"""Scratch space on the cluster's shared storage, so intermediate results survive executor loss."""

import tempfile
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

from zoneflow.session import is_local
from zoneflow.sources.paths import LakePath, WorkFolder

_scope: ContextVar[ExitStack | None] = ContextVar("scratch_scope", default=None)


def shared_root(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may do without the setting."""
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        if not is_local(spark):
            raise ValueError(
                "Set spark.checkpoint.dir to a folder that all executors share."
            )
        temp_folder = WorkFolder(
            LakePath(spark, f"file:{tempfile.gettempdir()}"), "zoneflow"
        )
        temp_folder.remove_at_exit()
        root = str(temp_folder.path)
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Remove this scope's scratch folders on exit, so they do not accumulate in a long-running stream."""
    with ExitStack() as cleanup:
        cleanup.callback(_scope.reset, _scope.set(cleanup))
        yield


def scratch_folder(spark: SparkSession, purpose: str) -> WorkFolder:
    """Create an empty folder, removed when the enclosing ``scratch_scope`` ends or, if unscoped, at application exit."""
    folder = WorkFolder(LakePath(spark, shared_root(spark)), f"zoneflow-{purpose}")
    if cleanup := _scope.get():
        cleanup.callback(folder.remove)
    else:
        folder.remove_at_exit()
    return folder


def checkpoint(rows: DataFrame) -> DataFrame:
    """Materialize a DataFrame and truncate its lineage with a reliable checkpoint."""
    shared_root(rows.sparkSession)
    return rows.checkpoint()


def store(rows: DataFrame, purpose: str) -> DataFrame:
    """Materialize like ``checkpoint``, but as Parquet for compression, pruning and optimizer size statistics."""
    return IterationStore(rows.sparkSession, purpose).advance(rows)


def keep(rows: DataFrame) -> DataFrame:
    """Lazily persist a DataFrame until the enclosing ``scratch_scope`` ends.

    Data is cached on executor disks rather than in memory, and partitioning is preserved. Lost partitions are
    recomputed, and writing to a source table invalidates the entire cache.
    """
    if not rows.storageLevel.useDisk:
        rows.persist(StorageLevel.DISK_ONLY)
        if cleanup := _scope.get():
            cleanup.callback(rows.unpersist)
    return rows


class IterationStore:
    """Stores an iterative algorithm's state as Parquet, keeping only the latest iteration.

    Unlike a checkpoint, a written table gives the optimizer accurate size statistics. Size estimates
    for repeated self-joins would otherwise grow without bound.
    """

    def __init__(self, spark: SparkSession, purpose: str):
        self._folder = scratch_folder(spark, purpose)
        self._step = 0

    def advance(self, rows: DataFrame) -> DataFrame:
        """Write the next state and read it back. Earlier states can no longer be read."""
        self._step += 1
        step_path = self._folder.path / str(self._step)
        rows.write.parquet(str(step_path))
        self._folder.remove(str(self._step - 1))
        return rows.sparkSession.read.schema(rows.schema).parquet(step_path.literal)

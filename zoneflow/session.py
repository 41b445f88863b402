"""SparkSession helpers and the default Spark configuration for the jobs."""

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

DEFAULT_SPARK_CONF = {
    # Optimize skewed joins even if that adds a shuffle downstream.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Even a small batch writes a file to every date partition, so preserve write parallelism.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "8k",
    # Streams accept arbitrarily late data, so their state may not fit in the JVM heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def build_session(
    name: str = "zoneflow", conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a tuned SparkSession. The master is set by ``spark-submit`` or ``conf``."""
    defaults = {
        "spark.sql.session.timeZone": "UTC",
        # Recording a Python call site per column makes wide plans several times slower to build.
        "spark.python.sql.dataFrameDebugging.enabled": "false",
        # A micro-batch runs more plans than the default codegen cache holds, which would force recompilation.
        "spark.sql.codegen.cache.maxEntries": "2000",
    }
    return tune(
        SparkSession.builder.appName(name)
        .config(map={**defaults, **(conf or {})})
        .getOrCreate()
    )


def tune(spark: SparkSession) -> SparkSession:
    """Apply performance defaults for config keys that are not already set. These do not affect results."""
    for key, value in (
        DEFAULT_SPARK_CONF | (_local_spark_conf(spark) if is_local(spark) else {})
    ).items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


def _local_spark_conf(spark: SparkSession) -> dict[str, str]:
    cores = str(spark.sparkContext.defaultParallelism)
    return {
        # Spark's defaults target clusters: 200 state stores, and one task per listed directory.
        "spark.sql.shuffle.partitions": cores,
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": cores,
        # Local files are cheap to open, so pack more small files into each task.
        "spark.sql.files.openCostInBytes": "256k",
        # On a local file system, the default manager spawns several processes per checkpoint file.
        "spark.sql.streaming.checkpointFileManagerClass": (
            "org.apache.spark.sql.execution.streaming.checkpointing.FileSystemBasedCheckpointFileManager"
        ),
    }


def is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.partition("[")[0] == "local"


def with_settings(spark: SparkSession, overrides: Mapping[str, str]) -> SparkSession:
    """Return a new session with config overrides, so that concurrent jobs are not affected by them."""
    new_session = spark.newSession()
    for key, value in {
        **spark.conf.getAll,
        **overrides,
    }.items() - new_session.conf.getAll.items():
        new_session.conf.set(key, value)
    return new_session


def create_small_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: str | StructType
) -> DataFrame:
    """Create a DataFrame from a few driver-side rows, using Arrow to avoid a job that needs Python workers."""
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct_type.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame for reuse across actions and unpersist it on exit."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def run_in_parallel(spark: SparkSession, jobs: Sequence[Callable]) -> list:
    """Run independent Spark actions concurrently in the caller's job group and return their results."""
    with ThreadPoolExecutor(max(len(jobs), 1)) as pool:
        futures = [pool.submit(inheritable_thread_target(spark)(job)) for job in jobs]
        return [future.result() for future in futures]

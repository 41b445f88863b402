"""Partitioned tables whose writes can be interrupted at any point and safely retried.

A table is a plain Spark directory of ``column=value`` partitions, which any tool can read. Spark's own
appends and partition overwrites leave it partially updated if the application fails during the commit.
Each change is therefore staged in full under ``_staging``, with a commit record (the ``note`` file)
describing how to apply it, and only then applied. The next writer completes any pending commit that
it finds. Concurrent writers are not supported.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Collection, Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property, partial
from itertools import accumulate, batched
from typing import NamedTuple
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    lit,
    monotonically_increasing_id,
    nullif,
    sha2,
    when,
)
from pyspark.sql.types import StructType

from zoneflow.operators.joins import union_by_name, null_safe_anti_join
from zoneflow.session import run_in_parallel, create_small_dataframe, with_settings
from zoneflow.sources.formats import BINARY_FILE_SCHEMA, PARQUET, FileFormat
from zoneflow.sources.paths import LakePath, WorkFolder, map_concurrently

# Spark's partition name for null values.
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
# Without a shuffle, each write task sorts all the staged rows it reads, which decompress to many times their size.
SMALL_SPLIT_CONF = {"spark.sql.files.maxPartitionBytes": "16m"}


class Batch(NamedTuple):
    """A writer ID and batch number for idempotent writes. A table skips batches it has already committed."""

    writer: str
    number: int


@dataclass(frozen=True)
class Table:
    """A file-based table with a declared schema and one partition column.

    Partitions are identified by *name*: the value in their directory name, as a string.
    """

    path: LakePath
    schema: str
    partition: str
    file_format: FileFormat = PARQUET
    # Shuffle before writing to avoid small files and to split large partitions across tasks.
    rebalance: bool = True

    @property
    def spark(self) -> SparkSession:
        return self.path.spark

    @cached_property
    def columns(self) -> list[str]:
        return StructType.fromDDL(self.schema).names

    def folders(self) -> dict[str, LakePath]:
        """Return the existing partition directories, keyed by partition name."""
        prefix = f"{self.partition}="
        children = (
            child for child in self.path.children() if child.name.startswith(prefix)
        )
        return {unquote(child.name.removeprefix(prefix)): child for child in children}

    def partition_name(self) -> Column:
        """Return an expression for each row's partition name."""
        return coalesce(col(self.partition).cast("string"), lit(NULL_PARTITION))

    def partitions_of(self, df: DataFrame) -> set[str]:
        """Collect the distinct partition names in ``df``. The driver receives one short string per partition."""
        return {
            name for (name,) in df.select(self.partition_name()).distinct().collect()
        }

    def read(
        self, partitions: Collection[str] | None = None, with_file: bool = False
    ) -> DataFrame:
        """Read the whole table, or the given partitions without listing the others. A missing table reads as empty.

        ``with_file`` adds a ``_file`` column with each row's file name, or null for staged rows. Filters on it prune
        files before any are opened.
        """
        for staging_dir, commit in self._unfinished():
            if commit["replace"]:
                # These partitions may be partially overwritten, but the staged rows are their complete new contents.
                requested = (
                    {*self.folders(), *commit["replace"]}
                    if partitions is None
                    else set(partitions)
                )
                staged_df = self._staged_rows(staging_dir).filter(
                    self.partition_name().isin(requested)
                )
                return union_by_name(
                    [
                        self._read_folders(
                            requested - commit["replace"].keys(), with_file
                        ),
                        staged_df,
                    ]
                )
        return self._read_folders(partitions, with_file)

    def files(self) -> DataFrame:
        """Return each file's partition, name and size as ``(name, _file, length)``, using only the file listing."""
        folders = [folder.literal for folder in self.folders().values()]
        if not folders:
            return create_small_dataframe(
                self.spark, [], "name string, _file string, length bigint"
            )
        reader = self.spark.read.format("binaryFile").schema(
            f"{BINARY_FILE_SCHEMA}, `{self.partition}` string"
        )
        name = coalesce(self.partition, lit(NULL_PARTITION)).alias("name")
        return reader.load(folders, basePath=str(self.path)).select(
            name, _file_name(), "length"
        )

    def file_sizes(self) -> DataFrame:
        """Return each partition's file count and total size as ``(name, n_files, n_bytes)``."""
        return (
            self.files()
            .groupBy("name")
            .agg(count("*").alias("n_files"), F.sum("length").alias("n_bytes"))
        )

    def overwrite(self, df: DataFrame) -> None:
        """Overwrite the whole table. Partitions that are absent from ``df`` are truncated.

        The data is written once, to a temporary location, and Spark swaps the partitions only when all are complete.
        A failed write therefore leaves the previous table intact. If the swap is interrupted, rerun the job.
        """
        self.recover()
        if existing := self.folders():
            self._overwrite_partitions(df, dict.fromkeys(existing))
        else:
            self._writer(df).mode("overwrite").option(
                "partitionOverwriteMode", "static"
            ).save(str(self.path))
            self._fix_names(self.folders().values())

    def overwrite_some(self, partitions: Collection[str], df: DataFrame) -> None:
        """Like ``overwrite``, but only for the given partitions. ``df`` must not read from this table."""
        self.recover()
        if partitions:
            self._overwrite_partitions(
                df.filter(self.partition_name().isin(*partitions)),
                dict.fromkeys(partitions),
            )

    def append(self, df: DataFrame, batch: Batch | None = None) -> None:
        """Append rows as new files. An interrupted append either has no effect or is completed by the next writer."""
        self.recover()
        if not self.has_taken(batch):
            self._change(self._writer(df), {"replace": None, "batch": batch})

    def update(
        self,
        partitions: Collection[str],
        transform: Callable[[DataFrame], DataFrame],
        batch: Batch | None = None,
    ) -> None:
        """Rewrite the given partitions by applying ``transform`` to their rows. Other partitions are untouched."""
        self.recover()
        if not partitions or self.has_taken(batch):
            return
        updated_df = transform(self.read(partitions))
        if self.folders().keys().isdisjoint(partitions):
            self.append(updated_df, batch)
        else:
            self._replace(updated_df, dict.fromkeys(partitions), batch)

    def rewrite(self, file_counts: Mapping[str, int]) -> None:
        """Rewrite each named partition with its rows distributed evenly across the given number of files."""
        self.recover()
        if file_counts:
            self._replace(self.read(file_counts), file_counts)

    def upsert(self, df: DataFrame, keys: Sequence[str]) -> None:
        """Insert rows, replacing existing rows with the same key. The key must determine the partition."""
        self.update(
            self.partitions_of(df),
            lambda target_df: null_safe_anti_join(target_df, df, keys).unionByName(df),
        )

    def last_batch(self, writer_id: str) -> int:
        """Return the writer's last committed batch number, or -1 if there is none."""
        marker = self.path / "_batches" / writer_id
        return int(marker.read_text()) if marker.exists() else -1

    def has_taken(self, batch: Batch | None) -> bool:
        return batch is not None and self.last_batch(batch.writer) >= batch.number

    def recover(self) -> None:
        """Complete an interrupted writer's pending commits. Call this before any read that a write depends on."""
        for staging_dir, commit in self._unfinished():
            self._apply(staging_dir, commit)
            (staging_dir / "finished").write_text("")

    def _unfinished(self) -> Iterator[tuple[LakePath, dict]]:
        for staging_dir in (self.path / "_staging").children():
            if (staging_dir / "note").exists() and not (
                staging_dir / "finished"
            ).exists():
                yield staging_dir, json.loads((staging_dir / "note").read_text())

    def _read_folders(
        self, partitions: Collection[str] | None, with_file: bool
    ) -> DataFrame:
        selected = [
            folder
            for name, folder in self.folders().items()
            if partitions is None or name in partitions
        ]
        if not selected:
            return create_small_dataframe(
                self.spark,
                [],
                f"{self.schema}, _file string" if with_file else self.schema,
            )
        reader = self.file_format.reader(self.spark, self._file_schema).option(
            "basePath", str(self.path)
        )
        df = self._from_files(reader.load([folder.literal for folder in selected]))
        return (
            df.select(*self.columns, _file_name())
            if with_file
            else df.select(*self.columns)
        )

    def _staged_rows(
        self, staging_dir: LakePath, small_splits: bool = False
    ) -> DataFrame:
        spark = (
            with_settings(self.spark, SMALL_SPLIT_CONF) if small_splits else self.spark
        )
        return spark.read.schema(self.schema).parquet((staging_dir / "rows").literal)

    def _replace(
        self,
        df: DataFrame,
        file_counts: Mapping[str, int | None],
        batch: Batch | None = None,
    ) -> None:
        writer = PARQUET.writer(df.select(*self.columns)).option("compression", "zstd")
        self._change(writer, {"replace": dict(file_counts), "batch": batch})

    def _change(self, writer: DataFrameWriter, commit: dict) -> None:
        staging = WorkFolder(self.path / "_staging", "change")
        writer.save(str(staging.path / "rows"))
        (staging.path / "draft").write_text(json.dumps(commit))
        (staging.path / "draft").move_to(staging.path / "note")
        self._apply(staging.path, commit)
        # Delete the commit record first so that recovery never reapplies partially deleted data.
        staging.remove("note")
        staging.remove()

    def _apply(self, staging_dir: LakePath, commit: dict) -> None:
        if commit["replace"] is None:
            self._move_in(staging_dir / "rows")
        else:
            self._overwrite_partitions(
                self._staged_rows(staging_dir, small_splits=not self.rebalance),
                commit["replace"],
            )
        if commit["batch"]:
            writer_id, batch_id = commit["batch"]
            (self.path / "_batches" / writer_id).write_text(str(batch_id))

    def _move_in(self, source_dir: LakePath) -> None:
        """Move new partitions as whole directories. For existing ones, move each file directly to its final name."""
        existing = {folder.name for folder in self.path.children()}
        folders = source_dir.children()
        new_folders = [folder for folder in folders if folder.name not in existing]
        self._fix_names(new_folders)
        map_concurrently(
            lambda folder: folder.move_to(self.path / folder.name), new_folders
        )
        self._move_files(
            {
                folder: self.path / folder.name
                for folder in folders
                if folder.name in existing
            }
        )

    def _fix_names(self, folders: Iterable[LakePath]) -> None:
        if self.file_format.needs_renaming:
            self._move_files({folder: folder for folder in folders})

    def _move_files(self, targets: Mapping[LakePath, LakePath]) -> None:
        listings = zip(map_concurrently(LakePath.children, targets), targets.values())
        final_name = self.file_format.final_name
        moves = (
            (file, target / final_name(file.name))
            for files, target in listings
            for file in files
        )
        map_concurrently(
            lambda move: LakePath.move_to(*move),
            (move for move in moves if str(move[0]) != str(move[1])),
        )

    def _overwrite_partitions(
        self, df: DataFrame, file_counts: Mapping[str, int | None]
    ) -> None:
        existing = self.folders()
        target_folders = [
            folder for name, folder in existing.items() if name in file_counts
        ]
        files_before = map_concurrently(_list_file_names, target_folders)
        writer = (
            self._sized_writer(df, file_counts)
            if all(file_counts.values())
            else self._writer(df)
        )
        writer.mode("overwrite").option("partitionOverwriteMode", "dynamic").save(
            str(self.path)
        )
        # Spark never reuses file names, so an unchanged listing means the partition had no new rows and was skipped.
        files_after = map_concurrently(_list_file_names, target_folders)
        stale_folders = [
            folder
            for folder, old, new in zip(target_folders, files_before, files_after)
            if old == new
        ]
        for folders in batched(stale_folders, 8):
            run_in_parallel(
                self.spark,
                [partial(self._overwrite_with_nothing, folder) for folder in folders],
            )
        self._fix_names(
            folder
            for name, folder in self.folders().items()
            if name in file_counts or name not in existing
        )

    def _overwrite_with_nothing(self, folder: LakePath) -> None:
        """Truncate a partition. A marker lists the resulting files so that later rebuilds can skip this step."""
        marker = folder / f"_no_rows_as_{self.file_format.extension}"
        if not marker.exists() or marker.read_text() != json.dumps(
            _list_file_names(folder)
        ):
            empty_df = create_small_dataframe(self.spark, [], self._file_schema).drop(
                self.partition
            )
            self.file_format.writer(empty_df).mode("overwrite").save(str(folder))
            self._fix_names([folder])
            marker.write_text(json.dumps(_list_file_names(folder)))

    def _writer(self, df: DataFrame) -> DataFrameWriter:
        df = self._to_files(df.select(*self.columns))
        if self.rebalance:
            df = df.hint("rebalance", self.partition)
        return self.file_format.writer(df, [self.partition])

    def _sized_writer(
        self, df: DataFrame, file_counts: Mapping[str, int]
    ) -> DataFrameWriter:
        """Return a writer that runs one task per output file."""
        task_offsets = accumulate(file_counts.values(), initial=0)
        layout_rows = zip(file_counts, file_counts.values(), task_offsets)
        layout_df = create_small_dataframe(
            self.spark, layout_rows, "_name string, _files int, _first int"
        )
        task_id = (col("_first") + monotonically_increasing_id() % col("_files")).cast(
            "int"
        )
        repartitioned_df = df.join(
            layout_df, self.partition_name() == col("_name")
        ).repartitionById(sum(file_counts.values()), task_id)
        return self.file_format.writer(
            self._to_files(repartitioned_df.select(*self.columns)), [self.partition]
        )

    @cached_property
    def _file_schema(self) -> StructType:
        return StructType.fromDDL(self.schema)

    def _to_files(self, df: DataFrame) -> DataFrame:
        return df

    def _from_files(self, df: DataFrame) -> DataFrame:
        return df


@dataclass(frozen=True)
class TextPartitionedTable(Table):
    """A table partitioned by an unvalidated string column.

    A value that is not a valid directory name, such as a whole line without a space, must not fail the write.
    Its partition is named ``~`` plus a hash. On read, ``token`` recomputes the value from the row; if ``token``
    is not set, the files store the value in an extra column.
    """

    token: Callable[[], Column] | None = None

    def partition_name(self) -> Column:
        value = col(self.partition)
        return (
            when(self._is_odd(value), concat(lit("~"), sha2(value, 256)))
            .when(value != "", value)
            .otherwise(NULL_PARTITION)
        )

    @staticmethod
    def _is_odd(value: Column) -> Column:
        # Names reserved by Spark and Hadoop end in an underscore.
        return ~value.rlike(r"\A[ -}]{0,64}(?<!_)\z")

    @cached_property
    def _file_schema(self) -> StructType:
        schema = StructType.fromDDL(self.schema)
        return schema if self.token else schema.add("odd_token", "string")

    def _to_files(self, df: DataFrame) -> DataFrame:
        if not self.token:
            value = col(self.partition)
            df = df.withColumn("odd_token", when(self._is_odd(value), value))
        return df.withColumn(
            self.partition, nullif(self.partition_name(), lit(NULL_PARTITION))
        )

    def _from_files(self, df: DataFrame) -> DataFrame:
        name = col(self.partition)
        original_value = self.token() if self.token else col("odd_token")
        return df.withColumn(
            self.partition, when(name.startswith("~"), original_value).otherwise(name)
        )


def _file_name() -> Column:
    return col("_metadata.file_name").alias("_file")


def _list_file_names(folder: LakePath) -> list[str]:
    return [file.name for file in folder.children()]

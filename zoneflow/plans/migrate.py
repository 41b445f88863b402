"""Migration: import the raw zone written by a legacy consumer."""

import hashlib
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    coalesce,
    col,
    count,
    expr,
    isnotnull,
    isnull,
    lit,
    when,
    zeroifnull,
)

from zoneflow.datasets import FEEDS, LOGS, USER_ACTIONS
from zoneflow.functions import csv_text
from zoneflow.operators import messages, records
from zoneflow.operators.joins import union_by_name
from zoneflow.scratch import scratch_scope, store
from zoneflow.session import run_in_parallel
from zoneflow.sources.landing import matches
from zoneflow.sources.old_raw_zone import (
    DATA_FILE_PATTERN,
    OldRawZone,
    with_dataset_and_day,
)
from zoneflow.sources.paths import LakePath
from zoneflow.sources.raw_zone import RawZone
from zoneflow.sources.table import Batch, Table

_FEEDS = (*FEEDS, USER_ACTIONS)
_COUNTS = ("n_files", "n_unreadable", "n_landed", "n_quarantined")


@dataclass(frozen=True)
class Migration:
    """Migrates the records of a legacy raw zone into the current one, exactly once.

    A record lands if its event date matches its partition folder, and is quarantined otherwise. The legacy consumer
    stored user actions with the server logs; they are identified by their header. Each table commits the migration as
    a single batch, so reruns are idempotent after both interrupted and completed runs. Pause the consumer until the
    migration has finished.
    """

    old: OldRawZone
    raw: RawZone

    @property
    def files(self) -> Table:
        """The status of each legacy file: ``taken``, ``skipped`` or ``unreadable``."""
        return Table(
            self._folder / "files",
            "path string, dataset string, dt string, status string",
            "status",
        )

    @property
    def quarantine(self) -> Table:
        """The rejected records, with their original text."""
        schema = "dataset string, dt string, path string, position bigint, reason string, text string"
        return Table(self._folder / "quarantine", schema, "dataset")

    def run(self) -> DataFrame:
        """Run the migration and return file and record counts by dataset and date partition."""
        summary = self._per_day("summary", *_COUNTS)
        summary.recover()
        if not summary.has_taken(self._batch):
            with scratch_scope():
                summary.append(self._migrate(), self._batch)
        return summary.read()

    def _migrate(self) -> DataFrame:
        all_files = self.old.folder.files()
        data_files = all_files.filter(matches(DATA_FILE_PATTERN))
        decoded = store(
            _decode_and_validate(self.old.folder.records(data_files)), "old-records"
        )
        is_file_error = expr("reason IS NOT NULL AND text IS NULL")
        self.files.append(
            self._statuses(all_files, decoded.filter(is_file_error)), self._batch
        )

        # Save baseline row counts first, so that landed records can still be counted after an interruption.
        decoded = decoded.filter(~is_file_error)
        baseline_counts = self._per_day("before", "n_landed")
        valid_df = decoded.filter("reason IS NULL")
        baseline_counts.append(self._stored(valid_df), self._batch)
        writes = [
            partial(self.raw.table(feed).append, messages.to_raw_rows(valid_df, feed))
            for feed in _FEEDS
        ]
        writes.append(
            partial(self.quarantine.append, decoded.filter("reason IS NOT NULL"))
        )
        run_in_parallel(
            self.raw.path.spark, [partial(write, self._batch) for write in writes]
        )

        processed_files = self.files.read().filter("status <> 'skipped'")
        count_dfs = [
            processed_files.selectExpr(
                "dataset",
                "dt",
                "1 AS n_files",
                "int(status = 'unreadable') AS n_unreadable",
            ),
            self._stored(valid_df),
            baseline_counts.read().withColumn("n_landed", -col("n_landed")),
            self.quarantine.read().selectExpr("dataset", "dt", "1 AS n_quarantined"),
            decoded.selectExpr("dataset", "dt", "1 AS n_read"),
        ]
        totals = (zeroifnull(F.sum(name)).alias(name) for name in (*_COUNTS, "n_read"))
        summary = store(
            union_by_name(count_dfs).groupBy("dataset", "dt").agg(*totals), "summary"
        )
        if mismatch := summary.filter("n_landed + n_quarantined <> n_read").first():
            raise RuntimeError(
                f"The migrated records do not add up to those that were read: {mismatch}"
            )
        return summary

    def _statuses(self, files: DataFrame, file_errors: DataFrame) -> DataFrame:
        headers = self.old.folder.headers(
            files.filter(matches(DATA_FILE_PATTERN) & matches(f"{LOGS.dataset}/.*"))
        )
        status = (
            when(~matches(DATA_FILE_PATTERN), "skipped")
            .when(isnull("reason"), "taken")
            .otherwise("unreadable")
        )
        return (
            with_dataset_and_day(files.select("path"))
            .join(headers, "path", "left")
            .join(
                file_errors.groupBy("path").agg(F.min("reason").alias("reason")),
                "path",
                "left",
            )
            .withColumns({"dataset": _resolve_dataset(), "status": status})
        )

    def _stored(self, incoming: DataFrame) -> DataFrame:
        """Count the records currently in each raw zone partition targeted by ``incoming``."""
        counts = []
        for feed in _FEEDS:
            table = self.raw.table(feed)
            table.recover()
            df = table.read(
                table.partitions_of(incoming.filter(col("topic") == feed.topic))
            )
            counts.append(
                df.groupBy(lit(feed.dataset).alias("dataset"), "dt").agg(
                    count("*").alias("n_landed")
                )
            )
        return union_by_name(counts)

    def _per_day(self, table_name: str, *count_cols: str) -> Table:
        schema = ", ".join(
            [
                "dataset string, dt string",
                *(f"{column} bigint" for column in count_cols),
            ]
        )
        return Table(self._folder / table_name, schema, "dataset")

    @property
    def _batch(self) -> Batch:
        return Batch(
            f"migration-{hashlib.sha256(str(self.old.root).encode()).hexdigest()[:16]}",
            0,
        )

    @property
    def _folder(self) -> LakePath:
        return self.raw.path / "migrations" / self._batch.writer


def _resolve_dataset() -> Column:
    is_user_actions = (col("dataset") == LOGS.dataset) & array_contains(
        "header", USER_ACTIONS.id_field
    )
    return when(is_user_actions, USER_ACTIONS.dataset).otherwise(col("dataset"))


def _decode_and_validate(legacy_records: DataFrame) -> DataFrame:
    """Decode records as the consumer would, setting ``reason`` on those that are invalid or in the wrong partition."""
    topic = coalesce(
        *(when(col("dataset") == feed.dataset, feed.topic) for feed in _FEEDS)
    )
    value = coalesce(csv_text.as_json(col("fields"), col("header")), "text")
    messages_df = (
        with_dataset_and_day(
            records.accept_recoverable_records(legacy_records).filter("NOT text <=> ''")
        )
        .withColumn("dataset", _resolve_dataset())
        .withColumns({"topic": topic, "value": when(isnull("reason"), value)})
        .withColumnsRenamed({"dt": "folder", "reason": "problem"})
    )
    return (
        messages.decode(messages_df, _FEEDS)
        .withColumn(
            "reason",
            expr("coalesce(problem, reason, if(dt <=> folder, NULL, 'wrong_day'))"),
        )
        .withColumns(
            {"dt": col("folder"), "text": when(isnotnull("reason"), col("text"))}
        )
        .select(
            "dataset", "dt", "path", "position", "topic", "record", "reason", "text"
        )
    )

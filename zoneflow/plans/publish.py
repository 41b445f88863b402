"""Publishing: send landing files to topics as one JSON message per record."""

import uuid
from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, zeroifnull

from zoneflow.operators import records
from zoneflow.operators.joins import null_safe_anti_join
from zoneflow.operators.messages import decode_fields
from zoneflow.plans.maintain import compact
from zoneflow.scratch import scratch_scope
from zoneflow.session import cached, create_small_dataframe
from zoneflow.sources.landing import VERSION_COLUMNS, LandingFolder
from zoneflow.sources.paths import LakePath
from zoneflow.sources.table import Batch, Table
from zoneflow.sources.topics import Topics

# Compact the manifest and purge completed claims after this many non-empty scans.
TIDY_EVERY = 32
_SCANS = "scans"


@scratch_scope()
def publish(landing: LandingFolder, files: DataFrame, topics: Topics) -> None:
    """Publish the records in ``files`` to their topics, routing errors to the dead-letter topic."""
    topics.publish(_build_messages(landing, files))


def read_and_publish_rejects(
    landing: LandingFolder, files: DataFrame, topics: Topics
) -> DataFrame:
    """Return all records in ``files``, publishing only the rejected ones to the dead-letter topic."""
    records_df = landing.records(files)
    topics.publish(records.as_messages(records_df.filter("reason IS NOT NULL")))
    return records_df


@scratch_scope()
def backfill(landing: LandingFolder, topics: Topics) -> None:
    """Publish the existing top-level files in the landing folder. Intended to run at startup."""
    publish(landing, landing.files(deep=False), topics)


@scratch_scope()
def publish_files(
    landing: LandingFolder,
    paths: Iterable[str] | DataFrame,
    topics: Topics,
    topic: str | None = None,
) -> None:
    """Publish the given files to ``topic`` if specified, otherwise according to the routing rules.

    ``paths`` are relative to the landing folder. For many files, prefer a DataFrame with a ``path`` column.
    """
    if topic:
        landing = landing.routed_to(topic)
    if not isinstance(paths, DataFrame):
        paths = create_small_dataframe(landing.spark, zip(paths), "path string")
    publish(landing, landing.named_files(paths), topics)


def manifest_table(path: LakePath) -> Table:
    """Return the table that durably tracks which file versions have been published."""
    schema = "path string, modified_at timestamp, length bigint, topic string, n_messages bigint, scan int"
    return Table(path, schema, "topic")


@scratch_scope()
def publish_changes(
    landing: LandingFolder, topics: Topics, manifest: Table, scan: int | None = None
) -> None:
    """Scan the landing folder and publish every new or modified file in full.

    A scan first claims the file versions it found, publishes them as one numbered batch, and then commits them to
    the manifest. The next scan resumes an interrupted one under the same batch number, so no file is lost and a
    batch-aware sink, such as file-backed topics, receives no duplicates. An empty scan writes nothing, and the
    manifest's file count does not grow with the number of scans.

    ``scan`` is the scan number for the new entries. It must exceed all earlier ones and defaults to the last plus one.
    """
    schema = "path string, modified_at timestamp, length bigint, location string, format string, topic string, scan int"
    claims = Table(manifest.path / "_claims", schema, "format")
    claims.recover()
    manifest.recover()
    _publish_claimed_files(landing, topics, claims, manifest)

    last_scan = max(manifest.last_batch(_SCANS), 0)
    if scan is not None and scan <= last_scan:
        raise ValueError(f"The manifest already holds scan {last_scan}.")
    scan = scan or last_scan + 1
    with cached(
        null_safe_anti_join(
            landing.files().filter("format IS NOT NULL"),
            manifest.read(),
            VERSION_COLUMNS,
        )
    ) as changed_files:
        if not changed_files.count():
            return
        claimed_files = changed_files.withColumn("scan", lit(scan))
        claims.append(claimed_files, Batch(_SCANS, scan))
        _publish_claimed_files(landing, topics, claims, manifest, claimed_files)
    if scan // TIDY_EVERY > last_scan // TIDY_EVERY:
        compact(manifest)
        claims.update(claims.folders(), lambda df: df.limit(0))


def read_dead_letters(topics: Topics) -> DataFrame:
    """Read all messages in the dead-letter topic as ``(path, position, text, reason)``."""
    return decode_fields(
        topics.read([records.REJECTS_TOPIC]).select("value"), records.REJECT_TYPES
    )


def _build_messages(landing: LandingFolder, files: DataFrame) -> DataFrame:
    return records.as_messages(landing.records(files)).union(
        records.file_error_messages(files)
    )


def _publish_claimed_files(
    landing: LandingFolder,
    topics: Topics,
    claims: Table,
    manifest: Table,
    files: DataFrame | None = None,
) -> None:
    """Publish the files claimed by the latest scan, unless it is already committed to the manifest.

    Only the latest scan can be pending, because a scan claims nothing until the previous one has finished.
    A running scan passes its claimed ``files`` directly; they are read from ``claims`` only during recovery.
    """
    batch = Batch(_SCANS, claims.last_batch(_SCANS))
    if manifest.has_taken(batch):
        return
    if files is None:
        files = claims.read().filter(col("scan") == batch.number)
    with cached(_build_messages(landing, files)) as messages:
        topics.publish(messages, Batch(_get_or_create_writer_id(claims), batch.number))
        files_with_counts = files.join(
            messages.groupBy("path", "topic").count(), ["path", "topic"], "left"
        )
        manifest.append(
            files_with_counts.withColumn("n_messages", zeroifnull("count")), batch
        )


def _get_or_create_writer_id(claims: Table) -> str:
    """Return a random writer id, stored with the claims so that it changes exactly when their batch numbers reset."""
    folder = claims.path / "_writer"
    if not folder.children():
        (folder / uuid.uuid4().hex).write_text("")
    return folder.children()[0].name

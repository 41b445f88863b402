"""The raw zone: all accepted records, stored unmodified per dataset and partitioned by date."""

import zlib
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    concat,
    get_json_object,
    isnotnull,
    isnull,
    lit,
    raise_error,
    when,
)

from zoneflow.datasets import SOCIAL_POSTS, Feed, to_schema_ddl
from zoneflow.operators import records
from zoneflow.sources.formats import CSV, JSON_ARRAYS, TEXT_LINES
from zoneflow.sources.landing import LandingFolder
from zoneflow.sources.paths import LakePath
from zoneflow.sources.table import Table, TextPartitionedTable

# Within a zone, a leading underscore or dot marks a writer's internal file or directory.
VISIBLE_NAME_PATTERN = "[^_./][^/]*"


@dataclass(frozen=True)
class RawZone:
    path: LakePath

    def table(self, feed: Feed) -> Table:
        """Return a feed's table, partitioned by ``dt``. Posts use JSON arrays; other feeds use CSV with a header."""
        file_format = JSON_ARRAYS if feed is SOCIAL_POSTS else CSV
        return TextPartitionedTable(
            self.path / feed.dataset,
            to_schema_ddl({"dt": "string", **feed.raw_types}),
            "dt",
            replace(
                file_format,
                options={
                    **file_format.options,
                    "mapreduce.output.basename": _schema_signature(feed),
                },
            ),
            token=lambda: feed.day(col(feed.day_field)),
        )

    @property
    def log_lines(self) -> Table:
        """Server logs in JSON Lines format, for tools that do not read CSV."""
        return TextPartitionedTable(
            self.path / "logs_jsonl",
            "dt string, line string",
            "dt",
            TEXT_LINES,
            token=lambda: get_json_object("line", "$.date"),
        )

    @property
    def quarantine(self) -> Table:
        """The dead-letter table for messages that could not be ingested."""
        schema = "topic string, partition_id bigint, msg_offset bigint, reason string, value string"
        return Table(self.path / "quarantine", schema, "topic")

    @property
    def repairs(self) -> Table:
        """Quarantined messages that have been repaired and republished."""
        schema = "topic string, partition_id bigint, msg_offset bigint, reason string, resend_to string, value string"
        return Table(self.path / "repairs", schema, "topic")

    @property
    def receipts(self) -> Table:
        """The consumer's audit table: ingested and rejected counts and last offset per topic partition and batch."""
        schema = "topic string, partition_id bigint, batch bigint, n_landed bigint, n_rejected bigint, last_offset bigint"
        return Table(self.path / "receipts", schema, "topic")

    def read(self, feed: Feed) -> DataFrame:
        """Read all records of a feed, including the ``dt`` partition column.

        Files written by this library have a schema signature in their name and use Spark's faster native reader.
        Externally written files, in ``dt=<day>`` or plain ``<day>`` directories, are parsed using their own headers.
        Both readers drop extra fields and replace invalid UTF-8 bytes. A corrupt file fails the read.
        """
        table = self.table(feed)
        extension = rf"\.{table.file_format.extension}"
        df = table.read(with_file=True)
        is_external = col("_file").rlike(
            rf"(?s)\A(?!{_schema_signature(feed)}).*{extension}\z"
        )
        if (
            len(table.folders()) == len(table.path.children())
            and table.files().filter(is_external).isEmpty()
        ):
            return df.drop("_file")

        folder = LandingFolder(table.path).routed_to(feed.topic)
        external_files_df = folder.files(
            rf"(?!dt=[^/]*/{_schema_signature(feed)})(?:{VISIBLE_NAME_PATTERN}/)*{VISIBLE_NAME_PATTERN}{extension}"
        )
        read_error = raise_error(concat(lit("Unreadable raw file: "), "path"))
        records_df = records.accept_recoverable_records(
            folder.records(external_files_df)
        ).withColumn("reason", when(isnotnull("reason"), read_error))
        parse_rows = records.json_rows if feed is SOCIAL_POSTS else records.csv_rows
        external_df = (
            parse_rows(records_df, feed.raw_types)
            .withColumn("dt", feed.day(col(feed.day_field)))
            .drop("path")
        )
        return (
            df.filter(isnull("_file") | ~is_external)
            .drop("_file")
            .unionByName(external_df)
        )


def _schema_signature(feed: Feed) -> str:
    return f"part-{zlib.crc32(to_schema_ddl(feed.raw_types).encode()):08x}"

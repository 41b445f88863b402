"""A content-addressed web archive: each distinct payload is stored once, keyed by its SHA-256 digest.

An archive has two Parquet tables. ``payloads`` stores ``(digest, payload)``. ``heads`` stores the raw headers of each
WARC record, its location ``(source, position)``, its payload digest and whether the record includes the payload
inline (revisit records do not). Joining the tables reconstructs every record byte for byte.

Payloads are written before the headers that reference them, so an interrupted job leaves no dangling references.
"""

import gzip
from collections.abc import Iterator
from dataclasses import dataclass
from datetime import datetime

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    concat,
    count,
    first,
    isnull,
    lit,
    raise_error,
    sha2,
    when,
    xxhash64,
)

from zoneflow.llm import warc
from zoneflow.llm.arrays import MIB, rebatch_by_bytes
from zoneflow.llm.files import write_part
from zoneflow.llm.frames import hash_partition_id, shuffles_released
from zoneflow.operators.joins import lookup_join
from zoneflow.scratch import scratch_scope, store
from zoneflow.sources.listing import SharedFolder, list_files
from zoneflow.sources.paths import LakePath
from zoneflow.workers import map_batches, map_rows

_SCHEMAS = {
    "payloads": "digest string, payload binary",
    "heads": "source string, position long, head binary, digest string, includes_payload boolean",
}
_SPLIT_RECORD_SCHEMA = pa.schema(
    {
        "source": pa.string(),
        "position": pa.int64(),
        "head": pa.binary(),
        "payload": pa.binary(),
    }
)
_MANIFEST_SCHEMA = pa.schema({"file": pa.string(), "n_records": pa.int64()})


@dataclass(frozen=True)
class WebArchive:
    folder: LakePath

    def add_pages(
        self,
        pages_df: DataFrame,
        source: str,
        fetched_at: datetime,
        min_revisit_bytes: int = 100,
    ) -> None:
        """Add a record for each ``(page_id, url, html)`` row, using the UTF-8 encoded HTML as its payload.

        Among pages sharing a payload of at least ``min_revisit_bytes``, the one with the lowest ID becomes a response
        record and the rest become revisit records. Smaller payloads always produce responses, but are still
        deduplicated in storage. Duplicates are aggregated before the shuffle, so any number of pages can share a payload.

        Null HTML becomes an empty payload, and a null or empty URL becomes ``about:blank``. A page with a null ID
        becomes a response that no revisit references. Duplicate rows produce identical records, and extra columns
        are ignored. Payloads are never truncated, and empty input adds no records.
        """
        pages_df = pages_df.selectExpr(
            "struct(bigint(page_id) AS page_id, string(url) AS url) AS page",
            "binary(coalesce(string(html), '')) AS payload",
        ).withColumn("digest", sha2("payload", 256))
        metadata_df = pages_df.selectExpr("page", "digest", "length(payload) AS size")
        eligible_df = metadata_df.filter(
            f"size >= {min_revisit_bytes} AND page.page_id IS NOT NULL"
        )
        first_pages_df = eligible_df.groupBy("digest").agg(F.min("page").alias("first"))
        original_page = when(col("first.page_id") < col("page.page_id"), col("first"))
        headers_df = lookup_join(
            metadata_df, first_pages_df, "digest", "left"
        ).withColumn("original", original_page)
        header = warc.build_page_head(
            col("page"), col("original"), col("digest"), col("size"), fetched_at
        )
        self._add(
            pages_df,
            headers_df.select(
                lit(source), "page.page_id", header, "digest", isnull("original")
            ),
        )

    def add_files(self, folder: LakePath) -> None:
        """Ingest all records from the ``.warc`` and ``.warc.gz`` files under a folder, with the file path as source."""
        shared_folder = SharedFolder.at(folder)

        def read_records(file_rows: Iterator[dict]) -> Iterator[dict]:
            for path in (row["location"] for row in file_rows):
                for position, (header, payload) in enumerate(
                    warc.split_records(shared_folder.mapped(path))
                ):
                    yield {
                        "source": path,
                        "position": position,
                        "head": header,
                        "payload": payload,
                    }

        with scratch_scope():
            files_df = list_files(folder).filter(
                col("location").rlike(r"\.warc(\.gz)?$")
            )
            records_df = map_rows(
                files_df.repartition(files_df.count() + 1),
                read_records,
                _SPLIT_RECORD_SCHEMA,
            )
            records_df = store(
                records_df.withColumn("digest", sha2("payload", 256)), "warc-records"
            )
            self._add(
                records_df,
                records_df.select("source", "position", "head", "digest", lit(True)),
            )

    def records(self, portion: int = 8192) -> DataFrame:
        """Return each original record and its payload as ``(source, position, record, digest, payload)``.

        Revisits created by ``add_pages`` resolve to the full payload; those ingested from files have only their own.
        Every payload is verified against its digest, and a corrupt or missing payload fails the query.
        Records sharing a payload are salted into buckets of about ``portion`` rows to limit join skew.
        """
        valid_payloads_df = self._table("payloads").filter(
            sha2("payload", 256) == col("digest")
        )
        payload_error = raise_error(
            concat(lit("A payload is damaged or missing: "), "digest")
        )
        joined_df = _join_payloads(self._table("heads"), valid_payloads_df, portion)
        joined_df = joined_df.withColumn("payload", coalesce("payload", payload_error))
        body = when(col("includes_payload"), col("payload")).otherwise(lit(b""))
        record = concat("head", body, lit(warc.RECORD_TERMINATOR)).alias("record")
        return joined_df.select("source", "position", record, "digest", "payload")

    def export(self, folder: LakePath, file_bytes: int = 64 * MIB) -> DataFrame:
        """Write all records in order to ``.warc.gz`` files, one gzip member per record. Return ``(file, n_records)``."""
        if folder.children():
            raise FileExistsError(f"{folder} is not empty.")
        folder.make()
        shared_folder = SharedFolder.at(folder)

        def write_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
            for part_index, table in enumerate(
                rebatch_by_bytes(batches, "record", file_bytes)
            ):
                members = (
                    gzip.compress(record.as_py(), 6, mtime=0)
                    for record in table["record"]
                )
                yield pa.table(
                    [
                        [write_part(shared_folder, part_index, ".warc.gz", members)],
                        [len(table)],
                    ],
                    schema=_MANIFEST_SCHEMA,
                )

        sort_cols = ["source", "position"]
        records_df = (
            self.records().select(*sort_cols, "record").repartitionByRange(*sort_cols)
        )
        return store(
            map_batches(
                records_df.sortWithinPartitions(*sort_cols, "record"),
                write_files,
                _MANIFEST_SCHEMA,
            ),
            "warc-files",
        )

    def _add(self, payloads_df: DataFrame, headers_df: DataFrame) -> None:
        # Detect digest collisions by comparing a second, independent hash of the payloads.
        hashes_match = F.min(xxhash64("payload")) == F.max(xxhash64("payload"))
        collision_error = raise_error(
            concat(lit("Different payloads have the digest "), "digest")
        )
        new_payloads_df = payloads_df.groupBy("digest").agg(
            when(hashes_match, first("payload")).otherwise(collision_error)
        )
        if (self.folder / "payloads").exists():
            new_payloads_df = new_payloads_df.join(
                self._table("payloads").select("digest"), "digest", "left_anti"
            )
        with shuffles_released(self.folder.spark):
            for table_name, df in (
                ("payloads", new_payloads_df),
                ("heads", headers_df),
            ):
                columns = [
                    column.split()[0] for column in _SCHEMAS[table_name].split(",")
                ]
                df.toDF(*columns).write.parquet(
                    str(self.folder / table_name), "append", compression="zstd"
                )

    def _table(self, name: str) -> DataFrame:
        return self.folder.spark.read.schema(_SCHEMAS[name]).parquet(
            (self.folder / name).literal
        )


def _join_payloads(
    headers_df: DataFrame, payloads_df: DataFrame, portion: int
) -> DataFrame:
    """Join headers to payloads on a salted key, replicating each hot payload once per ``portion`` headers.

    Spark detects skew from the size of the join input. Headers are small, so it would miss the skew in the output.
    """
    bucket_counts_df = headers_df.groupBy("digest").agg(
        ceil(count("*") / portion).cast("int").alias("n_portions")
    )
    hot_keys_df = store(bucket_counts_df.filter("n_portions > 1"), "frequent-payloads")
    headers_df, payloads_df = (
        df.join(hot_keys_df, "digest", "left").fillna({"n_portions": 1})
        for df in (headers_df, payloads_df)
    )
    headers_df = headers_df.withColumn(
        "portion", hash_partition_id(col("n_portions"), "source", "position", "head")
    )
    replicated_df = payloads_df.selectExpr(
        "digest", "explode(sequence(0, n_portions - 1)) AS portion", "payload"
    )
    return headers_df.join(replicated_df, ["digest", "portion"], "left")

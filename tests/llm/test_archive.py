import gzip
from datetime import UTC, datetime
from email.parser import BytesHeaderParser
from hashlib import sha256

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.helpers import to_local_path, collect_rows, write_files
from tests.llm.corpus import make_prose, with_conflicting_columns
from zoneflow.llm import warc
from zoneflow.llm.archive import WebArchive
from zoneflow.session import create_small_dataframe

FETCHED_AT = datetime(2024, 3, 1, 9, tzinfo=UTC)
SHARED_PAYLOAD = "<p>é😀\r\n\r\nWARC/1.1\r\n" + "x" * 100
PAGES = [
    (7, "https://a.example/7", SHARED_PAYLOAD),
    (3, "https://a.example/3", SHARED_PAYLOAD),
    (3, "https://a.example/3", SHARED_PAYLOAD),
    (None, "https://a.example/", SHARED_PAYLOAD),
    # Simulated header injection attempt.
    (9, "https://a.example/a b\r\nWARC-Type: response", SHARED_PAYLOAD),
    (10, None, None),
    (11, "", ""),
    (12, "https://b.example/", "y" * 99),
    (13, "https://b.example/", "y" * 99),
    (14, "https://c.example/", "é" * 50),
    (15, "https://c.example/", "é" * 50),
    (16, "https://d.example/", make_prose(0, 200_000)),
]


@pytest.fixture
def archive(spark, folder) -> WebArchive:
    archive = WebArchive(folder / "archive")
    pages_df = create_small_dataframe(
        spark, PAGES, "page_id long, url string, html string"
    )
    archive.add_pages(with_conflicting_columns(pages_df), "crawl", FETCHED_AT)
    return archive


def parse_warc_record(record: bytes) -> tuple[dict, bytes]:
    """Return the header fields and HTTP body of a WARC record, asserting that its Content-Length is correct."""
    header, rest = record.removeprefix(b"WARC/1.1\r\n").split(warc.RECORD_TERMINATOR, 1)
    fields = dict(BytesHeaderParser().parsebytes(header))
    block = rest[: int(fields["Content-Length"])]
    terminator = rest[int(fields["Content-Length"]) :]
    assert (
        block.startswith(b"HTTP/1.1 200 OK\r\n")
        and terminator == warc.RECORD_TERMINATOR
    )
    return fields, block.split(warc.RECORD_TERMINATOR, 1)[1]


def read_stored_payloads(archive: WebArchive) -> list[bytes]:
    return sorted(
        pq.read_table(to_local_path(archive.folder / "payloads"))["payload"].to_pylist()
    )


def test_records_are_valid_and_duplicates_are_revisits_of_first_page(archive):
    rebuilt = collect_rows(archive.records(), "position", "record", "payload")
    parsed = {
        page_id: (*parse_warc_record(record), payload)
        for page_id, record, payload in rebuilt
    }
    assert len(rebuilt) == len(PAGES)
    assert len({fields["WARC-Record-ID"] for fields, _, _ in parsed.values()}) == len(
        parsed
    )
    for page_id, _, html in PAGES:
        (fields, body, payload), original_id = parsed[page_id], {
            7: 3,
            9: 3,
            15: 14,
        }.get(page_id)
        assert (
            payload == (html or "").encode()
            and fields["WARC-Date"] == "2024-03-01T09:00:00Z"
        )
        assert fields["WARC-Payload-Digest"] == f"sha256:{sha256(payload).hexdigest()}"
        assert (fields["WARC-Type"], body) == (
            ("revisit", b"") if original_id else ("response", payload)
        )
        assert fields.get("WARC-Refers-To") == (
            original_id and parsed[original_id][0]["WARC-Record-ID"]
        )
    assert (
        parsed[9][0]["WARC-Target-URI"]
        == "https://a.example/a%20b%0D%0AWARC-Type:%20response"
    )
    assert parsed[10][0]["WARC-Target-URI"] == "about:blank"


def test_payloads_are_deduplicated_across_crawls(spark, archive):
    later_df = create_small_dataframe(
        spark,
        [(1, "u", SHARED_PAYLOAD), (2, "u", "new")],
        "page_id long, url string, html string",
    )
    archive.add_pages(later_df, "later crawl", FETCHED_AT)
    assert read_stored_payloads(archive) == sorted(
        {b"new", *((html or "").encode() for _, _, html in PAGES)}
    )
    assert archive.records().count() == len(PAGES) + 2


def test_skewed_payload_is_rebuilt_across_multiple_partitions(spark, folder):
    archive = WebArchive(folder)
    pages = [
        (page_id, "u", SHARED_PAYLOAD if page_id % 3 else make_prose(page_id, 40))
        for page_id in range(900)
    ]
    archive.add_pages(
        create_small_dataframe(spark, pages, "page_id long, url string, html string"),
        "crawl",
        FETCHED_AT,
    )
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        records_df = archive.records(portion=20).selectExpr(
            "position", "record", "payload", "spark_partition_id()"
        )
        rebuilt = collect_rows(records_df)
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert sorted(row[:3] for row in rebuilt) == sorted(
        collect_rows(archive.records(), "position", "record", "payload")
    )
    assert (
        len(
            {
                partition_id
                for _, _, payload, partition_id in rebuilt
                if payload == SHARED_PAYLOAD.encode()
            }
        )
        > 1
    )


def test_warc_files_round_trip_byte_for_byte(folder, archive):
    exported = sorted(collect_rows(archive.export(folder / "first", file_bytes=1500)))
    assert len(exported) > 2 and sum(n_records for _, n_records in exported) == len(
        PAGES
    )
    external_record = b"WARC/1.0\r\nwarc-type:  resource\r\nX-Odd: \xff\r\ncontent-length:6\r\n\r\n\x00\r\n\r\n\xfe\r\n\r\n"
    write_files(folder / "first", {"z z.warc": external_record * 2})
    original = b"".join(
        gzip.decompress(to_local_path(folder / "first" / name).read_bytes())
        for name, _ in exported
    )

    imported_archive = WebArchive(folder / "copy")
    imported_archive.add_files(folder / "first")
    imported_archive.export(folder / "second")
    actual = b"".join(
        gzip.decompress(file.read_bytes())
        for file in sorted(to_local_path(folder / "second").iterdir())
    )
    assert actual == original + external_record * 2
    assert read_stored_payloads(imported_archive) == sorted(
        [*read_stored_payloads(archive), b"\x00\r\n\r\n\xfe"]
    )


def test_detects_corrupt_payload(archive):
    # Simulate corruption by overwriting the stored payloads.
    for file in to_local_path(archive.folder / "payloads").glob("*.parquet"):
        table = pq.read_table(file)
        pq.write_table(
            table.set_column(
                1, "payload", pa.array([b"other"] * len(table), pa.binary())
            ),
            file,
        )
        file.with_name(f".{file.name}.crc").unlink()
    with pytest.raises(Exception, match="damaged or missing"):
        archive.records().collect()


# These records are intentionally malformed.
@pytest.mark.parametrize(
    "content",
    [b"WARC/1.1\r\nContent-Length: 9\r\n\r\nshort", b"WARC/1.1\r\nWARC-Ty", b"<html>"],
)
def test_rejects_malformed_warc_file(content):
    with pytest.raises(ValueError, match="damaged"):
        list(warc.split_records(pa.py_buffer(content)))

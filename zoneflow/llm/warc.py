"""Build and parse WARC 1.1 records (ISO 28500), represented as a head and a payload.

The head is every byte before the payload: the WARC header and, if the record holds an HTTP message, the HTTP header.
A complete record consists of the head, the payload and ``RECORD_TERMINATOR``.
"""

import gzip
import io
import re
from collections.abc import Iterator
from datetime import UTC, datetime
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    concat_ws,
    lit,
    nullif,
    octet_length,
    regexp_extract,
    regexp_replace,
    replace,
    sha2,
    substring_index,
    when,
)

RECORD_TERMINATOR = b"\r\n\r\n"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
# Extension fields that link records to the rows of a pages table.
PAGE_ID = "Page-ID"
REFERS_TO_PAGE_ID = "Refers-To-Page-ID"


def build_page_head(
    page: Column,
    original_page: Column,
    digest: Column,
    payload_size: Column,
    fetched_at: datetime,
) -> Column:
    """Build the head of a page's response record, or of a revisit record if ``original_page`` is not null.

    Both pages are structs of ``page_id`` and ``url``. A revisit record keeps the HTTP header and omits the payload.
    """
    date = lit(fetched_at.astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ"))
    is_revisit = original_page.isNotNull()
    http_header = _format_header(
        "HTTP/1.1 200 OK",
        {
            "Content-Type": lit("text/html; charset=utf-8"),
            "Content-Length": payload_size,
        },
    )
    revisit_fields = {
        "WARC-Profile": lit(REVISIT_PROFILE),
        "WARC-Refers-To": _record_id(original_page, digest, date),
        "WARC-Refers-To-Target-URI": _sanitize_target_uri(original_page["url"]),
        "WARC-Refers-To-Date": date,
        REFERS_TO_PAGE_ID: original_page["page_id"],
    }
    fields = {
        "WARC-Type": when(is_revisit, "revisit").otherwise("response"),
        "WARC-Record-ID": _record_id(page, digest, date),
        "WARC-Date": date,
        "WARC-Target-URI": _sanitize_target_uri(page["url"]),
        "WARC-Payload-Digest": concat(lit("sha256:"), digest),
        PAGE_ID: page["page_id"],
        **{name: when(is_revisit, value) for name, value in revisit_fields.items()},
        "Content-Type": lit("application/http; msgtype=response"),
        "Content-Length": octet_length(http_header)
        + when(is_revisit, 0).otherwise(payload_size),
    }
    return concat(_format_header("WARC/1.1", fields), http_header).cast("binary")


def warc_header(record: Column) -> Column:
    """Extract the WARC header from a record or head as a string."""
    return substring_index(record.cast("string"), RECORD_TERMINATOR.decode(), 1)


def header_field(header: Column, name: str) -> Column:
    """Extract a field value from the output of ``warc_header``, or null if it is missing or empty."""
    return nullif(regexp_extract(header, rf"(?i)\r\n{name}:[ \t]*([^\r]*)", 1), lit(""))


def split_records(content: pa.Buffer) -> Iterator[tuple[bytes, bytes]]:
    """Yield ``(head, payload)`` for each record in a plain or gzipped WARC file. Raise if the file is corrupt."""
    stream = pa.BufferReader(content)
    is_gzipped = content[:2].to_pybytes() == b"\x1f\x8b"
    file: BinaryIO = (
        gzip.GzipFile(fileobj=stream) if is_gzipped else io.BufferedReader(stream)
    )
    while header := file.readline():
        while (
            header.startswith(b"WARC/")
            and not header.endswith(RECORD_TERMINATOR)
            and (line := file.readline())
        ):
            header += line
        length_match = re.search(rb"(?i)\r\ncontent-length:[ \t]*(\d+)", header)
        block = file.read(int(length_match[1])) if length_match else b""
        if not length_match or file.read(len(RECORD_TERMINATOR)) != RECORD_TERMINATOR:
            raise ValueError(f"A WARC record is damaged: {header[:200]!r}")
        is_http = (
            re.search(rb"(?i)\r\ncontent-type:[ \t]*application/http", header)
            and RECORD_TERMINATOR in block
        )
        payload_offset = (
            block.index(RECORD_TERMINATOR) + len(RECORD_TERMINATOR) if is_http else 0
        )
        yield header + block[:payload_offset], block[payload_offset:]


def _format_header(first_line: str, fields: dict[str, Column]) -> Column:
    """Format a header, including the trailing blank line. Fields with null values are omitted."""
    lines = (
        concat(lit(f"{name}: "), value.cast("string")) for name, value in fields.items()
    )
    return concat_ws("\r\n", lit(first_line), *lines, lit("\r\n"))


def _record_id(page: Column, digest: Column, date: Column) -> Column:
    """Build a name-based UUID, so task retries produce the same record and a revisit can reference its original."""
    name_hash = sha2(concat_ws(" ", date, digest, page["page_id"], page["url"]), 256)
    return regexp_replace(
        name_hash, "^(.{8})(.{4})(.{3})(.{3})(.{12}).*", "<urn:uuid:$1-$2-8$3-8$4-$5>"
    )


def _sanitize_target_uri(url: Column) -> Column:
    """Percent-encode whitespace to prevent header injection. A null or empty URL becomes ``about:blank``."""
    for character in "\r\n\t ":
        url = replace(url, lit(character), lit(f"%{ord(character):02X}"))
    return coalesce(nullif(url, lit("")), lit("about:blank"))

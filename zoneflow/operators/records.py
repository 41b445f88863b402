"""Parsing of landing file contents into records.

A *record* row has ``path``, ``format``, ``topic``, ``position``, ``text`` and ``reason``, and for CSV also
``header`` and ``fields``. A non-null ``reason`` means that the record, or its whole file, is rejected.

The column expressions are large and needed for every micro-batch, so each is built once and cached.
"""

from collections.abc import Iterable, Mapping
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    expr,
    isnotnull,
    isnull,
    lit,
    posexplode,
    replace,
    transform,
    when,
)

from zoneflow.functions import csv_text, json_text, log_lines
from zoneflow.functions.values import pushdown_barrier
from zoneflow.operators.joins import lookup_join, union_by_name
from zoneflow.operators.messages import decode_fields, encode

REJECTS_TOPIC = "landing_rejects"
REJECT_TYPES = {
    "path": "string",
    "position": "bigint",
    "text": "string",
    "reason": "string",
}
# Marks invalid UTF-8 bytes until the content is split into records. The last two code points are Unicode
# noncharacters, reserved for internal use.
INVALID_UTF8_MARKER = "\N{REPLACEMENT CHARACTER}\ufdd0\ufdef"

_REJECT_REASON_SQL = """
    CASE WHEN problem IS NOT NULL THEN problem
         WHEN text IS NULL OR has_bad_bytes THEN 'unreadable'
         WHEN size(fields) > size(header) THEN 'too_many_fields' END AS reason
"""


def split_into_records(chunks: DataFrame) -> DataFrame:
    """Split routed file chunks ``(path, format, topic, first_position, problem, content)`` into records.

    A record containing invalid UTF-8 is rejected, and keeps its text with replacement characters.
    """
    text = col("text")
    return (
        chunks.withColumn("header", _header())
        .select(
            "path",
            "format",
            "topic",
            "first_position",
            "problem",
            "header",
            _explode_records(),
        )
        .filter("format <> 'csv' OR number > 0 OR problem IS NOT NULL")
        .withColumns(
            {
                "has_bad_bytes": text.contains(INVALID_UTF8_MARKER),
                "text": _normalize_invalid_utf8(text),
            }
        )
        .withColumns(
            {"fields": _fields(), "position": col("first_position") + col("number")}
        )
        .selectExpr(
            "path",
            "format",
            "topic",
            "header",
            "position",
            "text",
            "fields",
            _REJECT_REASON_SQL,
        )
    )


def headers(chunks: DataFrame) -> DataFrame:
    """Return ``(path, topic, header)`` for each CSV file chunk."""
    return chunks.select("path", "topic", pushdown_barrier(_header()).alias("header"))


def reject_unreadable_files(records: DataFrame) -> DataFrame:
    """Replace the records of each file that has an unreadable chunk with one reject, as if it had been read whole."""
    unreadable_files = (
        records.filter("text IS NULL OR reason = 'too_long'")
        .select("path", "format", "topic")
        .distinct()
    )
    rejects = unreadable_files.selectExpr(
        "*", "0L AS position", "'unreadable' AS reason"
    )
    return union_by_name(
        [
            lookup_join(records, unreadable_files, "path", "left_anti"),
            records.filter("reason = 'too_long'"),
            rejects,
        ]
    )


def filter_accepted(records: DataFrame, file_format: str | None = None) -> DataFrame:
    """Return the accepted records, optionally filtered by file format."""
    accepted = records.filter("reason IS NULL")
    return accepted.filter(col("format") == file_format) if file_format else accepted


def accept_recoverable_records(records: DataFrame) -> DataFrame:
    """Accept CSV rows with too many fields (ignoring the extras) and records whose invalid UTF-8 was replaced."""
    return records.withColumn(
        "reason", expr("if(text IS NULL OR reason = 'too_long', reason, NULL)")
    )


def as_messages(records: DataFrame) -> DataFrame:
    """Convert each record to a ``(topic, value, path, position)`` message, where ``value`` is a JSON object.

    Rejected records go to a dead-letter topic, so one pass over the files publishes both accepted and rejected records.
    """
    topic = expr(f"if(reason IS NULL, topic, '{REJECTS_TOPIC}') AS topic")
    return records.select(topic, _message_value(), "path", "position")


def file_error_messages(files: DataFrame) -> DataFrame:
    """Build a dead-letter message for each file that the listing shows to be missing, unrouted or empty.

    Empty JSON files need no message here, because parsing already rejects them for not being an array.
    """
    reason_sql = """
        CASE WHEN length IS NULL THEN 'missing'
             WHEN topic IS NULL AND format IS NOT NULL THEN 'unrouted'
             WHEN length = 0 AND format <> 'json' THEN 'empty' END AS reason
    """
    rejects = files.selectExpr(
        "path", "0L AS position", "string(NULL) AS text", reason_sql
    ).filter("reason IS NOT NULL")
    value = encode(*REJECT_TYPES).alias("value")
    return rejects.select(lit(REJECTS_TOPIC).alias("topic"), value, "path", "position")


def csv_rows(records: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Return the accepted CSV records as string columns, resolved by name against each file's header."""
    return filter_accepted(records, "csv").select("path", *map(_csv_column, columns))


def json_rows(records: DataFrame, types: Mapping[str, str]) -> DataFrame:
    """Return the accepted JSON records as columns of the given types, resolved by name."""
    return decode_fields(
        filter_accepted(records, "json").selectExpr("path", "text AS value"), types
    )


def field_values(records: DataFrame, name: str) -> DataFrame:
    """Return ``path`` and the string value of one field for the accepted CSV and JSON records."""
    json_field = json_text.member(json_text.parse_object(col("text"), [name]), name)
    parsed = filter_accepted(records).withColumn(
        "member", pushdown_barrier(when(col("format") == "json", json_field))
    )
    return parsed.select(
        "path", coalesce(_csv_column(name), json_text.text(col("member"))).alias(name)
    )


def log_rows(records: DataFrame) -> DataFrame:
    """Return the accepted lines of text files as ``(path, date, content)``."""
    return filter_accepted(records, "txt").select("path", *_log_fields())


@cache
def _header() -> Column:
    return when(
        _is_parsed("csv"),
        transform(csv_text.parse_header(col("content")), _normalize_invalid_utf8),
    )


@cache
def _explode_records() -> Column:
    content = col("content")
    record_texts = (
        when(_is_parsed("csv"), csv_text.records(content))
        .when(_is_parsed("json"), json_text.split_objects(content))
        .when(_is_parsed("txt"), log_lines.lines(content))
        .otherwise(array(content))
    )
    # Emit a single null record for an unreadable chunk so that it is reported as a reject.
    return posexplode(coalesce(record_texts, array(lit(None).cast("string")))).alias(
        "number", "text"
    )


@cache
def _fields() -> Column:
    return pushdown_barrier(when(_is_parsed("csv"), csv_text.split_fields(col("text"))))


def _is_parsed(file_format: str) -> Column:
    return (col("format") == file_format) & isnull("problem")


def _normalize_invalid_utf8(text: Column) -> Column:
    return replace(text, lit(INVALID_UTF8_MARKER), lit(INVALID_UTF8_MARKER[0]))


@cache
def _message_value() -> Column:
    file_format = col("format")
    return (
        when(isnotnull("reason"), encode(*REJECT_TYPES))
        .when(file_format == "csv", csv_text.as_json(col("fields"), col("header")))
        .when(file_format == "txt", encode(*_log_fields()))
        .otherwise(col("text"))
        .alias("value")
    )


@cache
def _csv_column(name: str) -> Column:
    return csv_text.get_field_by_name(col("fields"), col("header"), name).alias(name)


def _log_fields() -> list[Column]:
    line = col("text")
    return [
        log_lines.day_token(line).alias("date"),
        log_lines.stripped(line).alias("content"),
    ]

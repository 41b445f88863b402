"""Encoding and decoding of topic messages. All transformations are stateless and support batch and streaming."""

from collections.abc import Mapping, Sequence
from functools import cache, partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, expr, isnotnull, struct, to_json, when

from zoneflow.datasets import FEEDS, Feed
from zoneflow.functions import json_text
from zoneflow.functions.values import pushdown_barrier
from zoneflow.sources.formats import KEEP_NULLS

POSITION_COLUMNS = ("topic", "partition_id", "msg_offset")

_REJECT_REASON_SQL = """
    CASE WHEN value IS NULL OR value = '' THEN 'no_value'
         WHEN record IS NULL THEN 'not_an_object'
         WHEN dt IS NULL THEN 'no_day' END
"""
_TYPE_PARSERS = {
    "string": json_text.text,
    "bigint": json_text.integer,
    "array<string>": partial(json_text.array_of, read=json_text.string),
    "array<bigint>": partial(json_text.array_of, read=json_text.integer),
}


def encode(*columns: Column | str) -> Column:
    """Serialize columns to a JSON object, including null fields."""
    return to_json(struct(*columns), KEEP_NULLS)


def decode_fields(messages: DataFrame, field_types: Mapping[str, str]) -> DataFrame:
    """Replace ``value`` with the given JSON fields, which are null if it is not a JSON object."""
    other_cols = [name for name in messages.columns if name != "value"]
    return messages.withColumn("record", _parse_record(*field_types)).select(
        *other_cols, *_fields(field_types)
    )


def decode(messages: DataFrame, feeds: Sequence[Feed] = FEEDS) -> DataFrame:
    """Parse and validate the messages of the given feeds in a single pass.

    Adds the parsed ``record``, its event date ``dt`` and, for rejected messages, the ``reason``.
    Messages from other topics are filtered out.
    """
    field_names = dict.fromkeys(name for feed in feeds for name in feed.raw_types)
    return (
        messages.filter(col("topic").isin([feed.topic for feed in feeds]))
        .withColumn("record", _parse_record(*field_names))
        .withColumn("dt", _event_day_by_topic(*feeds))
        .withColumn("reason", expr(_REJECT_REASON_SQL))
    )


def to_raw_rows(decoded: DataFrame, feed: Feed) -> DataFrame:
    """Convert a feed's accepted messages to rows of its raw dataset."""
    accepted = decoded.filter(col("topic") == feed.topic).filter("dt IS NOT NULL")
    return accepted.select("dt", *_fields(feed.raw_types))


def decode_feed(messages: DataFrame, feed: Feed) -> DataFrame:
    """Decode a single feed, dropping rejected messages."""
    return to_raw_rows(decode(messages, [feed]), feed)


def get_rejected_messages(decoded: DataFrame) -> DataFrame:
    """Return rejected messages with their position, rejection reason and original value."""
    return decoded.filter("dt IS NULL").select(*POSITION_COLUMNS, "reason", "value")


def repair_messages(quarantined: DataFrame) -> DataFrame:
    """Return the quarantined messages that become valid after fixing two known producer errors.

    A double-encoded value is decoded once. A misrouted record, which has another feed's day and id fields
    instead of its own topic's, is redirected to that feed through ``resend_to``.
    """
    value = coalesce(json_text.parse_string(col("value")), "value")
    field_names = dict.fromkeys(
        name for feed in FEEDS for name in (feed.id_field, feed.day_field)
    )
    matching_topics = [
        when(
            isnotnull(_extract_field(feed.id_field, "string"))
            & isnotnull(_event_day_for_feed(feed)),
            feed.topic,
        )
        for feed in FEEDS
    ]
    resend_to = coalesce(
        when(_event_day_by_topic(*FEEDS).isNotNull(), col("topic")), *matching_topics
    )
    return (
        quarantined.withColumn("value", value)
        .withColumn("record", _parse_record(*field_names))
        .select(*POSITION_COLUMNS, "reason", resend_to.alias("resend_to"), "value")
        .filter("resend_to IS NOT NULL")
    )


def with_record_id(messages: DataFrame, feeds: Sequence[Feed] = FEEDS) -> DataFrame:
    """Add ``record_id``, the string value of the id field defined for the message's topic."""
    id_exprs = [
        when(col("topic") == feed.topic, _extract_field(feed.id_field, "string"))
        for feed in feeds
    ]
    parsed = messages.withColumn(
        "record", _parse_record(*(feed.id_field for feed in feeds))
    )
    return parsed.select(*messages.columns, coalesce(*id_exprs).alias("record_id"))


def _fields(field_types: Mapping[str, str]) -> list[Column]:
    return [_extract_field(name, data_type) for name, data_type in field_types.items()]


@cache
def _parse_record(*names: str) -> Column:
    return pushdown_barrier(json_text.parse_object(col("value"), names))


@cache
def _extract_field(name: str, data_type: str) -> Column:
    return _TYPE_PARSERS[data_type](json_text.member(col("record"), name)).alias(name)


@cache
def _event_day_by_topic(*feeds: Feed) -> Column:
    return coalesce(
        *(when(col("topic") == feed.topic, _event_day_for_feed(feed)) for feed in feeds)
    )


def _event_day_for_feed(feed: Feed) -> Column:
    return feed.day(_extract_field(feed.day_field, "string"))

"""Date and timestamp expressions. All use UTC, regardless of the session or system time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    date_from_unix_date,
    date_sub,
    floor,
    lit,
    substring_index,
    timestamp_add,
    timestamp_millis,
    unix_seconds,
    weekday,
    when,
)

DAY_SECONDS = 86_400

_DAY = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_CLOCK = r"(?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]"


def day_prefix(text: Column) -> Column:
    """Return the text before the first space, without validating it."""
    return substring_index(text, " ", 1)


def as_date(text: Column) -> Column:
    """Parse a date in strict ``yyyy-MM-dd`` format, returning null if invalid."""
    return when(text.rlike(rf"\A{_DAY}\z"), text).try_cast("date")


def leading_date(text: Column) -> Column:
    """Parse the date part of a date or timestamp string."""
    return as_date(day_prefix(text))


def as_timestamp(text: Column) -> Column:
    """Parse a timestamp in strict ``yyyy-MM-dd HH:mm:ss`` format, returning null if invalid."""
    return when(text.rlike(rf"\A{_DAY} {_CLOCK}\z"), concat(text, lit("Z"))).try_cast(
        "timestamp"
    )


def post_time(text: Column) -> Column:
    """Parse a social post timestamp from epoch milliseconds or a formatted string."""
    from_epoch = timestamp_millis(text.try_cast("bigint"))
    return when(text.rlike(r"\A[0-9]{1,13}\z"), from_epoch).otherwise(
        as_timestamp(text)
    )


def time_bucket(epoch_seconds: Column, bucket_seconds: int) -> Column:
    """Return the index of the fixed-width time bucket containing ``epoch_seconds``."""
    return floor(epoch_seconds / bucket_seconds)


def utc_day(timestamp: Column) -> Column:
    """Return the UTC date of a timestamp. A plain cast would use the session time zone."""
    return date_from_unix_date(
        time_bucket(unix_seconds(timestamp), DAY_SECONDS).cast("int")
    )


def utc_text(timestamp: Column) -> Column:
    """Format a timestamp as ``yyyy-MM-dd HH:mm:ss`` in UTC, truncating fractional seconds."""
    timestamp_ntz = timestamp_add(
        "SECOND", unix_seconds(timestamp), lit("1970-01-01").cast("timestamp_ntz")
    )
    return timestamp_ntz.cast("string")


def week_start(day: Column) -> Column:
    """Return the Monday on or before the given date."""
    return date_sub(day, weekday(day))

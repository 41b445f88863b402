"""Fields of a server line such as ``[2024-03-01 09:00:00] GET /cart user_id=7 response_time=0.25s``."""

from pyspark.sql import Column
from pyspark.sql.functions import btrim, lit, regexp_extract, regexp_extract_all, substr

from zoneflow.functions.times import as_timestamp, day_prefix
from zoneflow.functions.values import as_integer, as_number

# The two fields extracted into the cleansed logs. Only the first match is used.
RESPONSE_TIME_PATTERN = r"response_time=([\d.]+)s"
USER_ID_PATTERN = r"user_id=([\d.]+)"

_WHITE_SPACE = "".join(filter(str.isspace, map(chr, range(0x3001))))


def lines(content: Column) -> Column:
    """Split file content into lines, including blank ones. A trailing newline does not add an empty line."""
    return regexp_extract_all(content, lit(r"(?!\z)([^\r\n]*+)(?:\r\n?|\n)?"), 1)


def day_token(line: Column) -> Column:
    """Extract the daily partition value (the first token without its opening bracket), without validating it."""
    return substr(day_prefix(line), lit(2))


def stripped(line: Column) -> Column:
    """Strip leading and trailing Unicode whitespace."""
    return btrim(line, lit(_WHITE_SPACE))


def response_time(content: Column) -> Column:
    """Extract the response time in seconds, returning null for other units."""
    return as_number(regexp_extract(content, RESPONSE_TIME_PATTERN, 1))


def user_id(content: Column) -> Column:
    """Extract the user ID as a bigint without loss of precision."""
    return as_integer(regexp_extract(content, USER_ID_PATTERN, 1))


def parse_request_time(content: Column) -> Column:
    """Parse the bracketed timestamp at the start of the line."""
    return as_timestamp(regexp_extract(content, r"\A\[(.{19})\]", 1))

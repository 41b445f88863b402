"""Column expressions for parsing CSV text.

Spark's CSV reader maps columns by position across an entire scan. Each export has its own header,
so exports are parsed with expressions instead, and each record is resolved against its file's header.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    array_position,
    concat,
    get,
    length,
    lit,
    map_from_arrays,
    regexp_extract,
    regexp_extract_all,
    replace,
    split,
    substr,
    to_json,
    transform,
    when,
)

BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"

_QUOTED = r'"(?:[^"]++|"")*+"'
_FIELD = rf"(?:{_QUOTED})?+(?:[^,\r\n]++|\r(?!\n))*+"
_RECORD = rf"(?:\A{BYTE_ORDER_MARK})?+(?:\r?\n)*+(?!\z)({_FIELD}(?:,{_FIELD})*+)"


def records(content: Column) -> Column:
    """Split file content into records, header first. Empty lines are skipped; quoted line breaks are kept."""
    return regexp_extract_all(content, lit(rf"\G{_RECORD}"), 1)


def split_fields(record: Column) -> Column:
    """Split a record into unquoted fields, preserving whitespace."""
    raw_fields = regexp_extract_all(
        concat(lit(","), record), lit(rf",((?:{_QUOTED})?+[^,]*+)"), 1
    )
    return when(record.contains('"'), transform(raw_fields, _unquote)).otherwise(
        split(record, ",")
    )


def parse_header(content: Column) -> Column:
    """Return the column names from the file header, or null if the file has no records."""
    header = regexp_extract(content, rf"\A{_RECORD}", 1)
    return when(header != "", split_fields(header))


def get_field_by_name(values: Column, header: Column, name: Column | str) -> Column:
    """Return the value of the first column called ``name``, or null if it is missing or empty."""
    value = get(values, (array_position(header, name) - 1).cast("int"))
    return when(value != "", value)


def as_json(values: Column, header: Column) -> Column:
    """Serialize a record as a JSON object with every column in the header, including nulls."""
    keys = array_distinct(header)
    return to_json(
        map_from_arrays(
            keys, transform(keys, lambda key: get_field_by_name(values, header, key))
        )
    )


def _unquote(field: Column) -> Column:
    inner = substr(field, lit(2), length(field) - 2)
    is_quoted = field.startswith('"') & field.endswith('"')
    return when(is_quoted, replace(inner, lit('""'), lit('"'))).otherwise(field)

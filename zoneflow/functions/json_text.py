"""Strict JSON parsing that preserves scalar types and numeric literals.

``from_json`` alone is too permissive for a raw zone: it rewrites ``12345678.90`` as ``1.23456789E7``,
cannot distinguish ``"7"`` from ``7`` and ignores text after the first value. Scalars are therefore marked
before parsing: the string ``"a"`` becomes ``"|a"`` and the decimal ``1.50`` becomes ``"1.50|"``.
The parsers in this module return these marked values, called *members*. A member's first character
identifies its type, and ``text``, ``integer`` and the other decoders convert it to a plain value.
"""

from collections.abc import Callable, Iterable

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    coalesce,
    concat,
    forall,
    from_json,
    get,
    lit,
    map_entries,
    regexp_replace,
    size,
    struct,
    substr,
    substring_index,
    transform,
    when,
)

_STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_ALLOW_SINGLE_QUOTES = {**_STRICT, "allowSingleQuotes": "true"}

_STRING_BODY = r'[^"\\]*+(?:\\.[^"\\]*+)*+'
_SINGLE_QUOTED_BODY = r"[^'\\]*+(?:\\.[^'\\]*+)*+"
_EXPONENT = r"[eE][+-]?[0-9]++"
# The parser preserves all other integers, so they need no marker.
_LOSSY_NUMBER = (
    rf"(?<![0-9])-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++(?:{_EXPONENT})?+|{_EXPONENT})|-0|NaN"
)
_SCALAR = rf'"({_STRING_BODY})"?|(?=[-0-9N])({_LOSSY_NUMBER})(?=\s*+[,\]}}])'
_NAN = "NaN|"


def parse_object(document: Column, field_names: Iterable[str]) -> Column:
    """Parse the given fields of a single complete JSON object, returning null for any other input.

    An unquoted ``NaN`` is allowed and decodes to null. For duplicate keys, the last value is used.
    """
    return _parse_single_value(
        _mark_scalars(document), _struct_schema(field_names), _STRICT
    )


def parse_dict_text(document: Column, field_names: Iterable[str]) -> Column:
    """Parse an object like ``parse_object``, but also accept single-quoted strings."""
    string_pattern = rf"""(")({_STRING_BODY}"?)|(')({_SINGLE_QUOTED_BODY}'?)"""
    return _parse_single_value(
        regexp_replace(document, string_pattern, "$1$3|$2$4"),
        _struct_schema(field_names),
        _ALLOW_SINGLE_QUOTES,
    )


def member(parsed: Column, name: str) -> Column:
    """Return the named member of a parsed object."""
    return parsed[f"|{name}"]


def parse_entries(document: Column) -> Column:
    """Parse a single complete JSON object into ``(key, member)`` entries in source order, keeping duplicate keys."""
    entries = map_entries(
        _parse_single_value(_mark_scalars(document), "map<string,string>", _STRICT)
    )
    return transform(
        entries,
        lambda e: struct(string(e["key"]).alias("key"), e["value"].alias("member")),
    )


def split_objects(document: Column) -> Column:
    """Split a single complete array of objects into JSON strings, returning null for any other input."""

    def restore_json(element: Column) -> Column:
        return _unmark_scalars(regexp_replace(element, r'(?<=[:,\[])"NaN\|"', "null"))

    def extract_objects(elements: Column) -> Column:
        all_objects = forall(elements, lambda element: element.startswith("{"))
        return when(all_objects, transform(elements, restore_json))

    return _bind_once(
        _parse_single_value(_mark_scalars(document), "array<string>", _STRICT),
        extract_objects,
    )


def parse_string(document: Column) -> Column:
    """Parse a single complete JSON string, returning null for any other input."""
    parsed_array = _parse_single_value(
        concat(lit("["), _mark_scalars(document), lit("]")), "array<string>", _STRICT
    )
    return _bind_once(
        parsed_array, lambda values: when(size(values) == 1, string(get(values, 0)))
    )


def json_type(value: Column) -> Column:
    """Return a member's JSON type: ``string``, ``number``, ``boolean``, ``array``, ``object`` or ``null``."""
    return (
        when(_is_null(value), "null")
        .when(value.startswith("|"), "string")
        .when(value.startswith("["), "array")
        .when(value.startswith("{"), "object")
        .when(value.isin("true", "false"), "boolean")
        .otherwise("number")
    )


def text(value: Column) -> Column:
    """Return the content of a string, or the original JSON text of any other value."""
    raw_json = when(value.contains('"'), _unmark_scalars(value)).when(
        value != _NAN, _number_literal(value)
    )
    return coalesce(string(value), raw_json)


def string(value: Column) -> Column:
    """Decode a JSON string, returning null for other types."""
    return when(value.startswith("|"), substr(value, lit(2)))


def integer(value: Column) -> Column:
    """Decode a JSON integer as a bigint, returning null for other types."""
    return when(value.rlike(r"\A-?[0-9]++\|?\z"), _number_literal(value)).try_cast(
        "bigint"
    )


def number(value: Column) -> Column:
    """Decode a JSON number as a double, returning null for other types."""
    return when(value.rlike(r"\A-?[0-9]"), _number_literal(value)).try_cast("double")


def array_of(value: Column, read: Callable[[Column], Column]) -> Column:
    """Decode array elements with ``read``. Return null for non-arrays or if any non-null element fails to decode."""

    def decode_elements(elements: Column) -> Column:
        all_valid = forall(
            elements, lambda element: _is_null(element) | read(element).isNotNull()
        )
        return when(all_valid, transform(elements, read))

    return _bind_once(
        from_json(when(value.startswith("["), value), "array<string>"), decode_elements
    )


def _mark_scalars(document: Column) -> Column:
    return regexp_replace(document, _SCALAR, '"$2|$1"')


def _unmark_scalars(marked_json: Column) -> Column:
    return regexp_replace(
        marked_json, rf'(")\|({_STRING_BODY}")|"([^"|]++)\|"', "$1$2$3"
    )


def _number_literal(value: Column) -> Column:
    return substring_index(value, "|", 1)


def _is_null(value: Column) -> Column:
    return value.isNull() | (value == _NAN)


def _struct_schema(field_names: Iterable[str]) -> str:
    return (
        "struct<"
        + "".join(f"`|{name}`: string, " for name in field_names)
        + "end: string>"
    )


def _parse_single_value(
    marked_json: Column, data_type: str, options: dict[str, str]
) -> Column:
    """Parse marked JSON that must contain exactly one value.

    The value is wrapped in an array, followed by an unmarked sentinel. Marked input cannot produce
    the sentinel, so finding it in the second element rules out truncation and trailing content.
    """
    is_array = data_type.startswith("array")
    sentinel_json = '["end"]' if is_array else '{"end":"end"}'
    wrapped = concat(lit('{"pair":['), marked_json, lit(f",{sentinel_json}]}}"))
    schema = f"pair array<{data_type}>, broken string"
    parsed = from_json(
        wrapped, schema, {**options, "columnNameOfCorruptRecord": "broken"}
    )

    def unwrap_if_valid(result: Column) -> Column:
        second_element = get(result["pair"], 1)
        sentinel = get(second_element, 0) if is_array else second_element["end"]
        return when(
            result["broken"].isNull() & (sentinel == "end"), get(result["pair"], 0)
        )

    return _bind_once(parsed, unwrap_if_valid)


def _bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Apply ``func`` to ``value``, evaluating ``value`` only once even if it is referenced repeatedly."""
    return get(transform(array(value), func), 0)

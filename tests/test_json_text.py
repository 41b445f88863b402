"""Compare the JSON readers with Python's parser on synthetic documents, many of them intentionally malformed."""

import json
import random

from pyspark.sql.functions import struct

from tests.helpers import apply_column_function
from zoneflow.functions import json_text

VALUES = [
    *"null true false NaN 0 -0 6.0 1.50 1e3 -2E-2 12345678.90 99999999999999999999 [] {}".split(),
    *map(
        json.dumps,
        ["", "|", "NaN|", 'say "NaN|', "1.5,", "a\\", "é😀\n", '{"a": 1.50}', "end"],
    ),
    '[1.50,"x|",null,{"a":"|"}]',
]


class NumberLiteral(str):
    """A JSON number that preserves its source text."""


def as_written(value) -> str:
    if isinstance(value, dict):
        return (
            "{"
            + ",".join(
                f"{as_written(key)}:{as_written(item)}" for key, item in value.items()
            )
            + "}"
        )
    if isinstance(value, list):
        return "[" + ",".join(map(as_written, value)) + "]"
    return (
        value
        if isinstance(value, NumberLiteral)
        else json.dumps(value, ensure_ascii=False)
    )


def expected_field(document: str):
    try:
        parsed = json.loads(
            document,
            parse_float=NumberLiteral,
            parse_int=NumberLiteral,
            parse_constant=NumberLiteral,
        )
    except ValueError:
        return False, None
    if not isinstance(parsed, dict):
        return False, None
    value = parsed.get("a")
    if value is None or isinstance(value, NumberLiteral) and value == "NaN":
        return True, None
    text = value if isinstance(value, str) else as_written(value)
    # An unpaired surrogate has no UTF-8 encoding, so it cannot be stored in a string column.
    return True, text.encode(errors="replace").decode()


def extract_field_a(document):
    return json_text.member(json_text.parse_object(document, ["a"]), "a")


def test_matches_python_parser_on_valid_and_malformed_documents(spark):
    rng = random.Random(1)
    documents = [
        *VALUES,
        '{"a":1} x',
        '{"a":1},{"end":"end"}]}',
        '[{"a":1}]',
        "{'a':1}",
        '{"\\u0061":1}',
        "{1.5:1}",
    ]
    for _ in range(1500):
        members = (
            f'"{rng.choice("aabA")}": {rng.choice(VALUES)}'
            for _ in range(rng.randint(0, 3))
        )
        valid = "{" + ", ".join(members) + "}"
        pos = rng.randrange(len(valid) + 1)
        extra_char = rng.choice('"\\,:{}[]0.-e ')
        documents += [
            valid,
            valid[:pos],
            valid[:pos] + valid[pos + 1 :],
            valid[:pos] + extra_char + valid[pos:],
        ]

    def parse_document(document):
        return struct(
            json_text.parse_object(document, ["a"]).isNotNull(),
            json_text.text(extract_field_a(document)),
        )

    results = zip(documents, apply_column_function(spark, parse_document, documents))
    assert [
        (document, result)
        for document, result in results
        if result != expected_field(document)
    ] == []


def test_typed_readers_accept_only_their_type(spark):
    def assert_parses(reader, expected):
        documents = [f'{{"a": {value}}}' for value in expected]
        assert apply_column_function(
            spark, lambda document: reader(extract_field_a(document)), documents
        ) == list(expected.values())

    assert_parses(
        json_text.integer,
        {
            "7": 7,
            "-0": 0,
            **dict.fromkeys(['"7"', "7.0", "9223372036854775808", "true", "[7]"]),
        },
    )
    assert_parses(
        json_text.number,
        {"7": 7.0, "1.5e1": 15.0, **dict.fromkeys(['"7"', "NaN", "false"])},
    )
    assert_parses(
        lambda value: json_text.array_of(value, json_text.string),
        {
            '["b", null, NaN, ""]': ("b", None, None, ""),
            "[]": (),
            **dict.fromkeys(['["a", 1]', '"[]"', '[["a"]]']),
        },
    )
    assert_parses(
        json_text.json_type,
        {
            '"1"': "string",
            "1.0": "number",
            "NaN": "null",
            "true": "boolean",
            "[]": "array",
            "{}": "object",
        },
    )


def test_split_objects_returns_all_objects_or_null(spark):
    expected = {
        '[\n {"a": NaN, "b": [1.10]},\n {}\n]\n': ('{"a":null,"b":[1.10]}', "{}"),
        "[]": (),
        **dict.fromkeys(
            [
                "",
                '{"a":1}',
                '[{"a":1}',
                '[{"a":1},]',
                '[{"a":1}] []',
                '[{"a":1}, 2]',
                "[null]",
            ]
        ),
    }
    assert apply_column_function(spark, json_text.split_objects, expected) == list(
        expected.values()
    )


def test_parse_dict_text_accepts_single_and_double_quotes(spark):
    expected = {
        "{'city': 'Nice', 'n': 1.5}": "Nice",
        """{'geo': {'city': 'inner'}, 'city': "L'Isle"}""": "L'Isle",
        """{'city': 'a "b"'}""": 'a "b"',
        **dict.fromkeys(
            ["{'city': 'Nice'", "{'city': 'Nice'}_bad", "{'city': 6}", "nan", None]
        ),
    }

    def extract_city(text):
        return json_text.string(
            json_text.member(json_text.parse_dict_text(text, ["city"]), "city")
        )

    assert apply_column_function(spark, extract_city, expected) == list(
        expected.values()
    )

"""Compare column expressions with Python's built-in parsers. All malformed text is synthetic."""

import ast
import csv
import json
import random
from datetime import datetime

import pytest
from pyspark.sql.functions import col, parse_json

from loadwright.functions import json_values
from loadwright.functions.columns import hour_start
from loadwright.functions.python_literals import literal_to_json
from tests.awkward import EDGE_CASE_STRINGS


def evaluate(spark, column_fn, values: list, data_type: str = "string") -> list:
    df = spark.createDataFrame([(value,) for value in values], f"value {data_type}")
    return [row[0] for row in df.select(column_fn(col("value"))).collect()]


def generate_mixed_text(rng: random.Random) -> str:
    return "".join(rng.choices(EDGE_CASE_STRINGS, k=rng.randrange(4)))


def test_parse_complete_json_requires_single_complete_value(spark):
    valid = ["{}", " [1, 2]\n", "null", "7", '"a"']
    invalid = [
        None,
        "",
        " ",
        "{} x",
        "{}{}",
        "{}]",
        "1,2",
        "1],[2",
        '{"a": 1',
        "{'a': 1}",
        "NaN",
    ]
    parsed_flags = evaluate(
        spark,
        lambda text: json_values.parse_complete_json(text).isNotNull(),
        valid + invalid,
    )
    assert parsed_flags == [True] * len(valid) + [False] * len(invalid)


JSON_VALUES = [
    '"7"',
    "7",
    "7.5",
    "1e2",
    "true",
    "null",
    "{}",
    "[]",
    '["a", null]',
    '["a", 1]',
]


@pytest.mark.parametrize(
    ("read", "accepted"),
    [
        (json_values.as_text, {'"7"': "7"}),
        (
            json_values.as_text_or_digits,
            {'"7"': "7", "7": "7", "7.5": "7.5", "1e2": "100.0"},
        ),
        (json_values.as_integer, {"7": 7}),
        (json_values.as_number, {"7": 7.0, "7.5": 7.5, "1e2": 100.0}),
        (json_values.as_boolean, {"true": True}),
        (json_values.as_text_list, {"[]": [], '["a", null]': ["a", None]}),
    ],
)
def test_json_readers_return_null_on_type_mismatch(spark, read, accepted):
    values = evaluate(spark, lambda text: read(parse_json(text)), JSON_VALUES)
    assert values == [accepted.get(text) for text in JSON_VALUES]


def test_python_reprs_convert_to_equivalent_json(spark):
    rng = random.Random(0)

    def generate_value(depth: int):
        kind = rng.randrange(5 if depth else 3)
        if kind == 3:
            return [generate_value(depth - 1) for _ in range(rng.randrange(4))]
        if kind == 4:
            return {
                generate_mixed_text(rng): generate_value(depth - 1)
                for _ in range(rng.randrange(4))
            }
        scalars = [None, True, False, -1, 75.0, 1e-07, 10**30]
        return generate_mixed_text(rng) if kind else rng.choice(scalars)

    values = [[generate_value(3)] for _ in range(3000)] + [
        ["'\\\"" * 50_000],
        [None, "a"] * 50_000,
    ]
    json_strings = evaluate(spark, literal_to_json, [repr(value) for value in values])
    assert [repr(json.loads(text)) for text in json_strings] == [
        repr(value) for value in values
    ]


def test_all_escape_sequence_types_are_decoded(spark):
    literal = r"""['\a\b\f\n\r\t\v\0\101\xe9é\U000000e9\U0001F33F\\x41\'\"', "\"'"]"""
    (text,) = evaluate(spark, literal_to_json, [literal])
    assert json.loads(text) == ast.literal_eval(literal)


def test_invalid_literals_convert_to_null(spark):
    literals = ["['open]", "[null]", "[nan]", "[Decimal('1')]", "['a\nb']", None]
    assert evaluate(spark, literal_to_json, literals) == [None] * len(literals)


def test_hour_start_ignores_session_time_zone_dst(spark):
    new_york_dst_gap_times = [datetime(2020, 3, 8, 2, 59, 59)]
    hours = evaluate(spark, hour_start, new_york_dst_gap_times, "timestamp_ntz")
    assert hours == [datetime(2020, 3, 8, 2)]

"""Compare response parsing with Python's parser. All malformed bodies are synthetic."""

import json
import random

import pytest
from pyspark.sql.functions import concat, expr, lit

from loadwright.operators.envelopes import validate_envelope
from loadwright.operators.records import DUMP_PREFIX, DUMP_SUFFIX, repair_repr_dumps
from loadwright.plans.users.audits import user_records_explode
from tests.awkward import MALFORMED_BODIES, EDGE_CASE_STRINGS, make_response
from tests.by_hand import parse_dump
from tests.support import write_tables

RECORD_SCHEMA = "struct<text: string, inner: struct<number: bigint, flag: boolean>, codes: array<string>>"

JSON_LIKE_STRINGS = ["1", "-0.5", "1e3", "true", "[]", "[1]", "{}", '{"a": 1}']
MIXED_TYPE_VALUES = [
    None,
    *EDGE_CASE_STRINGS[:5],
    *JSON_LIKE_STRINGS,
    *map(json.loads, JSON_LIKE_STRINGS),
    2**63,
    ["a", None],
]

DEEP = "[" * 1100 + "]" * 1100
LONG_NUMBER = "9" * 1200
EDGE_CASE_BODIES = [
    '{"results": [{"a": 1}]}, {"seal intact": true, "seal mark": 0}',
    '{"x": 1, "x": 2}',
    '{"results": [], "results": 7}',
    '{"results": 7, "results": [{"text": 1, "text": "a"}]}',
    '{"results": [{"text": "a", "text": "b"}, 7]}',
    '{"results": [{"inner": {"number": 1}, "inner": {"flag": true}}]}',
    *[
        f'{{"results": [{{"text": "a"}}], "more": {value}}}'
        for value in (DEEP, LONG_NUMBER)
    ],
    *[
        f'{{"results": [{{"text": {value}}}, {value}]}}'
        for value in (DEEP, LONG_NUMBER)
    ],
]


def generate_random_body(rng: random.Random) -> str:
    def maybe_corrupt(value):
        return rng.choice(MIXED_TYPE_VALUES) if rng.random() < 0.08 else value

    def generate_record():
        inner = {"number": maybe_corrupt(-(2**63)), "flag": maybe_corrupt(False)}
        codes = [
            maybe_corrupt(rng.choice(EDGE_CASE_STRINGS))
            for _ in range(rng.randrange(3))
        ]
        return {
            "text": maybe_corrupt(rng.choice(EDGE_CASE_STRINGS)),
            "inner": maybe_corrupt(inner),
            "codes": maybe_corrupt(codes),
        }

    document = {
        "results": maybe_corrupt(
            [maybe_corrupt(generate_record()) for _ in range(rng.randrange(3))]
        ),
        "more": 1,
    }
    format_options = rng.choice(
        [{}, {"indent": 1}, {"separators": (" , ", " : ")}, {"ensure_ascii": False}]
    )
    body = json.dumps(document, **format_options)
    offset = rng.randrange(len(body))
    corrupted_bodies = [
        body[:offset],
        body + rng.choice("x]},"),
        body[:offset] + rng.choice('",}]') + body[offset:],
    ]
    return rng.choice([body] * 9 + corrupted_bodies)


def parse_envelope_in_python(body: str | None) -> tuple:
    if not body:
        return "no_body", None, None
    try:
        document = json.loads(body)
    except ValueError:
        return "malformed", None, None
    if not isinstance(document, dict) or "results" not in document:
        return "no_results", None, None
    if not isinstance(document["results"], list):
        return "not_a_list", None, None
    raw_values = [get_leaf_values(record) for record in document["results"]]
    typed_values = [
        (
            text if type(text) is str else None,
            number if type(number) is int and -(2**63) <= number < 2**63 else None,
            flag if type(flag) is bool else None,
            (
                codes
                if type(codes) is list and {*map(type, codes)} <= {str, type(None)}
                else None
            ),
        )
        for text, number, flag, codes in raw_values
    ]
    return "ok" if raw_values else "empty", typed_values, typed_values != raw_values


def get_leaf_values(record) -> tuple:
    def dict_or_empty(value) -> dict:
        return value if isinstance(value, dict) else {}

    outer = dict_or_empty(record)
    inner = dict_or_empty(outer.get("inner"))
    return outer.get("text"), inner.get("number"), inner.get("flag"), outer.get("codes")


def test_outcomes_and_values_match_python_parser(spark):
    rng = random.Random(0)
    bodies = (
        MALFORMED_BODIES
        + EDGE_CASE_BODIES
        + [generate_random_body(rng) for _ in range(20_000)]
    )
    responses_df = spark.createDataFrame(
        [(200, body) for body in bodies], "status int, body string"
    )
    for row in validate_envelope(responses_df, RECORD_SCHEMA).toArrow().to_pylist():
        results = row["results"] and [
            get_leaf_values(record) for record in row["results"]
        ]
        assert (
            row["outcome"],
            results,
            row["wrong_types"],
        ) == parse_envelope_in_python(row["body"])


@pytest.mark.parametrize("text", ["abc", "1234"])
def test_record_with_oversized_unused_field_is_parsed(spark, text):
    prefix = lit(f'{{"results": [{{"text": "{text}", "photo": "')
    body = concat(prefix, expr("repeat('x', int(id) + 21000000)"), lit('"}]}'))
    responses_df = spark.range(1).select(lit(200).alias("status"), body.alias("body"))
    assert validate_envelope(responses_df, RECORD_SCHEMA).select(
        "results.text"
    ).first() == ([text],)


def test_variant_records_keep_last_value_of_duplicate_key(spark):
    body = '{"results": [{"a": {"b": 1, "b": 2}}]}'
    responses_df = spark.createDataFrame([(200, body)], "status int, body string")
    assert validate_envelope(responses_df).first().results[0].toPython() == {
        "a": {"b": 2}
    }


def test_oversized_integer_preserves_digits_as_string(spark, tmp_path):
    digits = "1" + "0" * 40
    record = f'{{"email": "a\\":{digits}", "age": {digits}, "location": {{"postcode": -{digits}}}}}'
    data_dir = write_tables(
        tmp_path, user_responses=[make_response(1, f'{{"results": [{record}]}}')]
    )
    row = user_records_explode(spark, data_dir).first()
    assert (row.email, row.age, row.postcode) == (f'a":{digits}', None, f"-{digits}")


def test_dump_repair_matches_python_for_literal_syntax_variants(spark):
    values = [
        "1,",
        "1.",
        ".5",
        "u'x'",
        r"'\N{BULLET}'",
        "0x1f",
        "'a' 'b'",
        "1, 'a': 2",
        "01",
        "x",
    ]
    literals = [f"[{{'a': {value}}}]" for value in [*values, LONG_NUMBER]] + [
        "[{},]",
        "[1,]",
    ]
    dumps = [(DUMP_PREFIX + literal + DUMP_SUFFIX,) for literal in literals]
    for row in repair_repr_dumps(spark.createDataFrame(dumps, "dump string")).collect():
        assert (row.outcome, row.json and json.loads(row.json)) == parse_dump(row.dump)

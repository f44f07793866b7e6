"""Small edge-case tables with many ties, duplicates, nulls and adversarial strings.

All names, passwords, tokens and corrupted payloads in this module are synthetic test data.
"""

import json
import random
from datetime import date, datetime, timedelta
from decimal import Decimal

EDGE_CASE_STRINGS = [
    *(
        "",
        " ",
        " x ",
        "x ",
        "a,b",
        "a;b",
        'a"b',
        '"',
        '""',
        "O'Neil",
        "'\"",
        "\\",
        "a\\",
        '\\"',
    ),
    *(
        "\\N",
        "NULL",
        "null",
        "None True",
        "a[b]c",
        "{x}",
        "#c",
        "007",
        "+1",
        "NA",
        "\t",
    ),
    *("a\nb", "a\r\nb", "\r", "\n{ x", "Évora", "Évora", "\xa0", "ナシ", "🌿", "￮"),
    *(" ", "\x00", "\x7f", "\U000e0001", "﻿x", "$1", "%s"),
]

# Covers month boundaries, a leap day, the start of a week and a time in New York's DST gap.
EDGE_CASE_TIMESTAMPS = [
    datetime(2019, 12, 31, 23, 59, 59, 999999),
    datetime(2020, 1, 1),
    datetime(2020, 1, 6),
    datetime(2020, 1, 31, 23, 30),
    datetime(2020, 2, 1),
    datetime(2020, 2, 29, 12, 0, 0, 1),
    datetime(2020, 3, 1),
    datetime(2020, 3, 8, 2, 30),
    datetime(2020, 3, 9),
]

MALFORMED_BODIES = [
    *(None, "", " ", "{}", "null", "7", '"results"', "[]", '[{"results": []}]', "1,2"),
    *(
        '<html>"results"</html>',
        '{"results": [',
        '{"results": []} x',
        '{"results": []}{}',
    ),
    *(
        '{"results": []}]',
        "{'results': []}",
        '{"Results": []}',
        '{"error": {"results": []}}',
    ),
    *('{"results": null}', '{"results": "[]"}', '{"results": {}}', '{"results": 0}'),
    *(
        '{"results": []}',
        ' {"r\\u0065sults" :[ ]}\n',
        '{"results": [null]}',
        '{"results": [1, []]}',
    ),
    '{"results": [{"a": {"b": {"c": {"d": {"e": {"f": {"g": 1, "h": {}}}}}}}}]}',
    '{"results": [{"a": {"b": 1}, "a.b": 2, "": {"": 3}}]}',
]

INVALID_VALUES = [None, 12, 2.5, True, ["x"], {"first": "x"}, 2**31, 2**64]


def make_edge_case_tables(seed: int = 1) -> dict[str, list[dict]]:
    rng = random.Random(seed)
    patients = [
        _make_patient(rng, key)
        for key in [-(2**63), -5, 0, *range(1, 70, 2), 2**63 - 1]
    ]
    return {
        "patient": patients,
        "disease": [
            {"id": key, "name": name}
            for key, name in enumerate(
                ["Cataract", "Cataract", "cataract", None, *EDGE_CASE_STRINGS[:14]], -1
            )
        ],
        "patient_disease": _add_duplicates(
            rng, [_make_link(rng, patients) for _ in range(400)]
        ),
        "countries": [
            {
                "iso": iso,
                "name": name,
                "capital": rng.choice(EDGE_CASE_STRINGS),
                "continent": continent,
            }
            for iso, name, continent in [
                ("PT", "Twin", "EU"),
                ("NA", "Twin", "NA"),
                ("ES", None, "EU"),
                ("XX", "", None),
            ]
        ],
        "patient_dumps": [
            {"dump_id": n, "dump": dump} for n, dump in enumerate(_make_dumps(rng))
        ],
        "stored_users": [
            _make_stored_user(rng, email) for email in ("e0", "e1", "e2 ", "old", "")
        ],
        "user_responses": _add_duplicates(rng, _make_user_responses(rng)),
        "city_responses": _add_duplicates(
            rng, [_make_city_response(rng, n) for n in range(170)]
        ),
        "city_staging": _make_staging_lines(rng),
        "service_connections": [
            _make_connection(rng, name) for name in EDGE_CASE_STRINGS
        ],
        "model_metrics": _add_duplicates(rng, [_make_score(rng) for _ in range(150)]),
    }


def make_user_body(email: str, username: str = "someone", first: str = "Ana") -> str:
    record = {
        "name": {"first": first, "last": "O'Neil"},
        "location": {"country": "Twin"},
        "login": {"username": username, "password": "made-up[1]"},
        "email": email,
    }
    return json.dumps({"results": [record]})


def make_city_body(*cities: tuple) -> str:
    field_names = ("city", "country", "count", "parameters")
    return json.dumps({"results": [dict(zip(field_names, city)) for city in cities]})


def make_response(response_id: int, body: str | None, **columns) -> dict:
    """Build a successful user or city response row whose fetch time increases with its ID."""
    timestamp = datetime(2020, 1, 2) + timedelta(minutes=response_id)
    request = {
        "run_id": 1,
        "slot": 1,
        "run_date": date(2020, 1, 2),
        "country": "PT",
        "page": 1,
    }
    response = {
        "fetched_at": timestamp,
        "landed_at": timestamp,
        "status": 200,
        "body": body,
    }
    return {"response_id": response_id} | request | response | columns


def _add_duplicates(rng: random.Random, rows: list[dict]) -> list[dict]:
    rows = rows + rng.choices(rows, k=len(rows) // 5)
    rng.shuffle(rows)
    return rows


def _random_text(rng: random.Random) -> str | None:
    return rng.choice([None, None, *EDGE_CASE_STRINGS])


def _random_text_list(rng: random.Random) -> list | None:
    return rng.choice(
        [None, [], [_random_text(rng)], [_random_text(rng) for _ in range(4)]]
    )


def _make_patient(rng: random.Random, patient_id: int) -> dict:
    country = rng.choice(["PT", "PT", "NA", "XX", "pt", None])
    address = {
        "city": _random_text(rng),
        "postcode": _random_text(rng),
        "country": country,
    }
    return {
        "id": patient_id,
        "sex": rng.choice(["F", "F", "M", "M", "f", "F ", "", None]),
        "name": _random_text(rng),
        "birth_date": rng.choice(
            [None, date(1899, 12, 31), date(1980, 2, 29), date(2118, 1, 1)]
        ),
        "address": rng.choice([None, address, address, address]),
        "insured": rng.choice([None, True, False]),
        "weight_kg": rng.choice(
            [None, Decimal("0.00"), Decimal("70.10"), Decimal("999.99")]
        ),
        "allergies": _random_text_list(rng),
        "note": rng.choice(
            [_random_text(rng), _random_text(rng), "".join(EDGE_CASE_STRINGS) * 200]
        ),
    }


def _make_link(rng: random.Random, patients: list[dict]) -> dict:
    return {
        "patient_id": rng.choice(
            [None, 2, 1, 1, 1, *[row["id"] for row in patients[::-1][:-8]]]
        ),
        "disease_id": rng.choice([None, 98, 99, -1, -1, *range(-1, 13)]),
        "diagnosed_at": rng.choice([None, *EDGE_CASE_TIMESTAMPS]),
        "recorded_at": rng.choice([None, *EDGE_CASE_TIMESTAMPS]),
    }


def _make_dumps(rng: random.Random) -> list[str | None]:
    def make_record() -> dict:
        record = _make_patient(rng, rng.randrange(99)) | {
            "birth_date": "1980-02-29",
            "weight_kg": 75.0,
        }
        record[rng.choice(list(record))] = rng.choice(
            [*INVALID_VALUES, "7", [1, "a", None], 1e-07]
        )
        del record[rng.choice(list(record))]
        return record

    literals = [
        repr([make_record() for _ in range(rng.randint(1, 3))]) for _ in range(40)
    ]
    literals += [literal[: rng.randrange(len(literal))] for literal in literals[:10]]
    literals += [
        "None",
        "[]",
        "[{}]",
        "[1]",
        "[None]",
        "{}",
        "[{'a': nan}]",
        "[{'a': null}]",
        "[] []",
    ]
    dumps = [f"[RealDictRow([('json_agg', {literal})])]" for literal in literals]
    return [*dumps, dumps[0], dumps[1][:-1], f" {dumps[2]}", f"{dumps[3]}\n", "", None]


def _make_stored_user(rng: random.Random, email: str) -> dict:
    fields = {
        name: rng.choice(EDGE_CASE_STRINGS)
        for name in ("first_name", "last_name", "password")
    }
    return fields | {
        "email": email,
        "country": rng.choice(["Twin", ""]),
        "username": email or "u1",
    }


def _landed(rng: random.Random, response_id: int, records: list) -> dict:
    json_options = rng.choice(
        [{}, {"indent": 1}, {"ensure_ascii": False}, {"sort_keys": True}]
    )
    body = json.dumps({"results": records, "info": {"results": 1}}, **json_options)
    is_malformed = response_id < len(MALFORMED_BODIES)
    fetched_at = rng.choice(EDGE_CASE_TIMESTAMPS)
    delay_seconds = rng.choice([0, 3600, 3600.000001, 5 * 86400, 40 * 86400])
    return {
        "response_id": response_id,
        "fetched_at": fetched_at,
        "landed_at": fetched_at + timedelta(seconds=delay_seconds),
        "status": (
            200 if is_malformed else rng.choice([*[200] * 40, 299, 199, 300, 500, None])
        ),
        "body": MALFORMED_BODIES[response_id] if is_malformed else body,
    }


def _corrupt_record(rng: random.Random, record: dict, probability: float) -> dict:
    """With the given probability, drop a top-level or nested field or give it the wrong type."""
    if rng.random() < probability:
        parent = rng.choice(
            [record, *[value for value in record.values() if isinstance(value, dict)]]
        )
        key = rng.choice(list(parent))
        parent[key] = rng.choice([*INVALID_VALUES, "12", [1]])
        if rng.random() < 0.2:
            del parent[key]
    return record


def _make_user_responses(rng: random.Random) -> list[dict]:
    def make_record() -> dict:
        rare_email = f"e{rng.randrange(400)}"
        record = {
            "name": {"first": rng.choice(["Ana", "Ana", "ana"]), "last": "O'Neil"},
            "location": {
                "city": _random_text(rng),
                "country": "Twin",
                "postcode": rng.choice([7, "07"]),
            },
            "login": {"username": "demo", "password": "made-up"},
            "email": rng.choice(
                [
                    "hot",
                    rng.choice(["E1", "e2", *EDGE_CASE_STRINGS]),
                    *[rare_email] * 10,
                ]
            ),
            "age": 30,
            "consent": {"news": False, "channels": _random_text_list(rng)},
        }
        if record["email"] != "hot":
            record["name"]["first"] = rng.choice(EDGE_CASE_STRINGS)
            record["login"]["username"] = rng.choice("ue") + str(rng.randrange(200))
        return _corrupt_record(rng, record, 0.15)

    requests = [(run_id, slot) for run_id in range(70) for slot in range(1, 6)]
    requests += [(rng.randrange(72), rng.randint(0, 6)) for _ in range(250)]
    return [
        _landed(rng, response_id, [make_record() for _ in range(rng.choice([1, 1, 2]))])
        | {"run_id": run_id, "slot": slot}
        for response_id, (run_id, slot) in enumerate(requests)
    ]


def _make_city_response(rng: random.Random, response_id: int) -> dict:
    def make_record() -> dict:
        record = {
            "city": rng.choice([*EDGE_CASE_STRINGS[:3] * 10, *EDGE_CASE_STRINGS]),
            "country": rng.choice(["PT", "PT", "NA", ""]),
            "count": rng.choice([0, 0, 0, -(2**31), 2**31 - 1]),
            "parameters": rng.choice(
                [None, ["o3", "o3", None], _random_text_list(rng)]
            ),
            "locations": 2,
        }
        return _corrupt_record(rng, record, 0.1)

    request = {
        "run_date": date(2020, 3, rng.choice([1, 2, 5, 6])),
        "country": rng.choice(["PT", "PT", "pt", "￮", "🌿"]),
        "page": rng.choice([1, 2, 10]),
    }
    return (
        _landed(rng, response_id, [make_record() for _ in range(rng.randrange(6))])
        | request
    )


def _make_staging_lines(rng: random.Random) -> list[dict]:
    def quote_field(text: str) -> str:
        return '"' + text.replace('"', '""') + '"'

    valid_lines = [
        f"{quote_field(text)};PT;1;{{pm10}}" for text in EDGE_CASE_STRINGS
    ] + [
        *(
            "007;NA;+5;",
            'a;"";-2147483648;{}',
            'a;b;"007";{ }',
            " a ;b\\;0;{ pm 10 , NULL,null}",
        ),
        *(
            "a;b;1;{'x\\'y', 'no,no2', '', 'NULL', NULL}",
            "a;b;1;{it's}",
            'a;b;1;"{""a\\""}"",;}"',
        ),
    ]
    malformed_lines = [
        *(
            "",
            ";;;",
            "city;country;count;parameters",
            "a;b;1",
            "a;b;1;{};",
            'a"b;c;1;',
            '"a;b;1;',
        ),
        *(
            '"a"b;c;1;',
            ' "a";b;1;',
            "a;b; 1;",
            "a;b;1\n;",
            "a;b;1.0;",
            "a;b;2147483648;",
        ),
        'a;b;"";',
        *(
            "a;b;٣;",
            ";b;1;",
            "a;b;;",
            "a;b;1;None",
            "a;b;1;{a",
            "a;b;1;{a,}",
            "a;b;1;{'a}",
        ),
        *("a;b;1;{{a}}", "a;b;1;{a} ", 'a;b;1;""', "a;b;1;{'a'b}"),
    ]
    files = [
        valid_lines,
        *[[rng.choice(valid_lines), line] for line in malformed_lines],
        valid_lines[:3],
        valid_lines[:3],
    ]
    rows = [
        {"file_id": 10 * file_index, "line_no": line_no, "line": line}
        for file_index, lines in enumerate(files)
        for line_no, line in enumerate(lines, 1)
    ]
    rng.shuffle(rows)
    return rows


def _make_connection(rng: random.Random, conn_id: str) -> dict:
    return {
        "conn_id": conn_id,
        "conn_type": _random_text(rng),
        "host": rng.choice([None, "", ",", "a", "a, b,a,", _random_text(rng)]),
        "port": rng.choice([None, 0, 9200]),
        "login": _random_text(rng),
        "password": "made-up-password",
        "schema": _random_text(rng),
        "extra": rng.choice([None, "{", '{"timeout": 5, "token": "made-up-token"}']),
    }


def _make_score(rng: random.Random) -> dict:
    return {
        "run_id": rng.randrange(50),
        "model": rng.choice(["model_a", "model_b", "model_c", "Model_a"]),
        "accuracy": rng.choice(
            [None, float("nan"), 0.0, 0.2, 0.5, 0.5, 0.5000001, 1.0]
        ),
        "reported_at": rng.choice(EDGE_CASE_TIMESTAMPS),
    }

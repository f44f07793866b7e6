"""Test personal data redaction. All addresses, numbers and names are fictitious."""

import random
import re
from collections import Counter
from math import log

import pytest

from loadwright.llm.personal_data import BASE_DETECTORS, build_phrase_detector
from loadwright.llm.sanitising import RedactionPolicy, sanitise
from loadwright.session import overriding
from tests.llm.corpora import collect_by_id, make_docs_df
from tests.support import stages_run

REFERENCE_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def find_reference_spans(text: str) -> list[tuple]:
    def is_valid(kind: str, value: str) -> bool:
        digits = [int(digit) for digit in reversed(re.findall("[0-9]", value))]
        luhn_sum = sum(
            sum(divmod(digit * (i % 2 + 1), 10)) for i, digit in enumerate(digits)
        )
        if kind == "ip":
            return max(map(int, value.split("."))) <= 255
        if kind == "card":
            return 14 <= len(digits) <= 19 and luhn_sum % 10 == 0
        return kind == "email" or 10 <= len(digits) <= 15

    spans = [
        (kind, *match.span())
        for kind, pattern in REFERENCE_PATTERNS.items()
        for match in re.finditer(pattern, text)
        if is_valid(kind, match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


def test_entities_match_reference_patterns_and_overlaps_share_a_mask(spark):
    rng = random.Random(0)
    fragments = [
        "a@b.c",
        "_x",
        "@",
        ".",
        "1.2.3",
        ".256",
        ".0007",
        "4111 1111-1111 1111",
        "0",
        "9",
    ]
    fragments += ["+1 (555) 010-9999", "+", " ", "\n", "😀é", "-", "0000000"]
    texts = ["".join(rng.choices(fragments, k=12)) for _ in range(600)]
    result = collect_by_id(
        sanitise(
            make_docs_df(spark, texts),
            RedactionPolicy(BASE_DETECTORS, min_texts=len(texts)),
        )
    )
    for doc_id, text in enumerate(texts):
        masked, cursor = "", 0
        for kind, start, end in find_reference_spans(text):
            masked += f"{text[cursor:start]}[{kind.upper()}]" if start >= cursor else ""
            cursor = max(cursor, end)
        assert result[doc_id].spans == find_reference_spans(text)
        assert result[doc_id].sanitised_text == masked + text[cursor:]


def test_adjacent_numbers_are_masked(spark):
    expected = {
        "+1 (555) 010-9999 4111111111111111.": "[NUMBER] [NUMBER].",
        "4111 1111 1111 1111 10.0.0.17": "[NUMBER] [IP]",
        "order 18 4111111111111112": "order 18 4111111111111112",
    }
    result = sanitise(make_docs_df(spark, list(expected))).select(
        "text", "sanitised_text"
    )
    assert dict(result.collect()) == expected


def test_long_runs_cause_no_catastrophic_backtracking_or_stack_overflow(spark):
    runs = ["a" * 300_000 + " @", "7" * 300_000, "1 " * 150_000, "+1" + "(" * 300_000]
    texts = [f"{run}, {name}@b.c" for run, name in zip(runs, "wxyz")]
    texts += ["a@b" + ".c" * 150_000, "é a@b.c " * 30_000]
    result = collect_by_id(
        sanitise(make_docs_df(spark, texts), RedactionPolicy(min_texts=2))
    )
    assert [len(result[doc_id].spans) for doc_id in range(6)] == [1, 1, 1, 1, 1, 30_000]


@pytest.mark.parametrize("margin, street", [(-0.001, "[NAME]"), (0.001, "Elm")])
def test_terms_are_removed_or_generalised_by_disclosure_risk(spark, margin, street):
    texts = [
        "write to Quillon of Elm at q@x.example once",
        "q@x.example is Quillon of Elm, and so on and so on and so on, says QUILLON",
        "an Elm is a tree",
        *[f"write to them of this at {i}" for i in range(97)],
    ]
    elm_risk = log((2 / 100) / (2 / 100 * 3 / 100)) / -log(2 / 100)
    policy = RedactionPolicy(min_texts=2, generalise_at=elm_risk + margin)
    result = collect_by_id(sanitise(make_docs_df(spark, texts), policy))
    assert [result[doc_id].sanitised_text for doc_id in range(len(texts))] == [
        f"write to  of {street} at [EMAIL] once",
        f"[EMAIL] is  of {street}, and so on and so on and so on, says ",
        *texts[2:],
    ]
    assert result[0].spans[0] == ("removed", 9, 16)


def test_removes_name_that_only_occurs_near_an_entity(spark):
    texts = ["write to Quillon at q@x.example", *["write to them at home"] * 20]
    assert (
        collect_by_id(sanitise(make_docs_df(spark, texts)))[0].sanitised_text
        == "write to  at [EMAIL]"
    )


def test_listed_phrases_are_masked_and_duplicate_texts_count_once(spark):
    texts = [
        "takes zorbex for Blue Fever",
        "blue fever needs zorbex",
        *["odd blue fever"] * 3,
    ]
    texts += ["blue feverish", *["nothing"] * 20]
    policy = RedactionPolicy(
        kinds=[build_phrase_detector("diagnosis", ["blue fever", "c++"])], min_texts=2
    )
    result = collect_by_id(sanitise(make_docs_df(spark, texts), policy))
    assert [result[doc_id].sanitised_text for doc_id in (0, 2, 5)] == [
        "takes  for [DIAGNOSIS]",
        "odd [DIAGNOSIS]",
        "blue feverish",
    ]


def sanitise_texts(spark, texts: list[str]) -> list[str]:
    result = collect_by_id(sanitise(make_docs_df(spark, texts)))
    return [result[doc_id].sanitised_text for doc_id in range(len(texts))]


def test_removes_name_that_repeatedly_cooccurs_with_an_entity_at_any_distance(spark):
    filler = "and so on " * 4
    messages = [f"Dear Quillon, {filler * repeats}q@x.example" for repeats in (1, 2)]
    messages += ["Dear Zorbex z@x.example", f"Dear Zorbex, {filler}z@x.example"]
    duplicates = [f"Dear Vantrel, {filler}v@x.example"] * 2
    assert sanitise_texts(spark, [*messages, *duplicates, *[f"dear {filler}"] * 20])[
        :6
    ] == [
        f"Dear , {filler}[EMAIL]",
        f"Dear , {filler * 2}[EMAIL]",
        "Dear  [EMAIL]",
        f"Dear , {filler}[EMAIL]",
        *[f"Dear Vantrel, {filler}[EMAIL]"] * 2,
    ]


def test_low_risk_terms_are_not_shuffled_when_broadcast_joins_are_disabled(spark):
    filler = "and so on " * 1000
    texts = [f"{filler}Name{i} n{i}@x.example" for i in range(10)]
    docs = make_docs_df(spark, [*texts, *["and so on x example"] * 50])
    without_broadcasts = overriding(
        spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}
    )
    with without_broadcasts, stages_run(spark) as stages:
        result = collect_by_id(sanitise(docs))
    assert {result[doc_id].sanitised_text for doc_id in range(10)} == {
        f"{filler} [EMAIL]"
    }
    assert sum(stage.shuffleWriteRecords() for stage in stages) < len(filler.split())


def test_removes_identifying_terms_regardless_of_count_or_doc_id(spark):
    contact_list = "".join(f"😀 Name{i} n{i}@x.example, " for i in range(300))
    expected = {
        contact_list: "😀  [EMAIL], " * 300,
        "İİ 😀 İlkay at i@x.example, at İLKAY": "İİ 😀  at [EMAIL], at ",
        None: None,
        "": "",
    }
    texts, ids = [*expected] * 2, [None] * 4 + [7] * 4
    docs = make_docs_df(spark, texts + ["İİ at x example"] * 50, ids + [8] * 50)
    result = (
        sanitise(docs)
        .filter("doc_id is distinct from 8")
        .select("doc_id", "sanitised_text")
    )
    assert Counter(map(tuple, result.collect())) == Counter(
        zip(ids, map(expected.get, texts))
    )


def test_proximity_is_measured_in_whole_terms_across_invalid_matches(spark):
    expected = {
        "Quillon, flat 12, card 4111111111111111": ", flat 12, card [CARD]",
        "5555555555554444 card, flat 12, Zorbex": "[CARD] card, flat 12, ",
        "Far Near flat a12b 12 card 378282246310005": "Far  flat a12b 12 card [CARD]",
        "card Vantrel6011111111111117 flat": "card [CARD] flat",
    }
    assert sanitise_texts(spark, [*expected, *["flat a12b 12 card"] * 20])[:4] == list(
        expected.values()
    )

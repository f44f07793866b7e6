from statistics import mean

import pytest
from pyspark.sql.functions import col, concat_ws

from loadwright.llm.fingerprints import (
    LANES,
    fingerprint_to_hex,
    delete,
    fingerprint,
    fingerprint_documents,
    fingerprint_groups,
    insert,
    estimate_similarity,
)
from tests.llm.corpora import make_docs_df

PAIR_SCHEMA = "one string, other string"


def test_fingerprints_match_iff_paragraph_multisets_match(spark):
    groups = [
        ["a\nb\na", "b\r\n\r\na\na\n"],
        ["a\nb"],
        ["a\nb\nb"],
        ["ab"],
        [None, "", "\n"],
    ]
    fingerprinted_df = fingerprint_documents(make_docs_df(spark, sum(groups, [])))
    fingerprints = dict(
        fingerprinted_df.select(
            "text", fingerprint_to_hex(col("fingerprint"))
        ).collect()
    )
    assert all(len({fingerprints[text] for text in group}) == 1 for group in groups)
    assert len(set(fingerprints.values())) == len(groups)
    assert fingerprints[None] == "0000" * LANES


def test_insert_and_delete_update_fingerprint_incrementally(spark):
    pairs_df = spark.createDataFrame(
        [("a\nb", "c\na"), ("a", ""), ("", "x\n" * 300)], PAIR_SCHEMA
    )
    base = fingerprint(pairs_df.one)
    combined = fingerprint(concat_ws("\n", "other", "one"))
    checks = (
        insert(base, pairs_df.other) == combined,
        delete(combined, pairs_df.other) == base,
    )
    assert set(pairs_df.select(*checks).collect()) == {(True, True)}


def test_group_fingerprint_is_independent_of_document_boundaries(spark):
    rows = [("x", "a\nb"), ("x", "c"), ("x", None), (None, "c\nb\na"), ("y", "a\nb")]
    docs_df = spark.createDataFrame(rows, "source string, text string")
    fingerprints = dict(fingerprint_groups(docs_df, "source").collect())
    assert fingerprints["x"] == fingerprints[None] != fingerprints["y"]


@pytest.mark.parametrize("shared", [0, 10, 18, 20])
def test_similarity_estimates_fraction_of_shared_paragraphs(spark, shared):
    def make_text(pair_id: int, start: int) -> str:
        return "\n".join(
            f"paragraph {i} of {pair_id}" for i in range(start, start + 20)
        )

    pairs_df = spark.createDataFrame(
        [(make_text(n, 0), make_text(n, 20 - shared)) for n in range(40)], PAIR_SCHEMA
    )
    rows = pairs_df.select(
        estimate_similarity(fingerprint(pairs_df.one), fingerprint(pairs_df.other))
    ).collect()
    assert all(0 <= estimate <= 1 for (estimate,) in rows)
    assert mean(estimate for (estimate,) in rows) == pytest.approx(
        shared / 20, abs=0.08
    )

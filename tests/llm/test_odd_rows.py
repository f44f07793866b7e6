"""Test every operator on nulls, duplicates, long text, column name conflicts and empty input."""

from collections import Counter

import pytest
from pyspark.sql.functions import col, concat, lit

from loadwright.llm.embedding_dedup import group_similar_embeddings
from loadwright.llm.fingerprints import fingerprint_documents
from loadwright.llm.jaccard_join import jaccard_groups
from loadwright.llm.katz import KatzModel
from loadwright.llm.language_id import LanguageIdentifier
from loadwright.llm.mixing import MixSchedule, cycle_weights
from loadwright.llm.packing import pack_documents
from loadwright.llm.repeats import remove_duplicate_spans
from loadwright.llm.sanitising import sanitise
from loadwright.llm.url_filter import UrlClassifier, classify_urls
from loadwright.llm.words import word_count
from loadwright.storage import materialize

LONG_TEXT_WORD_COUNT = 150_001

# The trailing email address is fictitious.
LONG_TEXT = (
    " ".join(f"w{i}" for i in range(LONG_TEXT_WORD_COUNT - 1)) + " end@mail.example"
)

SCHEMA = "tag string, doc_id bigint, text string, lang string, source string, embedding array<float>"
ROWS = [
    *[("twin", 1, "the same text", "en", "a", [1.0, 0.0])] * 2,
    ("same id", 1, "other words", "en", "a", [0.0, 1.0]),
    ("no id", None, "the same text", None, None, [1.0, 0.01]),
    *[("nulls", None, None, None, None, None)] * 2,
    ("empty", 2, "", "", "", []),
    ("long", 3, LONG_TEXT, "en", "b", [1.0] * 5000),
]
CONFLICTING_COLUMN_NAMES = [
    "row",
    "id",
    "part",
    "key",
    "digest",
    "pos",
    "col",
    "_0",
    "_1",
    "a.b",
    "x y",
    "node",
]
CONFLICTING_COLUMN_NAMES += [
    "Score",
    "kept",
    "spans",
    "n_words",
    "taken",
    "fingerprint",
    "host",
    "verdict",
]


def mix_usage(docs):
    sized_docs = docs.withColumn("size", word_count(col("text")))
    return MixSchedule(sized_docs, cycle_weights(sized_docs, [1])).usage()


# Each case is (operator, SQL expression over its result, expected value for each row in ROWS).
CASES = {
    "urls": (
        lambda docs: classify_urls(
            docs.withColumn("url", concat(lit("http://"), "text")),
            UrlClassifier.fit(docs, "text"),
        ),
        "(length(host), verdict)",
        [(size, "allow") for size in (13, 13, 11, 13, 0, 0, 0, len(LONG_TEXT))],
    ),
    "scores": (
        lambda docs: KatzModel.fit(docs, order=2).score(docs),
        "(n_known, score < 0)",
        [
            (n_tokens, True)
            for n_tokens in (4, 4, 3, 4, 1, 1, 1, LONG_TEXT_WORD_COUNT + 1)
        ],
    ),
    "repeats": (
        lambda docs: remove_duplicate_spans(docs, 3),
        "(n_words, n_removed)",
        [
            (3, 3),
            (3, 3),
            (2, 0),
            (3, 3),
            (0, 0),
            (0, 0),
            (0, 0),
            (LONG_TEXT_WORD_COUNT, 0),
        ],
    ),
    "vectors": (
        lambda docs: group_similar_embeddings(docs, id_column="doc_id"),
        "(n_links, component_id, kept)",
        [
            (2, 1, 1),
            (2, 1, 0),
            (0, 1, 1),
            (2, 1, 0),
            *[(0, None, 1)] * 2,
            (0, 2, 1),
            (0, 3, 1),
        ],
    ),
    "shingles": (
        jaccard_groups,
        "(n_links, component_id, kept)",
        [
            (2, 1, 1),
            (2, 1, 0),
            (0, 1, 1),
            (2, 1, 0),
            *[(0, None, 1)] * 2,
            (0, 2, 1),
            (0, 3, 1),
        ],
    ),
    "languages": (
        lambda docs: LanguageIdentifier.fit(docs).identify(docs),
        "(lang_pred, score)",
        [*[("en", 1.0)] * 4, *[("und", 0.0)] * 3, ("en", 1.0)],
    ),
    "mix": (mix_usage, "taken", [9, 9, 6, 9, 0, 0, 0, LONG_TEXT_WORD_COUNT + 11 - 33]),
    "fingerprints": (
        fingerprint_documents,
        "count(*) OVER (PARTITION BY fingerprint)",
        [3, 3, 1, 3, 3, 3, 3, 1],
    ),
    "personal data": (
        sanitise,
        "(array_join(spans.kind, ' '), sanitised_text <=> text)",
        [*[("", True)] * 7, ("removed " * 5 + "email", False)],
    ),
}


@pytest.fixture(scope="module")
def docs(spark):
    extra_columns = [lit("extra").alias(name) for name in CONFLICTING_COLUMN_NAMES]
    return materialize(spark.createDataFrame(ROWS, SCHEMA).select(*extra_columns, "*"))


@pytest.mark.parametrize("name", CASES)
def test_operator_handles_edge_case_rows_and_preserves_input_columns(docs, name):
    operator, expression, expected = CASES[name]
    result = operator(docs)
    assert len({column.lower() for column in result.columns}) == len(result.columns)
    extra_columns = [f"`{column}`" for column in CONFLICTING_COLUMN_NAMES[:12]]
    rows = result.selectExpr("tag", expression, *extra_columns).collect()
    assert Counter(row[:2] for row in rows) == Counter(
        zip([row[0] for row in ROWS], expected)
    )
    assert {value for row in rows for value in row[2:]} == {"extra"}


@pytest.mark.parametrize("name", CASES)
def test_empty_input_returns_no_rows(docs, name):
    operator, expression, _ = CASES[name]
    assert operator(docs.limit(0)).selectExpr(expression).collect() == []


def test_packing_preserves_token_counts_of_edge_case_rows(docs):
    token_counts = Counter()
    for row in pack_documents(docs).collect():
        for doc_id, length in zip(row.doc_ids, row.lengths):
            token_counts[doc_id] += length
    assert token_counts == {1: 8, None: 3, 2: 0, 3: LONG_TEXT_WORD_COUNT}
    assert pack_documents(docs.limit(0)).collect() == []


def test_model_fitted_on_empty_input_has_no_known_tokens(docs):
    scores = KatzModel.fit(docs.limit(0), order=2).score(docs)
    assert set(scores.select("n_known", "base_score", "score").collect()) == {
        (0, 0.0, 0.0)
    }

import random
from collections import Counter

import pytest
from pyspark.sql.functions import lit

from corpus_pipeline import DOCUMENT_COLUMNS, STAGES, run
from loadwright.storage import materialize
from tests.llm.corpora import SYLLABLES, replace_random_words, generate_text, words

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"
CLEAN_DOC_COUNT = 90
COPY, NEAR_COPY, PRIVATE, FOREIGN, NULL, EMPTY, LONG = range(100, 107)


def build_test_rows() -> list[tuple]:
    """Build clean documents plus one per case the stages must handle. The email is fictitious."""
    rng = random.Random(0)
    languages = [*SYLLABLES] * (CLEAN_DOC_COUNT // 3)
    rows = [
        (n, generate_text(rng, 150, lang), lang, "abbc"[n % 4])
        for n, lang in enumerate(languages)
    ]
    rows += [
        rows[5],
        (COPY, rows[0][1], "en", "a"),
        (NEAR_COPY, replace_random_words(rng, rows[3][1], 2), "en", "a"),
        (
            PRIVATE,
            f"{generate_text(rng, 80)} ann@mail.example {generate_text(rng, 80)}",
            "en",
            "c",
        ),
        (FOREIGN, "совсем другой язык " * 30, None, "a"),
        (NULL, None, None, None),
        (EMPTY, "", "en", "a"),
        (LONG, generate_text(rng, 30_000), None, "b"),
        (None, generate_text(rng, 100, "fr"), None, None),
    ]
    return [(*row, row[1] and len(row[1]) or None) for row in rows]


@pytest.fixture(scope="module")
def after(spark) -> dict[str, list]:
    """Return output rows by stage, adding conflicting column names to each stage's input."""
    conflicting_columns = dict.fromkeys(
        ["rejected", "kept", "spans", "size", "row"], lit("extra")
    )
    docs = spark.createDataFrame(build_test_rows(), SCHEMA)
    results = {}
    for name, stage in STAGES:
        assert docs.columns == DOCUMENT_COLUMNS
        docs = materialize(stage(spark, docs.withColumns(conflicting_columns), ""))
        results[name] = docs.collect()
    return results


def ids(rows: list) -> Counter:
    return Counter(row[0] for row in rows)


def test_language_filter_drops_only_texts_with_no_known_language(after):
    assert ids(build_test_rows()) - ids(after["language_id"]) == Counter(
        [FOREIGN, NULL, EMPTY]
    )
    assert [row.lang for row in after["language_id"] if row.doc_id is None] == ["fr"]


def test_deduplication_keeps_one_document_per_group(after):
    dropped = ids(after["language_id"]) - ids(after["near_duplicates"])
    assert dropped == Counter([5, COPY, NEAR_COPY])


def test_redaction_changes_only_text_with_personal_data(after):
    (redacted,) = set(after["personal_data"]) - set(after["near_duplicates"])
    assert ids(after["personal_data"]) == ids(after["near_duplicates"])
    assert (redacted.doc_id, redacted.n_chars) == (PRIVATE, len(redacted.text))
    (original,) = [
        words(row.text) for row in after["near_duplicates"] if row.doc_id == PRIVATE
    ]
    prefix, suffix = map(words, redacted.text.split("[EMAIL]"))
    assert (prefix[:75], suffix[-75:]) == (original[:75], original[-75:])


def test_mix_upsamples_small_sources_and_downsamples_large_ones(after):
    copies = ids(after["source_mix"])
    assert set(after["source_mix"]) <= set(after["personal_data"])
    assert {
        copies[row.doc_id] for row in after["personal_data"] if row.source == "c"
    } == {3}
    assert {
        copies[row.doc_id] for row in after["personal_data"] if row.source == "b"
    } == {0, 1}


def test_every_word_of_the_mix_is_packed(after):
    packed = [content for row in after["packing"] for content in row.contents]
    mixed = [row.text for row in after["source_mix"]]
    assert Counter(words(" ".join(packed))) == Counter(words(" ".join(mixed)))


def test_all_stages_handle_null_and_empty_texts(spark):
    docs = spark.createDataFrame([(None,) * 5, (None,) * 5, (1, "", "", "", 0)], SCHEMA)
    assert [stage(spark, docs, "").count() for _, stage in STAGES] == [0, 3, 3, 0, 1]


def test_empty_input_returns_no_sequences(spark, out):
    spark.createDataFrame([], SCHEMA).write.parquet(f"{out}/documents.parquet")
    assert run(spark, out).collect() == []

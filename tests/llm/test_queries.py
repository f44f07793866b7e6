"""Test the corpus queries against the sample tables."""

import zlib
from collections import Counter
from hashlib import sha256

import duckdb
import pytest

from loadwright.llm import queries, sql
from tests.llm.corpora import collect_by_id, words
from tests.llm.test_sanitising import REFERENCE_PATTERNS, find_reference_spans
from tests.support import collect_rows, read_table_rows

REFERENCE_SQL = {
    queries.url_verdicts: sql.URL_RULE_MATCHES,
    queries.language_model_scores: sql.ADD_ONE_UNIGRAM_SCORES,
    queries.repeated_passages: sql.WORDS_OUTSIDE_REPEATS,
    queries.source_mix: sql.SOURCE_SIZES,
    queries.near_duplicate_texts: sql.SHINGLE_COMPONENTS,
}


@pytest.mark.parametrize("query", REFERENCE_SQL, ids=lambda query: query.__name__)
def test_queries_match_reference_sql(spark, small_dir, query):
    with duckdb.connect() as connection:
        connection.create_function(
            "crc32", lambda text: zlib.crc32(text.encode()), [str], int
        )
        for name in ("documents", "pages"):
            connection.read_parquet(f"{small_dir}/{name}.parquet").create_view(name)
        reference = connection.sql(REFERENCE_SQL[query])
        columns = reference.columns
        expected = sorted(reference.fetchall())
    actual = sorted(
        tuple(row.values())
        for row in collect_rows(query(spark, small_dir).select(columns))
    )
    assert actual == [
        tuple(
            pytest.approx(value, 1e-10) if isinstance(value, float) else value
            for value in row
        )
        for row in expected
    ]


def test_language_id_is_accurate_on_held_out_documents(spark, sample_dir):
    result = collect_by_id(queries.document_languages(spark, sample_dir))
    docs = [
        doc
        for doc in read_table_rows(sample_dir, "documents")
        if result[doc["doc_id"]].held_out
    ]
    assert sum(
        result[doc["doc_id"]].lang_pred == doc["lang"] for doc in docs
    ) > 0.98 * len(docs)
    assert sum(row.rejected for row in result.values()) < 0.01 * len(result)


def test_personal_data_counts_spans_and_hashes_match_reference(spark, sample_dir):
    result = collect_by_id(queries.personal_data_spans(spark, sample_dir))
    for doc in read_table_rows(sample_dir, "documents"):
        row, spans = result[doc["doc_id"]], find_reference_spans(doc["text"])
        entries = [":".join(map(str, span)) for span in spans]
        kind_counts = Counter(kind for kind, _, _ in spans)
        assert all(row[f"n_{kind}"] == kind_counts[kind] for kind in REFERENCE_PATTERNS)
        assert row.base_sha256 == sha256(",".join(entries).encode()).hexdigest()
        assert set(entries) <= set(row.spans.split(","))
        assert bool(entries) == bool(row.spans)


def test_all_words_are_packed_with_little_padding(spark, sample_dir):
    packed = queries.packed_sequences(spark, sample_dir)
    n_tokens, capacity = packed.groupBy().sum("n_tokens", "capacity").first()
    assert n_tokens == sum(
        len(words(doc["text"])) for doc in read_table_rows(sample_dir, "documents")
    )
    assert n_tokens > 0.99 * capacity


def test_every_vector_is_assigned_to_a_component(spark, small_dir):
    result = collect_by_id(queries.near_duplicate_vectors(spark, small_dir), "vec_id")
    assert set(result) == {
        row["vec_id"] for row in read_table_rows(small_dir, "embeddings")
    }
    assert all(result[row.component_id].kept for row in result.values())

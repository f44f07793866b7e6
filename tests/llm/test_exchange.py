from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from loadwright.llm.arrays import distinct, hash_lookup, sum_by, count_distinct_rows
from loadwright.llm.exchange import PartitionLayout, LookupRequests, bundle_corpus
from loadwright.llm.payloads import pack, unpack, unpack_rows
from loadwright.llm.words import Words
from tests.llm.corpora import make_docs_df, words

no_database_settings = settings(database=None, deadline=None)
int64_strategy = st.integers(-(2**63), 2**63 - 1)


@no_database_settings
@given(st.lists(int64_strategy), st.lists(st.floats(allow_nan=False)), st.binary())
def test_pack_unpack_round_trip(integers, floats, raw_bytes):
    columns = [np.array(values, np.int64) for values in (integers, sorted(integers))]
    *arrays, unpacked_bytes = unpack(pack(*columns, np.array(floats), raw_bytes))
    assert [array.tolist() for array in arrays] == [integers, sorted(integers), floats]
    assert unpacked_bytes == raw_bytes


@no_database_settings
@given(st.lists(st.tuples(*[st.sampled_from([0, 1, 7, 2**30, 2**40])] * 3)))
def test_distinct_rows_are_ranked_in_order_when_composite_key_overflows(rows):
    columns = np.array(rows, np.int64).reshape(-1, 3).T
    (first_indices, ranks), (distinct_columns, counts) = distinct(
        *columns
    ), count_distinct_rows(*columns)
    assert list(zip(zip(*distinct_columns), counts)) == sorted(Counter(rows).items())
    assert [rows[index] for index in first_indices] == sorted(set(rows))
    assert [rows[index] for index in first_indices[ranks]] == rows


@no_database_settings
@given(st.lists(int64_strategy, unique=True), st.lists(int64_strategy))
def test_hash_lookup_finds_all_keys_despite_collisions(keys, probe_keys):
    keys = list({*keys, *[i << 32 for i in range(20)]})
    expected = [keys.index(key) if key in keys else -1 for key in probe_keys + keys]
    assert hash_lookup(keys, np.array(probe_keys + keys)).tolist() == expected


@no_database_settings
@given(
    st.lists(st.none() | st.text(" \t\n\x0b\x0c\r\x1c\x85\xa0aZÉ😀"), min_size=1),
    st.booleans(),
)
def test_tokenizes_on_ascii_whitespace_only(texts, lower):
    tokenized = Words.of(pa.chunked_array([texts], pa.string()), lower)
    expected = [words(text, lower) for text in texts]
    assert tokenized.lengths.tolist() == list(map(len, expected))
    assert tokenized.spellings.take(tokenized.codes).to_pylist() == sum(expected, [])


@pytest.mark.parametrize("fan_out", [3, 512])
def test_hot_key_is_sent_to_its_shard_once_per_bundle(spark, fan_out):
    texts = [f"hot hot w{i % 37} v{i}" for i in range(400)]
    parts = bundle_corpus(
        make_docs_df(spark, texts), PartitionLayout(1000, fan_out)
    ).parts

    def build_requests(payload):
        hashes = Words.of(unpack_rows(payload)["text"]).hashes()
        first_indices, ranks = distinct(hashes)
        return LookupRequests(
            hashes[first_indices], [hashes[first_indices], np.bincount(ranks)], ranks
        )

    def aggregate_counts(keys, counts):
        ranks = distinct(keys)[1]
        return [sum_by(ranks, counts)[ranks], np.bincount(ranks)[ranks]]

    def read_responses(_, payload, responses):
        tokenized = Words.of(unpack_rows(payload)["text"])
        totals, sender_counts = build_requests(payload).answers(responses, 11)
        tokens = tokenized.spellings.take(tokenized.codes).cast(pa.string())
        return pa.table({"word": tokens, "total": totals, "senders": sender_counts})

    responses = parts.poll(build_requests, 11, aggregate_counts)
    rows = parts.apply(
        read_responses, "word string, total bigint, senders bigint", responses
    ).collect()
    assert {(row.word, row.total) for row in rows} == set(
        Counter(" ".join(texts).split()).items()
    )
    assert max(row.senders for row in rows) == parts.rows.count() < 30

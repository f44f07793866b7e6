import random
from collections import defaultdict

from loadwright.llm.packing import best_fit_decreasing, pack_documents, training_costs
from tests.llm.corpora import EDGE_CASE_TEXTS, make_docs_df, generate_text, words

COSTS = training_costs([16, 32, 64], overhead=4, attention_parity=256)


def test_chunk_is_placed_in_tightest_fitting_sequence():
    assert best_fit_decreasing([7, 4, 4, 2], {10: 1}) == [(10, [0]), (10, [1, 2, 3])]


def test_new_sequence_uses_capacity_with_lowest_cost_per_token():
    assert best_fit_decreasing([3, 3, 3, 3], {3: 5, 6: 6, 12: 18}) == [
        (6, [0, 1]),
        (6, [2, 3]),
    ]


def test_underfilled_sequence_is_downsized():
    assert best_fit_decreasing([6, 6, 6, 4], {6: 7, 10: 10}) == [
        (10, [0, 3]),
        (6, [1]),
        (6, [2]),
    ]


def test_packing_is_dense_lossless_and_deterministic(spark):
    rng = random.Random(0)
    texts = [generate_text(rng, int(rng.expovariate(1 / 20))) for _ in range(1000)]
    texts += [*EDGE_CASE_TEXTS, " " * 500, "\n " + "a \t" * 128, "a " * 64 + "a"]
    docs = make_docs_df(spark, texts)
    sequences = pack_documents(docs, COSTS, pool_bytes=100_000).collect()
    chunks_by_doc = defaultdict(list)
    for row in sequences:
        assert row.capacity == min(size for size in COSTS if size >= row.n_tokens)
        assert row.lengths == [len(words(content)) for content in row.contents]
        assert row.n_tokens == sum(row.lengths)
        for doc_id, start, content in zip(row.doc_ids, row.starts, row.contents):
            chunks_by_doc[doc_id].append((start, content or ""))
    for i, text in enumerate(texts):
        starts, contents = zip(*sorted(chunks_by_doc[i]))
        assert "".join(contents) == (text or "")
        assert list(starts) == list(range(0, len(words(text)) or 1, 64))
    assert len({row.sequence_id for row in sequences}) == len(sequences)
    assert sum(row.n_tokens for row in sequences) > 0.98 * sum(
        row.capacity for row in sequences
    )
    repacked = pack_documents(docs.repartition(3), COSTS, pool_bytes=100_000).collect()
    assert sorted(repacked) == sorted(sequences)


def test_packs_token_id_arrays(spark):
    rows = [(1, [1, 2, 3, 4, 5]), (2, [6, 7, 8]), (3, None)]
    docs = spark.createDataFrame(rows, "doc_id bigint, tokens array<int>")
    packed = pack_documents(docs, {4: 1}, content_column="tokens").orderBy(
        "sequence_id"
    )
    assert [row.contents for row in packed.collect()] == [
        [[1, 2, 3, 4], None],
        [[6, 7, 8], [5]],
    ]


def test_heavily_duplicated_rows_are_distributed_across_pools(spark):
    docs = spark.range(0, 40_000, numPartitions=8).selectExpr(
        "1 AS doc_id", "'a b' AS text"
    )
    packed = pack_documents(docs, COSTS, pool_bytes=100_000).collect()
    assert sum(row.n_tokens for row in packed) == 80_000
    assert len({row.sequence_id >> 32 for row in packed}) > 4

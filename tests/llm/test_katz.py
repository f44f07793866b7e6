import random
from collections import Counter, defaultdict
from functools import cache
from math import log10

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql.functions import col, lit

from loadwright.llm.exchange import PartitionLayout, write_table
from loadwright.llm.katz import KatzModel, good_turing_discounts
from tests.llm.corpora import (
    FINE_LAYOUT,
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_docs_df,
    generate_text,
    words,
)
from tests.support import get_data_file_mtimes, stages_run

END, UNSEEN = " ", "\t"


def extract_ngrams(text: str | None, order: int) -> list[tuple]:
    tokens = [END] * (order - 1) + words(text, lower=True) + [END]
    return [
        tuple(tokens[start : start + order]) for start in range(len(tokens) - order + 1)
    ]


def build_reference_model(texts: list, order: int, k: int = 5):
    """Return a function computing P(last word | context) from the definition of Katz backoff."""
    counts_by_context = defaultdict(Counter)
    histogram = Counter()
    for n in range(1, order + 1):
        for ngram, count in Counter(
            ngram for text in texts for ngram in extract_ngrams(text, n)
        ).items():
            counts_by_context[ngram[:-1]][ngram[-1]] = count
            histogram[n, count] += 1

    def discount_count(n: int, count: int) -> float:
        correction = (k + 1) * histogram[n, k + 1] / histogram[n, 1]
        adjusted_count = (count + 1) * histogram[n, count + 1] / histogram[n, count]
        factor = (adjusted_count / count - correction) / (1 - correction)
        return count * factor if count <= k and 0 < factor <= 1 else count

    @cache
    def get_observed_probs(context: tuple) -> dict:
        counts = counts_by_context[context]
        discounted = {
            word: discount_count(len(context) + 1, count)
            for word, count in counts.items()
        }
        return {
            word: mass / (counts.total() + (discounted == counts))
            for word, mass in discounted.items()
        }

    @cache
    def probability(ngram: tuple) -> float:
        observed_probs = get_observed_probs(ngram[:-1])
        if ngram[-1] in observed_probs:
            return observed_probs[ngram[-1]]
        if len(ngram) == 1:
            return 1 - sum(observed_probs.values())
        lower_order_mass = 1 - sum(
            probability((*ngram[1:-1], word)) for word in observed_probs
        )
        return (
            (1 - sum(observed_probs.values()))
            / lower_order_mass
            * probability(ngram[1:])
        )

    return probability


def generate_zipf_texts(seed: int, num_texts: int) -> list[str]:
    """Generate Zipf-distributed texts in which one word makes up about a third of all tokens."""
    rng = random.Random(seed)
    lengths = [rng.randrange(40) for _ in range(num_texts)]
    return [
        " ".join(f"w{int(rng.paretovariate(0.6))}" for _ in range(n)) for n in lengths
    ]


TRAINING_TEXTS = generate_zipf_texts(1, 150) + EDGE_CASE_TEXTS


@pytest.mark.parametrize(
    "context", [(), ("w1",), (END, END), ("w1", "w2"), ("w1", UNSEEN)]
)
def test_reference_model_probabilities_sum_to_one(context):
    probability = build_reference_model(TRAINING_TEXTS, 3)
    tokens = {word for text in TRAINING_TEXTS for word in words(text, lower=True)} | {
        END,
        UNSEEN,
    }
    assert sum(probability((*context, token)) for token in tokens) == pytest.approx(
        1, abs=1e-12
    )


@pytest.mark.parametrize(
    "order, layout", [(1, PartitionLayout(2000, fan_out=4)), (3, PartitionLayout(2000))]
)
def test_loaded_model_scores_match_reference(spark, out, order, layout):
    KatzModel.fit(make_docs_df(spark, TRAINING_TEXTS), order, folder=out, layout=layout)
    model = KatzModel.load(spark, out, layout)
    texts = (
        TRAINING_TEXTS[-60:] + generate_zipf_texts(2, 200) + ["never seen W1 w1 before"]
    )
    scores = collect_by_id(model.score(make_docs_df(spark, texts)))
    probability = build_reference_model(TRAINING_TEXTS, order)
    expected = [
        sum(log10(probability(ngram)) for ngram in extract_ngrams(text, order))
        for text in texts
    ]
    assert [scores[doc_id].score for doc_id in range(len(texts))] == pytest.approx(
        expected, 1e-10
    )

    shard_bytes = [len(row.payload) for row in model.orders[-1].table.rows.collect()]
    assert len(shard_bytes) > 1 and max(shard_bytes) < 2 * min(shard_bytes)


def test_fit_and_score_trains_on_subset_and_scores_all_rows(spark):
    texts = TRAINING_TEXTS + generate_zipf_texts(3, 30)
    _, scored_df = KatzModel.fit_and_score(
        make_docs_df(spark, texts), col("doc_id") < len(TRAINING_TEXTS), order=4
    )
    scores = collect_by_id(scored_df)
    probability = build_reference_model(TRAINING_TEXTS, 4)
    expected = [
        sum(log10(probability(ngram)) for ngram in extract_ngrams(text, 4))
        for text in texts
    ]
    assert [scores[doc_id].score for doc_id in range(len(texts))] == pytest.approx(
        expected, 1e-10
    )


def test_scoring_does_not_shuffle_bigram_and_trigram_tables(spark):
    rng = random.Random(4)
    model = KatzModel.fit(
        make_docs_df(spark, [generate_text(rng, 500) for _ in range(100)])
    )
    tables = [model.vocabulary.table, *[table for _, table in model.orders]]
    vocab_bytes, unigram_bytes, *higher_order_bytes = (
        len(table.rows.first().payload) for table in tables
    )
    with stages_run(spark) as stages:
        model.score(make_docs_df(spark, [generate_text(rng, 10)]).coalesce(1)).collect()
    shuffle_bytes = sum(stage.shuffleWriteBytes() for stage in stages)
    assert shuffle_bytes < vocab_bytes + unigram_bytes + sum(higher_order_bytes) / 10


def test_fit_and_score_shuffles_highest_order_ngrams_once(spark):
    rng = random.Random(5)
    texts = [
        " ".join(f"w{rng.randrange(100)}" for _ in range(2000)) for _ in range(100)
    ]
    docs_df = make_docs_df(spark, texts).coalesce(1)
    with stages_run(spark) as fit_stages:
        model = KatzModel.fit(docs_df)
    with stages_run(spark) as combined_stages:
        scores = collect_by_id(KatzModel.fit_and_score(docs_df, lit(True))[1])
    fit_bytes, combined_bytes = (
        sum(stage.shuffleWriteBytes() for stage in stages)
        for stages in (fit_stages, combined_stages)
    )
    assert combined_bytes < 1.5 * fit_bytes
    assert scores == collect_by_id(model.score(docs_df))


def test_scores_all_rows_when_training_set_is_empty(spark):
    _, scored_df = KatzModel.fit_and_score(
        make_docs_df(spark, TRAINING_TEXTS), lit(False), layout=PartitionLayout(4000)
    )
    assert [(row.n_known, row.score) for row in scored_df.collect()] == [(0, 0)] * len(
        TRAINING_TEXTS
    )


def test_null_and_duplicate_row_scores_match_reference_across_relays(spark):
    texts = TRAINING_TEXTS + EDGE_CASE_TEXTS + TRAINING_TEXTS[:20]
    ids = [None if i % 3 else 7 for i in range(len(texts))]
    docs_df = make_docs_df(spark, texts, ids).withColumn("original", col("text"))
    _, scored_df = KatzModel.fit_and_score(docs_df, lit(True), layout=FINE_LAYOUT)
    scored_rows = scored_df.collect()
    probability = build_reference_model(texts, 3)
    assert Counter((row.doc_id, row.original) for row in scored_rows) == Counter(
        zip(ids, texts)
    )
    for row in scored_rows:
        expected = sum(
            log10(probability(ngram)) for ngram in extract_ngrams(row.original, 3)
        )
        assert row.score == pytest.approx(expected, 1e-10)


def test_fit_leaves_catalog_unchanged_and_does_not_overwrite_model(spark, out):
    tables_before = spark.catalog.listTables()
    KatzModel.fit(make_docs_df(spark, TRAINING_TEXTS), order=2, folder=out)
    mtimes_before = get_data_file_mtimes(out)
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        KatzModel.fit(make_docs_df(spark, ["other words"]), order=2, folder=out)
    with pytest.raises(FileExistsError):
        write_table(spark.range(3), f"{out}/order=2", bucket_key=col("id"))
    assert mtimes_before and get_data_file_mtimes(out) == mtimes_before
    assert spark.catalog.listTables() == tables_before


def test_discounts_follow_good_turing_and_default_to_one():
    assert good_turing_discounts([0, 100, 20, 10]) == pytest.approx(
        [1, 1 / 7, 4.5 / 7, 1]
    )
    assert good_turing_discounts([0, 2, 50, 0]).tolist() == [1, 1, 1, 1]
    assert good_turing_discounts([0, 0, 0, 0]).tolist() == [1, 1, 1, 1]

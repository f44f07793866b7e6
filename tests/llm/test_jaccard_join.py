import random

import pytest

from loadwright.llm import jaccard_join
from loadwright.llm.exchange import PartitionLayout
from loadwright.llm.jaccard_join import RegionConfig, jaccard_groups
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    replace_random_words,
    make_docs_df,
    compute_degrees_and_components,
    generate_text,
    words,
)

SMALL_REGIONS = RegionConfig(leaf_sets=6, pivots=8, tile_sets=10)


def assert_equals_brute_force(spark, texts, width, threshold_percent, **options):
    tokenized = [words(text, lower=True) for text in texts]
    shingle_sets = [
        {
            tuple(tokens[i : i + width])
            for i in range(max(len(tokens) - width + 1, bool(tokens)))
        }
        for tokens in tokenized
    ]

    def is_similar(i: int, j: int) -> bool:
        intersection = shingle_sets[i] & shingle_sets[j]
        union = shingle_sets[i] | shingle_sets[j]
        return bool(intersection) and 100 * len(
            intersection
        ) >= threshold_percent * len(union)

    rows_by_id = collect_by_id(
        jaccard_groups(
            make_docs_df(spark, texts), width, threshold_percent / 100, **options
        )
    )
    rows = [rows_by_id[doc_id] for doc_id in range(len(texts))]
    assert [
        (row.n_links, row.component_id) for row in rows
    ] == compute_degrees_and_components(len(texts), is_similar)
    assert [row.n_shingles for row in rows] == list(map(len, shingle_sets))
    assert all(row.kept == (row.doc_id == row.component_id) for row in rows)


@pytest.mark.parametrize(
    "width, percent, regions", [(3, 90, SMALL_REGIONS), (5, 80, RegionConfig())]
)
def test_clusters_chains_and_boilerplate_match_brute_force(
    spark, width, percent, regions
):
    rng = random.Random(width)
    original = generate_text(rng, 120)
    footer = generate_text(rng, 60)
    chain = [generate_text(rng, 100)]
    for _ in range(25):
        chain.append(replace_random_words(rng, chain[-1], 1))
    texts = [
        *EDGE_CASE_TEXTS * 2,
        *chain,
        *[original.upper()] * 70,
        *[replace_random_words(rng, original, i % 4) for i in range(80)],
        *[f"{generate_text(rng, i % 15)} {footer}" for i in range(40)],
        *[generate_text(rng, 50) for _ in range(20)],
    ]
    rng.shuffle(texts)
    assert_equals_brute_force(
        spark, texts, width, percent, regions=regions, layout=PartitionLayout(30_000)
    )


def test_dense_small_sets_at_threshold_match_brute_force(spark):
    rng = random.Random(0)
    texts = [
        " ".join(rng.sample("abcdefghijklmn", rng.randint(3, 9))) for _ in range(250)
    ]
    assert_equals_brute_force(spark, texts, 1, 75, regions=SMALL_REGIONS)


def test_region_with_multiple_clusters_is_split_by_pivots(spark, monkeypatch):
    # The clusters share a region because the token `link` is rarer than their other tokens.
    clusters = [
        [f"c{cluster_id}w{word_id}" for word_id in range(30)]
        for cluster_id in range(10)
    ]
    texts = [
        " ".join(["link", *tokens[:i], *tokens[i + 1 :]])
        for tokens in clusters
        for i in range(4)
    ]
    for cluster_id, tokens in enumerate(clusters):
        texts += [
            " ".join(tokens + [f"{cluster_id}-{n}-{w}" for w in range(9)])
            for n in range(40)
        ]
    depths = []
    original_leaves = jaccard_join._MetricJoin._leaves

    def leaves_spy(join, members, depth):
        depths.append(depth)
        return original_leaves(join, members, depth)

    monkeypatch.setattr(jaccard_join._MetricJoin, "_leaves", leaves_spy)
    assert_equals_brute_force(spark, texts, 1, 90, regions=SMALL_REGIONS)
    assert max(depths) > 1


def test_tight_cluster_is_linked_without_pairwise_comparison(spark, monkeypatch):
    original = generate_text(random.Random(0), 200)
    monkeypatch.setattr(jaccard_join, "_compare", None)
    groups_df = jaccard_groups(
        make_docs_df(spark, [f"{original} {i}" for i in range(2000)])
    )
    assert groups_df.select("n_links", "component_id").distinct().collect() == [
        (1999, 0)
    ]

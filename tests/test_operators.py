"""Test operators on small datasets, with thresholds lowered to exercise large-scale code paths."""

import json
import random
from collections import Counter, defaultdict
from itertools import accumulate, combinations_with_replacement, groupby, pairwise

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, spark_partition_id

from loadwright.operators import aggregations, projections, suggestions
from loadwright.operators.components import connected_components
from loadwright.operators.cooccurrence import cooccurrence_counts
from loadwright.operators.envelopes import first_result, validate_envelope
from loadwright.operators.history import build_change_history
from loadwright.operators.itemsets import frequent_itemsets
from loadwright.operators.joins import (
    join_dimension,
    combine_totals,
    prefilter_by_batch_keys,
)
from loadwright.operators.key_summary import probe_bloom_filter, build_bloom_filter
from loadwright.operators.nesting import nest_as_json
from loadwright.operators.numbering import (
    RANGE_COLUMN,
    with_group_row_number,
    with_running_total,
    with_serial_id,
    with_range_positions,
)
from loadwright.operators.records import rows_to_json
from loadwright.operators.suggestions import PRIOR_BASKETS, recommend_items
from loadwright.session import overriding
from tests import by_hand
from tests.support import assert_same_rows, get_query_plan, collect_rows, stages_run


@pytest.fixture
def distributed(spark, monkeypatch):
    """Yield the session with broadcasts and partition coalescing off to simulate large inputs."""
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    monkeypatch.setattr("loadwright.session.TINY_BYTES", -1)
    with overriding(spark, settings):
        yield spark


def get_largest_partition_share(df, partition_col) -> float:
    sizes = [row["count"] for row in df.groupBy(partition_col).count().collect()]
    return max(sizes) / sum(sizes)


def generate_random_baskets(num_baskets: int, num_items: int) -> list[list[int]]:
    rng = random.Random(0)
    return [
        sorted(rng.sample(range(-2, num_items - 2), rng.randint(1, num_items)))
        for _ in range(num_baskets)
    ]


def test_unknown_columns_raise_key_error(spark):
    df = spark.range(1)
    with pytest.raises(KeyError, match="pasword"):
        projections.drop_columns(df, ["pasword"])
    with pytest.raises(KeyError, match="nme"):
        projections.rename_columns(df, {"nme": "name"})


def test_flatten_preserves_arrays_and_propagates_null_structs(spark):
    df = spark.createDataFrame(
        [(((1,), [2]),), (None,)], "`a b` struct<c: struct<d: int>, e: array<int>>"
    )
    assert collect_rows(projections.flatten_records(df)) == [
        {"a b.c.d": 1, "a b.e": [2]},
        {"a b.c.d": None, "a b.e": None},
    ]


def test_json_agg_preserves_nulls_and_returns_null_for_empty_input(spark):
    df = spark.createDataFrame([(2, None), (1, "a")], "id int, name string")
    (json_array,) = aggregations.json_agg(df, ["id"]).first()
    assert json.loads(json_array) == [{"id": 1, "name": "a"}, {"id": 2, "name": None}]
    assert aggregations.json_agg(df.limit(0), ["id"]).first().json is None


def test_rows_to_json_preserves_nulls_in_compact_and_pretty_output(spark):
    df = spark.createDataFrame([("007", None)], "`a.b` string, c int")
    compact, indented = (
        rows_to_json(df, pretty=pretty).first().doc for pretty in (False, True)
    )
    assert compact == '{"a.b":"007","c":null}'
    assert "\n" in indented and json.loads(indented) == json.loads(compact)


def test_only_scores_strictly_above_threshold_pass(spark):
    scores_by_run = {
        1: [0.36, 0.63],
        2: [0.47, 0.03],
        3: [0.5, 0.5],
        4: [float("nan"), None, 0.1],
        5: [None],
    }
    df = spark.createDataFrame(
        [(run, x) for run, xs in scores_by_run.items() for x in xs], "run int, x double"
    )
    verdicts = dict(aggregations.evaluate_threshold(df, ["run"], "x").collect())
    assert verdicts == {1: "accurate"} | dict.fromkeys([2, 3, 4, 5], "inaccurate")


def test_conditional_counts_match_separate_filtered_counts(spark):
    df = spark.createDataFrame([("F",), ("F",), ("f",), (None,)], "sex string")
    per_sex_dfs = [
        projections.filter_equals(df, {"sex": sex}).agg(F.count("*").alias(sex))
        for sex in "FM"
    ]
    counts_df = aggregations.conditional_counts(df, "sex", {"F": "F", "M": "M"})
    assert (
        collect_rows(counts_df)
        == collect_rows(combine_totals(*per_sex_dfs))
        == [{"F": 2, "M": 0}]
    )


@pytest.mark.parametrize("body", [None, "{}", '{"results": [', '{"results": null}'])
def test_strict_validation_raises_on_invalid_response(spark, body):
    responses_df = spark.createDataFrame([(200, body)], "status int, body string")
    with pytest.raises(PySparkException, match="unusable response"):
        validate_envelope(responses_df, strict=True).count()


def test_empty_results_are_valid_but_have_no_first_result(spark):
    responses_df = spark.createDataFrame(
        [(200, '{"results": []}')], "status int, body string"
    )
    envelopes_df = validate_envelope(responses_df, strict=True)
    assert first_result(envelopes_df).first().record is None
    with pytest.raises(PySparkException, match="unusable response: empty"):
        first_result(envelopes_df, strict=True).count()


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_salted_join_matches_plain_join(distributed, how):
    join_key = expr("case id % 3 when 0 then 8 when 1 then null else id % 101 end")
    fact_df = distributed.range(150_000).select(
        join_key.alias("key"), (col("id") % 7).alias("value")
    )
    dimension_df = distributed.range(0, 200, 2).selectExpr("id as key", "-id as detail")

    def collect_row_counts(df):
        return collect_rows(df.groupBy(*df.columns).count())

    joined_df = join_dimension(fact_df, dimension_df, "key", how)
    assert_same_rows(
        collect_row_counts(joined_df),
        collect_row_counts(fact_df.join(dimension_df, "key", how)),
    )


def test_dimension_join_spreads_hot_key_across_partitions(distributed):
    fact_df = distributed.range(600_000).selectExpr(
        "if(id % 2 = 0, 0, id) as key", "id as value"
    )
    joined_df = join_dimension(fact_df, distributed.range(1000).toDF("key"), "key")
    assert get_largest_partition_share(joined_df, spark_partition_id()) < 0.25


def test_dimension_join_respects_broadcast_threshold(spark):
    fact_df = spark.range(10**7).toDF("key")
    assert "SortMergeJoin" not in get_query_plan(
        join_dimension(fact_df, spark.range(10).toDF("key"), "key")
    )
    assert "SortMergeJoin" in get_query_plan(
        join_dimension(fact_df, spark.range(10**9).toDF("key"), "key")
    )


@pytest.mark.parametrize("partitions", [1, 7])
def test_serial_ids_are_consecutive_in_sort_order(distributed, partitions):
    values = random.Random(0).choices(range(300), k=1000)
    df = distributed.createDataFrame([(value,) for value in values], "value int")
    numbered_df = with_serial_id(df.repartition(partitions), ["value"], start=5)
    assert sorted(map(tuple, numbered_df.collect())) == list(
        enumerate(sorted(values), 5)
    )


def test_duplicate_rows_are_spread_across_range_partitions(distributed):
    duplicates_df = distributed.range(80_000, numPartitions=40).select(
        lit("same").alias("value")
    )
    assert (
        get_largest_partition_share(
            with_range_positions(duplicates_df, ["value"]), RANGE_COLUMN
        )
        < 0.25
    )


def test_running_totals_span_range_partitions(distributed):
    df = (
        distributed.range(500)
        .selectExpr("id", "nullif(id % 7, 3) as amount")
        .repartition(5)
    )
    totals = dict(
        with_running_total(df, ["id"], col("amount"), "total").drop("amount").collect()
    )
    assert totals == dict(
        enumerate(accumulate(n % 7 if n % 7 != 3 else 0 for n in range(500)))
    )


def test_group_row_numbers_span_range_partitions(distributed):
    df = distributed.range(900).selectExpr("if(id % 3 = 0, id % 40, 17) as team", "id")
    numbered_rows = sorted(
        map(tuple, with_group_row_number(df, "team", ["id"], "nth").collect())
    )
    assert len(numbered_rows) == 900
    for _, group_rows in groupby(numbered_rows, key=lambda row: row[0]):
        row_numbers = [row[2] for row in group_rows]
        assert row_numbers == list(range(len(row_numbers)))


def test_nesting_keeps_all_children_in_order_for_skewed_key(distributed):
    children_df = distributed.range(60_000).selectExpr(
        "if(id % 3 = 0, id % 50, 7) as key",
        "nullif(-id, 0) as turn",
        "string(id) as json",
        "id",
    )
    parents_df = distributed.range(51).toDF("key")
    nested_df = nest_as_json(
        parents_df, children_df, "key", ["turn"], "json", listed=["id"]
    )
    expected = defaultdict(list)
    for child_id in reversed(range(60_000)):
        expected[child_id % 50 if child_id % 3 == 0 else 7].append(child_id)
    assert "Union" in get_query_plan(nested_df)
    assert sorted(
        (key, text and json.loads(text), ids) for key, text, ids in nested_df.collect()
    ) == [(key, expected.get(key), expected.get(key)) for key in range(51)]


@pytest.mark.parametrize("changing", [0.002, 0.02, 0.7])
def test_change_history_spans_range_partitions(distributed, changing):
    rng, state, events = random.Random(0), {}, []
    for time in range(2000):
        key = rng.choice(["hot"] * 12 + ["a", "m", "z"])
        if key not in state or rng.random() < changing:
            state[key] = rng.choice([1, 2, None])
        events.append((key, time // 3, time, state[key]))
    expected = []
    for key, key_events in groupby(sorted(events), key=lambda row: row[0]):
        version_starts = [
            next(run) for _, run in groupby(key_events, key=lambda row: row[3])
        ]
        for version, (start, next_start) in enumerate(
            pairwise([*version_starts, (None, None)]), 1
        ):
            expected.append((key, version, start[3], start[1], next_start[1]))
    df = distributed.createDataFrame(events, "key string, time int, tie int, value int")
    history_df = build_change_history(df, "key", ["value"], "time", ["tie"])
    assert sorted(map(tuple, history_df.collect())) == expected


def test_connected_components_handles_chains_stars_and_random_edges(spark):
    rng = random.Random(0)
    edges = [*pairwise(range(300)), *[(1000, leaf) for leaf in range(1001, 1100)]]
    edges += [tuple(rng.sample(range(2000, 2400), 2)) for _ in range(200)]
    components_df = connected_components(spark.createDataFrame(edges, "a int, b int"))
    actual = defaultdict(list)
    for node, component in components_df.collect():
        actual[component].append(node)
    assert sorted(map(sorted, actual.values())) == sorted(
        map(sorted, by_hand.find_connected_components(edges))
    )


def test_cooccurrence_counts_match_brute_force(spark):
    baskets = [*generate_random_baskets(200, 30), []]
    expected = Counter(
        pair for basket in baskets for pair in combinations_with_replacement(basket, 2)
    )
    df = spark.createDataFrame([(basket,) for basket in baskets], "items array<bigint>")
    assert {
        (a, b): n for a, b, n in cooccurrence_counts(df, "items").collect()
    } == expected


def test_frequent_itemsets_match_reference_implementation(spark):
    baskets = generate_random_baskets(300, 9)
    df = spark.createDataFrame(
        [(basket,) for basket in baskets], "basket array<bigint>"
    )
    actual = frequent_itemsets(df, "basket", 62).collect()
    expected = by_hand.find_frequent_itemsets(list(map(set, baskets)), 62)
    assert sorted((tuple(items), count) for items, count in actual) == sorted(
        expected.items()
    )


def test_every_basket_gets_recommendations_with_low_neighbour_limit(spark):
    baskets = generate_random_baskets(60, 12)
    df = spark.createDataFrame(
        list(enumerate(baskets)), "key bigint, items array<bigint>"
    )
    recommendations = collect_rows(recommend_items(df, "key", "items", 5, neighbours=2))
    assert_same_rows(
        collect_rows(recommend_items(df.repartition(3), "key", "items", 5, 2)),
        recommendations,
    )
    assert not any(row["item"] in baskets[row["key"]] for row in recommendations)
    counts_by_key = Counter(row["key"] for row in recommendations)
    assert all(
        counts_by_key[key] == min(5, 12 - len(basket))
        for key, basket in enumerate(baskets)
    )


def test_recommendations_match_brute_force_scoring(spark):
    rng = random.Random(0)
    baskets = [sorted(rng.sample(range(60), rng.randint(1, 9))) for _ in range(200)]
    baskets += [[60], list(range(58)), list(range(61))]
    pair_counts = Counter((a, b) for basket in baskets for a in basket for b in basket)

    def score_item(basket: list[int], item: int) -> int:
        confidences = [
            pair_counts[source, item] / (pair_counts[source, source] + PRIOR_BASKETS)
            for source in basket
        ]
        return sum(
            int(term * 1e9)
            for term in [*confidences, pair_counts[item, item] / len(baskets)]
        )

    expected = []
    for key, basket in enumerate(baskets):
        ranked = sorted(
            (-score_item(basket, item), item)
            for item in range(61)
            if item not in basket
        )
        expected += [(key, rank, item) for rank, (_, item) in enumerate(ranked[:5], 1)]
    df = spark.createDataFrame(
        list(enumerate(baskets)), "key bigint, items array<bigint>"
    )
    assert (
        sorted(map(tuple, recommend_items(df, "key", "items", 5).collect())) == expected
    )


@pytest.mark.parametrize("neighbours", [1, 20])
def test_recommendations_are_exact_with_small_block_and_batch_sizes(
    distributed, monkeypatch, neighbours
):
    rng = random.Random(1)
    item_ids = [-(2**63), *range(-20, 20), 2**63 - 1]
    baskets = [sorted(rng.sample(item_ids, rng.randint(0, 4))) for _ in range(80)]
    baskets += [[isolated_item] for isolated_item in range(100, 112)] * 9 + [
        item_ids[:30]
    ]
    pair_counts = Counter((a, b) for basket in baskets for a in basket for b in basket)

    def score_item(basket: list[int], item: int) -> int:
        confidences = [
            pair_counts[source, item] / (pair_counts[source, source] + PRIOR_BASKETS)
            for source in basket
        ]
        return sum(
            int(term * 1e9)
            for term in [*confidences, pair_counts[item, item] / len(baskets)]
        )

    expected = []
    known_items = {item for item, _ in pair_counts}
    for key, basket in enumerate(baskets):
        ranked = sorted(
            (-score_item(basket, item), item) for item in known_items - set(basket)
        )
        expected += [(key, rank, item) for rank, (_, item) in enumerate(ranked[:3], 1)]
    monkeypatch.setattr(suggestions, "ENTRIES_PER_BLOCK", 150)
    monkeypatch.setattr(suggestions, "PAIRS_PER_BAND", 400)
    monkeypatch.setattr(suggestions, "VOTES_AT_ONCE", 50)
    df = distributed.createDataFrame(
        list(enumerate(baskets)), "key bigint, items array<bigint>"
    )
    actual = recommend_items(df, "key", "items", 3, neighbours).collect()
    assert sorted(map(tuple, actual)) == expected


def test_recommendations_do_not_shuffle_individual_score_contributions(spark):
    rng = random.Random(0)
    baskets = [(key, sorted(rng.sample(range(30), 8))) for key in range(3000)]
    df = spark.createDataFrame(baskets, "key bigint, items array<bigint>").coalesce(2)
    with stages_run(spark) as stages:
        assert len(recommend_items(df, "key", "items", 5).collect()) == 5 * len(baskets)
    assert sum(stage.shuffleWriteRecords() for stage in stages) < 10 * len(baskets)


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    keys_df = spark.range(300_000).selectExpr("id", "concat('key', id) as key")
    bloom_df = build_bloom_filter(keys_df.filter("id < 100000"), "key")
    candidates_df = probe_bloom_filter(keys_df, bloom_df, "key", "maybe").filter(
        "maybe"
    )
    assert candidates_df.filter("id < 100000").count() == 100_000
    assert candidates_df.filter("id >= 100000").count() < 200_000 * 0.002
    assert bloom_df.count() * 8 * len(bloom_df.columns) <= 4 * 100_000 + 100


def test_large_table_is_prefiltered_by_batch_keys_without_shuffle(spark):
    table_df = spark.range(3_000_000)
    batch_df = spark.range(0, 3_000_000, 30).selectExpr("int(id) as id")
    with overriding(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        filtered_df = prefilter_by_batch_keys(table_df, batch_df, ["id"])
    retained_count, matching_count = filtered_df.selectExpr(
        "count(*)", "count_if(id % 30 = 0)"
    ).first()
    assert matching_count == 100_000 <= retained_count < 101_000
    assert "BroadcastHashJoin LeftSemi" in get_query_plan(filtered_df)

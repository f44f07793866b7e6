import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from loadwright.llm.mixing import MixSchedule, cycle_weights, golden_ratio_stride

DOC_SIZE_SCHEMA = "doc_id bigint, source string, size bigint"
WEIGHTS_SCHEMA = "source string, weight double"
BLOCK_TOKENS = 50

# `rare` is capped at three passes, and the other two share the remaining 11,100 tokens 1 : 2.
SOURCE_SIZES = {"large": 8000, "rare": 300, None: 3000, "unlisted": 700}
TARGET_SIZES = {"large": 3700, "rare": 900, None: 7400, "unlisted": 0}


def build_mix(spark, num_partitions: int) -> MixSchedule:
    rng, rows = random.Random(0), []
    for source, total in SOURCE_SIZES.items():
        boundaries = sorted(rng.choices(range(total), k=total // 100))
        rows += [
            (source, end - start)
            for start, end in zip([0, *boundaries], [*boundaries, total])
        ]
    rows = [
        (doc_id, *row)
        for doc_id, row in enumerate([*rows, ("rare", None), ("rare", 0)])
    ]
    weights = spark.createDataFrame(
        [("large", 1.0), ("rare", 3.0), (None, 2.0)], WEIGHTS_SCHEMA
    )
    docs = spark.createDataFrame(rows, DOC_SIZE_SCHEMA).repartition(num_partitions)
    return MixSchedule(docs, weights, block_tokens=BLOCK_TOKENS)


@pytest.fixture(scope="module")
def mix(spark):
    return build_mix(spark, 2)


def test_sources_meet_their_capped_targets_under_any_partitioning(spark, mix):
    rows = mix.usage().collect()
    tokens_by_source = Counter()
    for row in rows:
        passes = TARGET_SIZES[row.source] / SOURCE_SIZES[row.source]
        size = row.size or 0
        assert (row.source_size, row.target) == (
            SOURCE_SIZES[row.source],
            TARGET_SIZES[row.source],
        )
        assert np.floor(passes) * size <= row.taken <= np.ceil(passes) * size
        tokens_by_source[row.source] += row.taken
    assert tokens_by_source == TARGET_SIZES
    assert set(build_mix(spark, 5).usage().collect()) == set(rows)


def test_slots_hold_full_blocks_and_every_prefix_tracks_target_proportions(mix):
    slots = defaultdict(list)
    for chunk in mix.schedule().orderBy("slot", "offset").collect():
        assert chunk.offset == sum(previous.n_tokens for previous in slots[chunk.slot])
        assert 0 <= chunk.start < chunk.start + chunk.n_tokens <= chunk.size
        slots[chunk.slot].append(chunk)
    assert list(slots) == list(range(12_000 // BLOCK_TOKENS))
    assert {sum(chunk.n_tokens for chunk in chunks) for chunks in slots.values()} == {
        BLOCK_TOKENS
    }
    for source, target in TARGET_SIZES.items():
        deviations = [
            (chunks[0].source == source) - target / 12_000 for chunks in slots.values()
        ]
        assert np.abs(np.cumsum(deviations)).max() < 3


def test_whole_document_mix_is_within_half_a_document_of_each_target(mix):
    rows = mix.documents().collect()
    max_doc_size = mix.usage().groupBy().max("size").first()[0]
    assert len({(row.doc_id, row.epoch) for row in rows}) == len(rows)
    for source, target in TARGET_SIZES.items():
        assert (
            abs(sum(row.size for row in rows if row.source == source) - target)
            <= max_doc_size / 2
        )


def test_usage_is_capped_at_max_passes_when_total_exceeds_all_caps(spark):
    docs = spark.createDataFrame([(1, "a", 10), (2, "b", 5)], DOC_SIZE_SCHEMA)
    usage = MixSchedule(
        docs, cycle_weights(docs, [1]), total=1000, max_passes=2
    ).usage()
    assert dict(usage.select("doc_id", "taken").collect()) == {1: 20, 2: 10}


def test_weights_cycle_by_code_point_with_null_last(spark):
    sources = ["B", "a", "a10", "a2", "\uffff", "😀", None]
    docs = spark.createDataFrame(
        [(source,) for source in sources[::-1] * 2], "source string"
    )
    assert dict(cycle_weights(docs, [1, 2, 3]).collect()) == dict(
        zip(sources, [1, 2, 3] * 3)
    )


@pytest.mark.parametrize("slots", [1, 2, 6, 144, 30_030])
def test_golden_ratio_stride_visits_every_slot_once(slots):
    assert len(set(np.arange(slots) * golden_ratio_stride(slots) % slots)) == slots

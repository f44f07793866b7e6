"""Weighted source mixing, ordered so that every prefix approximates the target weights.

Each source's documents are shuffled once per epoch, concatenated and split into fixed-size token
blocks. Slot i of an n-slot schedule maps to the point i * stride mod n, where stride / n
approximates the golden ratio. The point falls in one source's interval of the cumulative weights,
and the kth slot assigned to a source receives that source's kth block.

The points form a low-discrepancy sequence, so any contiguous range of slots matches each source's
share to within a few blocks. They are a permutation of 0..n-1, so the full schedule is exact.

Sources, slots and documents are all ranked in evenly sized range partitions, so that neither a
large source nor a large number of sources ends up in a single partition.
"""

from collections.abc import Sequence
from math import gcd, sqrt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    sequence,
    when,
    xxhash64,
)

from loadwright.llm.workspace import Workspace, with_row_id
from loadwright.operators.joins import join_dimension
from loadwright.operators.numbering import (
    with_group_row_number,
    with_running_total,
    with_serial_id,
)
from loadwright.storage import materialize

GOLDEN_RATIO = (sqrt(5) - 1) / 2

# Bin size used to turn the range join between points and sources into an equi-join.
_CELL_POINTS = 1024


class MixSchedule:
    """A schedule that samples `total` tokens, defaulting to the size of the corpus.

    `docs` needs an id, a source and a `size` in tokens; `weights` needs a source and a `weight`.
    The total is allocated by weight, with each source capped at `max_passes` times its size. Any
    excess is redistributed, or dropped if all sources are capped. The result is deterministic.

    A null source is treated as a regular source. Sources without a positive weight are not sampled,
    and duplicate weight entries are summed. Null or negative sizes count as 0. Rows with null or
    duplicate ids are separate documents. Long documents span blocks. Empty input gives empty output.
    """

    def __init__(
        self,
        docs: DataFrame,
        weights: DataFrame,
        total: int | None = None,
        max_passes: int = 3,
        block_tokens: int = 1024,
        seed: int = 0,
        id_column: str = "doc_id",
        source_column: str = "source",
        size_column: str = "size",
    ):
        if max_passes < 1 or block_tokens < 1 or (total or 0) < 0:
            raise ValueError(
                "max_passes and block_tokens must be positive, and total not negative"
            )
        self._space = Workspace(
            docs, id=id_column, source=source_column, size=size_column
        )
        token_count = greatest(col("size").cast("bigint"), lit(0))
        self._docs = with_row_id(
            self._space.rows.withColumns({"key": _key(), "tokens": token_count})
        )
        weights = Workspace(weights, source=source_column, weight="weight").rows
        self._sources = _allocate_token_targets(self._docs, weights, total, max_passes)
        active_sources = self._sources.withColumn(
            "quota", F.round("target").cast("bigint")
        )
        active_sources = active_sources.filter("quota > 0")
        blocks = _split_into_blocks(self._docs, active_sources, block_tokens, seed)
        self._pieces = materialize(
            blocks.join(_assign_slots(active_sources, block_tokens), ["key", "block"])
        )

    def schedule(self) -> DataFrame:
        """Return one row per document chunk, to be read in `slot` and `offset` order.

        A chunk covers `n_tokens` tokens from position `start` in pass `epoch`. Indices are 0-based.
        """
        chunks = self._docs.join(self._pieces.drop("key"), "row")
        return self._space.result(
            chunks, "slot", "offset", "epoch", "start", "n_tokens"
        )

    def usage(self) -> DataFrame:
        """Return every document with `source_size`, its source's `target`, `taken` and `first_slot`.

        `taken` counts sampled tokens across all epochs and sums to each source's rounded target.
        """
        doc_usage = self._pieces.groupBy("row").agg(
            F.sum("n_tokens").alias("taken"), F.min("slot").alias("first_slot")
        )
        docs = join_dimension(self._docs, self._sources, "key").join(
            doc_usage, "row", "left"
        )
        docs = docs.withColumn("taken", coalesce("taken", lit(0)))
        return self._space.result(docs, "source_size", "target", "taken", "first_slot")

    def documents(self) -> DataFrame:
        """Return whole documents, with a row for each `epoch` that samples at least half of one.

        `slot` is where that copy starts. Each source is within half a document of its target.
        """
        epoch_usage = self._pieces.groupBy("row", "epoch").agg(
            F.sum("n_tokens").alias("taken"), F.min("slot").alias("slot")
        )
        docs = self._docs.join(epoch_usage, "row").filter(
            2 * col("taken") >= col("tokens")
        )
        return self._space.result(docs, "epoch", "slot")


def cycle_weights(
    docs: DataFrame, weights: Sequence[float], source_column: str = "source"
) -> DataFrame:
    """Assign each source a `weight` round-robin from `weights`, in code point order, nulls last."""
    workspace = Workspace(docs, source=source_column)
    sources = materialize(workspace.rows.select("source").distinct())
    ranked = with_serial_id(sources, [col("source").asc_nulls_last()], "nth", start=0)
    weight = lit(list(weights))[(col("nth") % len(weights)).cast("int")]
    return workspace.result(ranked.withColumn("weight", weight), "weight")


def golden_ratio_stride(num_slots: int) -> int:
    """Return a low-discrepancy stride coprime to `num_slots`, near `num_slots * GOLDEN_RATIO`.

    Minimizes the sum of continued fraction terms of stride / num_slots, which bounds discrepancy.
    """

    def sum_partial_quotients(stride: int) -> int:
        dividend, total = num_slots, 0
        while stride:
            total, dividend, stride = (
                total + dividend // stride,
                stride,
                dividend % stride,
            )
        return total

    ideal = round(num_slots * GOLDEN_RATIO)
    candidates = sorted(
        range(max(1, ideal - 256), ideal + 257), key=lambda stride: abs(stride - ideal)
    )
    return min(
        (stride for stride in candidates if gcd(stride, num_slots) == 1),
        key=sum_partial_quotients,
    )


def _key() -> Column:
    """Wrap the source in an array to make a null-safe join key."""
    return array("source")


def _allocate_token_targets(
    docs: DataFrame, weights: DataFrame, total: int | None, max_passes: int
) -> DataFrame:
    """Compute each source's `source_size` and token `target` using weighted water-filling."""
    source_sizes = docs.groupBy("key").agg(F.sum("tokens").alias("source_size"))
    # Sum as decimals for determinism: floating-point sums depend on row order.
    weight = F.sum(col("weight").try_cast("decimal(28, 12)")).alias("weight")
    source_weights = (
        weights.groupBy(_key().alias("key")).agg(weight).filter("weight > 0")
    )
    sources = materialize(source_sizes.join(source_weights, "key", "left"))
    if total is None:
        total = sources.agg(F.sum("source_size")).first()[0] or 0
    cap = col("source_size") * max_passes
    weight = col("weight")
    level = 0.0
    while True:
        is_capped = cap <= weight.cast("double") * level
        capped_tokens, uncapped_weight = sources.agg(
            F.sum(when(is_capped, cap)), F.sum(when(~is_capped, weight))
        ).first()
        next_level = (
            (total - (capped_tokens or 0)) / float(uncapped_weight)
            if uncapped_weight
            else level
        )
        if next_level <= level:
            break
        level = next_level
    target = least(
        cap.cast("double"), coalesce(weight.cast("double") * level, lit(0.0))
    )
    return sources.select("key", "source_size", target.alias("target"))


def _assign_slots(sources: DataFrame, block_tokens: int) -> DataFrame:
    """Map each `slot` to a source `key` and a `block` index within that source."""
    num_blocks = _integer_divide(col("quota") - 1, block_tokens) + 1
    num_slots = sources.agg(F.sum(num_blocks)).first()[0] or 0
    intervals = with_running_total(sources, ["key"], num_blocks, "until").select(
        "key",
        (col("until") - num_blocks).alias("first"),
        (col("until") - 1).alias("last"),
    )
    bins = sequence(
        *[_integer_divide(col(bound), _CELL_POINTS) for bound in ("first", "last")]
    )
    point = (
        col("slot").cast("decimal(19, 0)")
        * golden_ratio_stride(num_slots)
        % max(num_slots, 1)
    )
    points = (
        sources.sparkSession.range(num_slots)
        .toDF("slot")
        .withColumn("point", point.cast("bigint"))
        .withColumn("cell", _integer_divide(col("point"), _CELL_POINTS))
    )
    assigned = points.join(
        materialize(intervals.withColumn("cell", explode(bins))), "cell"
    )
    assigned = assigned.filter(col("point").between(col("first"), col("last")))
    return with_group_row_number(
        assigned.select("key", "slot"), "key", ["slot"], "block"
    )


def _split_into_blocks(
    docs: DataFrame, sources: DataFrame, block_tokens: int, seed: int
) -> DataFrame:
    """Shuffle each source's documents and split them into chunks per `block`, up to its quota."""
    num_epochs = _integer_divide(col("quota") - 1, col("source_size")) + 1
    stream_length = num_epochs * col("source_size")
    streams = with_running_total(sources, ["key"], stream_length, "until").select(
        "key",
        "quota",
        num_epochs.alias("epochs"),
        (col("until") - stream_length).alias("origin"),
    )
    non_empty_docs = docs.select("key", "row", "id", "tokens").filter("tokens > 0")
    doc_epochs = (
        join_dimension(non_empty_docs, materialize(streams), "key", "inner")
        .withColumn("epoch", explode(sequence(lit(0), col("epochs") - 1)))
        .withColumn("lot", xxhash64(lit(seed), "epoch", "id", "tokens"))
    )
    doc_offsets = with_running_total(
        doc_epochs, ["key", "epoch", "lot", "row"], col("tokens"), "until"
    )
    doc_start = col("until") - col("tokens") - col("origin")
    doc_end = least(col("until") - col("origin"), "quota")
    block_ids = sequence(
        _integer_divide(doc_start, block_tokens),
        _integer_divide(doc_end - 1, block_tokens),
    )
    block_start = col("block") * block_tokens
    chunk_start = greatest(doc_start, block_start)
    return (
        doc_offsets.filter(doc_start < doc_end)
        .withColumn("block", explode(block_ids))
        .select(
            *("key", "block", "row", "epoch"),
            (chunk_start - block_start).alias("offset"),
            (chunk_start - doc_start).alias("start"),
            (least(doc_end, block_start + block_tokens) - chunk_start).alias(
                "n_tokens"
            ),
        )
    )


def _integer_divide(dividend: Column, divisor: Column | int) -> Column:
    return call_function("div", dividend, lit(divisor))

"""Corpus-wide counts and lookups with one key per word, shuffling only a few bytes per key.

Documents are batched into *bundles* of a few megabytes, and keys are hash-partitioned into about
as many *shards*. Each bundle deduplicates its keys before sending them to their shards, so even a
hot key that makes up a third of the corpus arrives once per bundle, and every group that Spark
passes to a task is bundle-sized. Responses preserve request order, so they carry no keys.

Bundles, shards and the messages between them are all DataFrames with a `part` ID and a `payload`.
Bucketed parts are never shuffled; only their messages are.
"""

import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass, replace
from functools import reduce
from math import ceil
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    floor,
    lit,
    sequence,
    spark_partition_id,
    xxhash64,
)
from pyspark.sql.types import StructType

from loadwright.llm.arrays import EMPTY_ARRAY, run_starts, hash_to_shard
from loadwright.llm.payloads import pack, pack_rows, unpack
from loadwright.session import overriding, get_shuffle_partitions
from loadwright.storage import exists, qualify_path, scratch_folder

PARTS_SCHEMA = "part bigint, payload binary"

# Per-row overhead added to the text size, so that a bundle of empty texts is still bounded.
_ROW_BYTES = 32

_SMALL_ROW_GROUP_OPTIONS = {"parquet.block.size": str(8 << 20)}

# Payloads are already compressed, and too large for Parquet's default of buffering 100 rows.
_PAYLOAD_WRITE_OPTIONS = {
    "compression": "none",
    "parquet.enable.dictionary": "false",
    "parquet.page.size.row.check.min": "1",
}

_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}

# Each task writes its buckets concurrently and flushes early, to avoid sorting the payloads.
_CONCURRENT_WRITERS_CONF = {"spark.sql.maxConcurrentOutputFileWriters": "128"}
_BUCKET_WRITE_OPTIONS = _PAYLOAD_WRITE_OPTIONS | {"parquet.block.size": str(128 << 10)}

Columns = Sequence[np.ndarray]
Messages = list[bytes]


@dataclass(frozen=True)
class PartitionLayout:
    """Partitioning settings. They do not affect results.

    A task needs about 30 times `bundle_bytes` of memory. Each part sends to at most `fan_out`
    others: beyond that, messages are relayed through extra shuffles instead of getting smaller.
    The largest lookups run in sequential `waves` to reduce peak disk usage.
    """

    bundle_bytes: int = 6 << 20
    fan_out: int = 512
    waves: int = 2

    def shards_for(self, text_bytes: float) -> int:
        return max(1, ceil(text_bytes / self.bundle_bytes))


class LookupRequests(NamedTuple):
    """The deduplicated lookup requests of one part."""

    routes: np.ndarray  # hash that selects the shard of each distinct request
    columns: Columns  # request data sent to the shards
    asked_by: np.ndarray = (
        EMPTY_ARRAY  # inverse index from each occurrence to its distinct request
    )

    def answers(
        self, messages: Messages, num_shards: int, width: int = 1
    ) -> list[np.ndarray]:
        """Return the `width` response columns from the shards, with one value per occurrence."""
        if not len(self.routes):
            return [EMPTY_ARRAY] * width
        _, senders, *columns = _unpack_messages(messages)
        response_index = np.empty(len(self.routes), np.int64)
        response_index[_stable_argsort(hash_to_shard(self.routes, num_shards))] = (
            _stable_argsort(senders)
        )
        indices = response_index[self.asked_by]
        return [column[indices] for column in columns]


class Spool:
    """Rows materialized to shared storage, to survive executor loss and release shuffle files.

    Multiple DataFrames are written sequentially, so their shuffle files are never on disk together.
    """

    def __init__(self, *dfs: DataFrame, bucket_key: Column | None = None):
        with scratch_folder(dfs[0].sparkSession) as folder:
            written_dfs = [
                write_table(df, f"{folder.path}/{i}", bucket_key)
                for i, df in enumerate(dfs)
            ]
        self._folder = folder
        self.rows = reduce(DataFrame.union, written_dfs)

    def __enter__(self) -> DataFrame:
        return self.rows

    def __exit__(self, *exc_info) -> None:
        """Remove the files now, rather than when the application ends."""
        self._folder.remove()


@dataclass(frozen=True)
class Parts:
    """Materialized bundles or shards, with at most one row for each part ID below `count`.

    If the rows are bucketed, `bucket_key` derives the bucket key from the `part` column.
    """

    rows: DataFrame
    count: int
    layout: PartitionLayout
    bucket_key: Column | None = None

    def wave(self, wave_index: int, num_waves: int) -> "Parts":
        """Return one of `num_waves` equal subsets of the parts."""
        return replace(
            self, rows=self.rows.filter(col("part") % num_waves == wave_index)
        )

    def apply(
        self, func: Callable, schema: str | StructType, *message_dfs: DataFrame
    ) -> DataFrame:
        """Apply `func(part_id, payload, *messages)` to each part and return the resulting rows."""

        def apply_with_messages(
            part_id: int, payloads: Messages, *messages: Messages
        ) -> pa.Table:
            return func(part_id, *payloads, *messages)

        def apply_to_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for part_id, payload in zip(batch["part"], batch["payload"]):
                    yield from func(part_id.as_py(), payload.as_py()).to_batches()

        if message_dfs:
            return _cogroup_parts(
                apply_with_messages,
                schema,
                self.rows,
                *message_dfs,
                bucket_key=self.bucket_key,
            )
        return self.rows.select("part", "payload").mapInArrow(apply_to_batches, schema)

    def gather(
        self, request_fn: Callable, num_shards: int, func: Callable, schema: str
    ) -> DataFrame:
        """Send `request_fn(payload)` to the shards and apply `func(shard_id, senders, *columns)`."""
        router = _Router(num_shards, self.layout.fan_out)

        def send_requests(part_id: int, payload: bytes) -> pa.Table:
            requests = request_fn(payload)
            return router.send(
                part_id, hash_to_shard(requests.routes, num_shards), requests.columns
            )

        requests_df = router.deliver(self.apply(send_requests, PARTS_SCHEMA))
        return _cogroup_parts(
            lambda shard_id, messages: func(shard_id, *_unpack_messages(messages)[1:]),
            schema,
            requests_df,
        )

    def reply(
        self, response_fn: Callable, num_requesters: int, table: "Parts"
    ) -> DataFrame:
        """Respond to requests that these shards gathered and stored from `num_requesters` parts.

        `response_fn(payload, table_payload)` returns the requester IDs and their response columns.
        """
        router = _Router(num_requesters, self.layout.fan_out)

        def send_responses(
            shard_id: int, payload: bytes, table_payloads: Messages
        ) -> pa.Table:
            return router.send(shard_id, *response_fn(payload, *table_payloads))

        return router.deliver(self.apply(send_responses, PARTS_SCHEMA, table.rows))

    def poll(
        self,
        request_fn: Callable,
        num_shards: int,
        response_fn: Callable,
        *message_dfs: DataFrame,
    ) -> DataFrame:
        """Return the responses to `request_fn(payload, *messages)`, for `LookupRequests.answers`.

        Each shard computes `response_fn(*columns)` over the combined requests from all parts.
        """
        return self._round_trip(request_fn, num_shards, response_fn, message_dfs)

    def look_up(
        self, request_fn: Callable, table: "Parts", response_fn: Callable
    ) -> DataFrame:
        """Like `poll`, but each shard computes `response_fn(table_payload or None, *columns)`.

        A table with far fewer parts than there are requesters is replicated to avoid hot shards.
        """
        num_replicas = max(1, self.count // (2 * table.count))
        if num_replicas == 1:
            return self._round_trip(
                request_fn,
                table.count,
                response_fn,
                (),
                1,
                [table.rows],
                table.bucket_key,
            )
        first_replica = col("part") * num_replicas
        replicated_df = table.rows.withColumn(
            "part", explode(sequence(first_replica, first_replica + num_replicas - 1))
        )
        return self._round_trip(
            request_fn, table.count, response_fn, (), num_replicas, [replicated_df]
        )

    def _round_trip(
        self,
        request_fn: Callable[..., LookupRequests],
        num_shards: int,
        response_fn: Callable[..., Columns],
        message_dfs: Sequence[DataFrame],
        num_replicas: int = 1,
        table_dfs: Sequence[DataFrame] = (),
        bucket_key: Column | None = None,
    ) -> DataFrame:
        request_router = _Router(num_shards * num_replicas, self.layout.fan_out)
        response_router = _Router(self.count, self.layout.fan_out)

        def send_requests(part_id: int, *inputs) -> pa.Table:
            requests = request_fn(*inputs)
            targets = (
                hash_to_shard(requests.routes, num_shards) * num_replicas
                + part_id % num_replicas
            )
            return request_router.send(part_id, targets, requests.columns)

        def send_responses(
            shard_id: int, requests: Messages, *table_payloads: Messages
        ) -> pa.Table:
            if not requests:
                return build_parts_table([], [])
            _, senders, *columns = _unpack_messages(requests)
            payloads = [next(iter(rows), None) for rows in table_payloads]
            return response_router.send(
                shard_id, senders, response_fn(*payloads, *columns)
            )

        requests_df = request_router.deliver(
            self.apply(send_requests, PARTS_SCHEMA, *message_dfs)
        )
        return response_router.deliver(
            _cogroup_parts(
                send_responses,
                PARTS_SCHEMA,
                requests_df,
                *table_dfs,
                bucket_key=bucket_key,
            )
        )


class Bundles(NamedTuple):
    """A bundled corpus, its total text size in bytes, and the spool that stores it."""

    parts: Parts
    text_bytes: int
    spool: Spool


def bundle_corpus(
    df: DataFrame,
    layout: PartitionLayout,
    serialize: Callable = pack_rows,
    bucketed: bool = False,
) -> Bundles:
    """Batch rows into bundles by `text` size, without a shuffle, then serialize and store each.

    Texts are never split, so an oversized text produces an oversized bundle.
    """

    def build_bundles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for index, (table, size) in enumerate(
            _rebatch_by_size(batches, layout.bundle_bytes)
        ):
            yield pa.record_batch(
                {"nth": [index], "size": [size], "payload": [serialize(table)]}
            )

    def build_bucket_key(index: Column, task_id: Column) -> Column | None:
        """Key a bundle by its index and task, as part IDs are only known after all are written."""
        return xxhash64(index, task_id.cast("bigint")) if bucketed else None

    payloads_df = df.mapInArrow(
        build_bundles, "nth bigint, size bigint, payload binary"
    )
    payloads_df = payloads_df.withColumn("task", spark_partition_id())
    spool = Spool(payloads_df, bucket_key=build_bucket_key(col("nth"), col("task")))
    totals_df = spool.rows.agg(F.max("task") + 1, F.max("nth") + 1, F.sum("size"))
    num_tasks, max_per_task, text_bytes = totals_df.fillna(0).first()
    part_id = col("nth") * num_tasks + col("task")
    parts_df = spool.rows.select(part_id.alias("part"), "*").drop("nth", "size", "task")
    key = build_bucket_key(
        floor(col("part") / max(1, num_tasks)), col("part") % max(1, num_tasks)
    )
    return Bundles(
        Parts(parts_df, max(1, num_tasks * max_per_task), layout, key),
        text_bytes,
        spool,
    )


def write_table(
    df: DataFrame, path: str, bucket_key: Column | None = None
) -> DataFrame:
    """Write large rows to a new directory and read them back, releasing their shuffle files.

    If given, `bucket_key` is added as the bucketing column, with one bucket per shuffle partition.
    """
    if bucket_key is not None:
        return _write_buckets(df.withColumn("bucket_key", bucket_key), path)
    options = _PAYLOAD_WRITE_OPTIONS if "payload" in df.columns else {}
    with overriding(df.sparkSession, _SHUFFLE_CLEANUP_CONF):
        df.write.options(**_SMALL_ROW_GROUP_OPTIONS, **options).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def build_parts_table(part_ids: Iterable[int], payloads: Iterable[bytes]) -> pa.Table:
    """Build an Arrow table that matches `PARTS_SCHEMA`."""
    return pa.table(
        {
            "part": pa.array(part_ids, pa.int64()),
            "payload": pa.array(payloads, pa.binary()),
        }
    )


@dataclass(frozen=True)
class _Router:
    """Routes messages to `targets` parts, resolving one base-`fan_out` digit of the ID per hop.

    Records from one sender to one target stay contiguous and in order.
    """

    targets: int
    fan_out: int

    def send(self, sender: int, targets: np.ndarray, columns: Columns) -> pa.Table:
        senders = np.broadcast_to(sender, len(targets))
        return _build_hop_messages(
            self._strides()[0], sender, [targets, senders, *columns]
        )

    def deliver(self, messages_df: DataFrame) -> DataFrame:
        for stride in self._strides()[1:]:
            messages_df = _cogroup_parts(
                lambda part_id, messages, hop_stride=stride: _build_hop_messages(
                    hop_stride, part_id, _unpack_messages(messages)
                ),
                PARTS_SCHEMA,
                messages_df,
            )
        return messages_df

    def _strides(self) -> list[int]:
        strides = [1]
        while strides[0] * self.fan_out < self.targets:
            strides.insert(0, strides[0] * self.fan_out)
        return strides


def _build_hop_messages(stride: int, part_id: int, columns: Columns) -> pa.Table:
    """Build messages that route each record to within `stride` of its target (the first column)."""
    range_ids = columns[0] // stride
    order = _stable_argsort(range_ids)
    range_ids = range_ids[order]
    starts = np.flatnonzero(run_starts(range_ids))
    payloads = [
        pack(*(column[indices] for column in columns))
        for indices in np.split(order, starts)[1:]
    ]
    return build_parts_table(range_ids[starts] * stride + part_id % stride, payloads)


def _unpack_messages(messages: Messages) -> list[np.ndarray]:
    return [np.concatenate(chunks) for chunks in zip(*map(unpack, messages))]


def _stable_argsort(values: np.ndarray) -> np.ndarray:
    downcast = values.astype(np.min_scalar_type(values.max(initial=0)))
    return np.argsort(downcast, kind="stable")


def _write_buckets(df: DataFrame, path: str) -> DataFrame:
    """Write and read back buckets via a short-lived table, as Spark only buckets named tables."""
    spark = df.sparkSession
    table_name = f"loadwright_{uuid.uuid4().hex}"
    if exists(spark, path):
        raise FileExistsError(path)
    with overriding(spark, _SHUFFLE_CLEANUP_CONF | _CONCURRENT_WRITERS_CONF):
        writer = df.write.bucketBy(get_shuffle_partitions(spark), "bucket_key")
        writer.saveAsTable(
            table_name,
            "parquet",
            path=qualify_path(spark, path),
            **_BUCKET_WRITE_OPTIONS,
        )
    try:
        return spark.table(table_name)
    finally:
        # The table is external, so dropping it keeps the data files.
        spark.sql(f"DROP TABLE {table_name}")


def _repartition_by_bucket(df: DataFrame, bucket_key: Column) -> DataFrame:
    """Co-partition messages with the bucketed parts, so their union preserves the partitioning."""
    if "bucket_key" in df.columns:
        return df
    keyed_df = df.withColumn("bucket_key", bucket_key)
    return keyed_df.repartition(get_shuffle_partitions(df.sparkSession), "bucket_key")


def _cogroup_parts(
    func: Callable,
    schema: str | StructType,
    *dfs: DataFrame,
    bucket_key: Column | None = None,
) -> DataFrame:
    """Cogroup `dfs` by part and apply `func(part_id, *payloads)`, with one payload list per input.

    Inputs that are already bucketed by `bucket_key` are not shuffled.
    """
    side_ids, keys = range(len(dfs)), ["part"]
    if bucket_key is not None:
        dfs, keys = [_repartition_by_bucket(df, bucket_key) for df in dfs], [
            "part",
            "bucket_key",
        ]

    def apply_to_group(key: tuple, group: pa.Table) -> pa.Table:
        sides = group["side"].to_numpy()
        payloads = [
            group["payload"].filter(sides == side_id).to_pylist()
            for side_id in side_ids
        ]
        return func(key[0].as_py(), *payloads)

    tagged_dfs = [
        dfs[side_id].select(*keys, "payload", lit(side_id)) for side_id in side_ids
    ]
    union_df = reduce(DataFrame.union, tagged_dfs).toDF(*keys, "payload", "side")
    return union_df.groupBy(*keys).applyInArrow(apply_to_group, schema)


def _rebatch_by_size(
    batches: Iterator[pa.RecordBatch], target_bytes: int
) -> Iterator[tuple[pa.Table, int]]:
    """Yield `(table, size)` pairs, ending each table once its text size reaches `target_bytes`."""
    buffer, size = [], 0
    for batch in batches:
        lengths = pc.binary_length(batch["text"]).fill_null(0).to_numpy()
        end_offsets = np.cumsum(lengths.astype(np.int64) + _ROW_BYTES)
        start = 0
        while start < len(batch):
            offset = end_offsets[start - 1] if start else 0
            stop = min(
                int(np.searchsorted(end_offsets, offset + target_bytes - size)) + 1,
                len(batch),
            )
            buffer.append(batch[start:stop])
            size = size + int(end_offsets[stop - 1] - offset)
            start = stop
            if size >= target_bytes:
                yield pa.Table.from_batches(buffer), size
                buffer, size = [], 0
    if buffer:
        yield pa.Table.from_batches(buffer), size

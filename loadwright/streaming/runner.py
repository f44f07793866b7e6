"""Run a streaming query until all available data is processed."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from loadwright.sinks.loads import keyed_append
from loadwright.sinks.tables import Table
from loadwright.storage import short_lived_copies

# Use RocksDB to keep state that grows with the data on executor disks instead of the heap.
LARGE_STATE_CONFIG = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

# Dimension-sized state needs few partitions. Each one writes a file per batch, even when empty.
SMALL_STATE_CONFIG = {"spark.sql.shuffle.partitions": "4"}


def run_micro_batches(
    stream_df: DataFrame,
    checkpoint_path: str,
    process_batch: Callable[[DataFrame, int], object],
    output_mode: str = "update",
) -> None:
    """Call `process_batch` with each micro-batch's output and batch ID.

    The last batch may be replayed after a restart, so `process_batch` must be idempotent.
    """
    writer = (
        stream_df.writeStream.outputMode(output_mode)
        .option("checkpointLocation", checkpoint_path)
        .trigger(availableNow=True)
        .foreachBatch(short_lived_copies()(process_batch))
    )
    query = writer.start()
    try:
        query.awaitTermination()
    finally:
        query.stop()


def incremental_ingest(
    stream_df: DataFrame,
    table: Table,
    checkpoint_path: str,
    order_by: Sequence[str] = (),
) -> None:
    """Append each micro-batch to a table, deduplicating by key and skipping all existing keys."""
    run_micro_batches(
        stream_df,
        checkpoint_path,
        lambda batch_df, _: keyed_append(batch_df, table, "skip", order_by),
    )

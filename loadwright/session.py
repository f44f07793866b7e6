"""SparkSession creation and runtime helpers."""

import threading
import time
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, Observation, SparkSession

_DEFAULTS = {
    # Recording the Python call site of every expression slows down plan construction.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
}

# Tables up to this size are broadcast even when automatic broadcast joins are disabled.
TINY_BYTES = 64 << 10

# Below this range a shuffle costs more than it saves; above it, Spark already splits the files.
_REPARTITION_BYTES_RANGE = range(256 << 10, 1 << 30)

# A stack per session and config key: the original value, then one value per active override.
_overrides: dict[tuple[SparkSession, str], list[str | None]] = {}
_overrides_lock = threading.Lock()


def build_session(
    app_name: str, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. Master, memory and partition counts come from the cluster config."""
    builder = SparkSession.builder.appName(app_name).config(
        map=_DEFAULTS | dict(settings or {})
    )
    return builder.getOrCreate()


def clone_session(spark: SparkSession, settings: Mapping[str, str]) -> SparkSession:
    """Clone the session on the same cluster, applying `settings` without affecting other jobs."""
    new_session = spark.newSession()
    inherited_conf = new_session.conf.getAll
    for name, value in (spark.conf.getAll | dict(settings)).items():
        if inherited_conf.get(name) != value and (
            name not in inherited_conf or new_session.conf.isModifiable(name)
        ):
            new_session.conf.set(name, value)
    return new_session


@contextmanager
def overriding(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override session settings, restoring the previous values on exit.

    Threads may apply the same override concurrently; the setting is restored when the last exits.
    """
    with _overrides_lock:
        for name, value in settings.items():
            _overrides.setdefault((spark, name), [spark.conf.get(name, None)]).append(
                value
            )
            spark.conf.set(name, value)
    try:
        yield
    finally:
        with _overrides_lock:
            for name in settings:
                values = _overrides.pop((spark, name))[:-1]
                if len(values) > 1:
                    _overrides[spark, name] = values
                if values[-1] is None:
                    spark.conf.unset(name)
                else:
                    spark.conf.set(name, values[-1])


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache rows for reuse across writes. Lineage is kept, so lost partitions can be recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def run_concurrently(spark: SparkSession, *actions: Callable[[], object]) -> list:
    """Run independent Spark actions concurrently and return their results in order."""
    wrap_thread_target = inheritable_thread_target(spark)
    with ThreadPoolExecutor(max(len(actions), 1)) as pool:
        futures = [pool.submit(wrap_thread_target(action)) for action in actions]
        return [future.result() for future in futures]


def wait_for_observation(
    observation: Observation, timeout_seconds: float = 2.0
) -> list | None:
    """Return a finished action's observed metrics, or None if Spark's report is late or dropped."""
    deadline = time.monotonic() + timeout_seconds
    while not observation._jo.future().isCompleted():
        if time.monotonic() > deadline:
            return None
        time.sleep(0.005)
    return list(observation.get.values())


def estimate_size_bytes(rows: DataFrame) -> int:
    """Return the optimizer's size estimate, which is based on file sizes for plain scans."""
    return int(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def fits_broadcast(scan: DataFrame) -> bool:
    """Return whether the scan's estimated size is within the broadcast threshold."""
    sql_conf = scan.sparkSession._jsparkSession.sessionState().conf()
    return estimate_size_bytes(scan) <= max(
        sql_conf.autoBroadcastJoinThreshold(), TINY_BYTES
    )


def repartition_small_scan(scan: DataFrame, like: DataFrame | None = None) -> DataFrame:
    """Repartition a scan of a few small Parquet files across all cores. Larger scans are unchanged.

    A stream's size cannot be estimated, so pass a batch scan of the same files as `like`.
    """
    batch_scan = like or scan
    parallelism = scan.sparkSession.sparkContext.defaultParallelism
    if (
        estimate_size_bytes(batch_scan) in _REPARTITION_BYTES_RANGE
        and 2 * len(batch_scan.inputFiles()) <= parallelism
    ):
        return scan.repartition(parallelism, "_metadata.row_index")
    return scan


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the initial number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))

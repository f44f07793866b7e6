"""File system and materialization helpers for the cluster's shared storage."""

import logging
import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import closing, contextmanager
from contextvars import ContextVar, copy_context

from pyspark.sql import DataFrame, SparkSession

log = logging.getLogger(__name__)

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_scoped_copies: ContextVar[list | None] = ContextVar("scoped_copies", default=None)


def get_shared_root(spark: SparkSession) -> str:
    """Return the configured shared root. Only local mode falls back to a temporary directory."""
    sc = spark.sparkContext
    configured_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    )
    if configured_dir:
        return configured_dir.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"set {SHARED_FOLDER_SETTING} to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="loadwright-"))
    return sc.getCheckpointDir()


def make_unique_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared root."""
    return f"{get_shared_root(spark)}/loadwright/{prefix}-{uuid.uuid4().hex}"


def resolve_output_path(spark: SparkSession, out_dir: str | None) -> str:
    """Return `out_dir` if given, otherwise a new unique output path."""
    if out_dir:
        return str(out_dir).rstrip("/")
    output_path = make_unique_path(spark, "output")
    log.info("no output folder was given, so the job writes to %s", output_path)
    return output_path


def materialize(rows: DataFrame, partition_by: str | None = None) -> DataFrame:
    """Write rows to shared storage and return a DataFrame that reads them back.

    This truncates lineage in a way that survives executor loss, pins nondeterministic values, and
    gives the optimizer accurate size statistics. The files are deleted when the application ends,
    or when the enclosing `short_lived_copies` block exits.
    """
    spark = rows.sparkSession
    with scratch_folder(spark) as folder:
        rows.write.parquet(folder.path, partitionBy=partition_by)
    return spark.read.schema(rows.schema).parquet(folder.path)


def materialize_with_cleanup(build: Callable[[], DataFrame]) -> DataFrame:
    """Materialize the result of `build` and delete its intermediate materializations."""
    outer_context = copy_context()
    with short_lived_copies():
        return outer_context.run(materialize, build())


@contextmanager
def scratch_folder(spark: SparkSession) -> Iterator["OwnFolder"]:
    """Yield a temporary directory with the same lifetime as the output of `materialize`."""
    folder = OwnFolder(spark, f"{get_shared_root(spark)}/loadwright", "intermediate")
    try:
        yield folder
    finally:
        if (scoped_folders := _scoped_copies.get()) is None:
            folder.remove_on_exit()
        else:
            scoped_folders.append(folder)


@contextmanager
def short_lived_copies() -> Iterator[None]:
    """Delete the block's materializations on exit, so long-running streams don't leak storage."""
    scoped_folders = []
    token = _scoped_copies.set(scoped_folders)
    try:
        yield
    finally:
        _scoped_copies.reset(token)
        for folder in scoped_folders:
            folder.remove()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified URI of a path, so that it resolves the same way everywhere."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def get_local_path(spark: SparkSession, path: str) -> str | None:
    """Return the OS path, or None if `path` is not on the local file system."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    uri = fs.makeQualified(hadoop_path).toUri()
    return uri.getPath() if uri.getScheme() == "file" else None


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty marker file."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    fs.create(hadoop_path).close()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Create a small text file atomically by writing a temporary file and renaming it."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    temp_path = hadoop_path.suffix(f".{uuid.uuid4().hex}")
    with closing(fs.create(temp_path)) as stream:
        stream.write(text.encode())
    if not fs.rename(temp_path, hadoop_path):
        raise OSError(f"could not create {path}")


def read_text(spark: SparkSession, path: str) -> str:
    """Return the contents of a small text file."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    with closing(fs.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes()).decode()


def list_names(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted names of the files and directories that match a glob pattern."""
    return sorted(path.getName() for path in _glob(spark, pattern))


def list_folders_with_marker(
    spark: SparkSession, parent: str, marker: str
) -> list[str]:
    """Return the sorted names of the subdirectories of `parent` that contain the `marker` file."""
    return sorted(
        path.getParent().getName() for path in _glob(spark, f"{parent}/*/{marker}")
    )


class OwnFolder:
    """A uniquely named directory that this run owns and can safely delete."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str):
        self._spark = spark
        self.path = f"{parent}/{prefix}.{uuid.uuid4().hex}"

    def remove(self) -> None:
        fs, hadoop_path = _get_fs_and_path(self._spark, self.path)
        fs.delete(hadoop_path, True)

    def remove_on_exit(self) -> None:
        fs, hadoop_path = _get_fs_and_path(self._spark, self.path)
        fs.deleteOnExit(hadoop_path)


def _glob(spark: SparkSession, pattern: str) -> list:
    fs, hadoop_path = _get_fs_and_path(spark, pattern)
    return [status.getPath() for status in fs.globStatus(hadoop_path) or []]


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path

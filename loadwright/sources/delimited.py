"""Delimited file readers and the CSV dialect used for reading and writing.

The dialect matches database bulk loaders: quotes are escaped by doubling, backslashes are literal,
whitespace is preserved, an unquoted empty field is null and a quoted one is an empty string.
"""

import uuid

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    ceil,
    col,
    collect_list,
    count,
    lit,
    monotonically_increasing_id,
    regexp_count,
    row_number,
    sort_array,
    struct,
)
from pyspark.sql.types import StructType

from loadwright.session import overriding
from loadwright.storage import materialize

DIALECT = {
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Opening a text file costs about as much as reading this many bytes. Spark's default of 4 MB
# limits a task to 32 files, however small they are.
OPEN_COST_BYTES = 64 << 10

# Caps file listing parallelism. By default, Spark starts one task per directory, up to 10,000.
LISTING_TASKS_PER_CORE = 4


def csv_scan(
    spark: SparkSession,
    path: str,
    schema: str | StructType,
    sep: str = ",",
    header: bool = False,
    line_end: str = "\n",
    multiline: bool | None = None,
) -> DataFrame:
    """Read CSV fields by position with a declared schema. A malformed record fails the job.

    Files with single-line records are split across tasks. With `multiline` (values contain line
    breaks), each file is read by one task. If `multiline` is None, a quick scan detects it.
    """
    if multiline is None:
        # Without `multiLine`, Spark would skip whitespace-only lines.
        is_blank = col("value").rlike(r"\A[\x00-\x20]+\z")
        lines_df = spark.read.text(path, lineSep=line_end)
        multiline = not lines_df.filter((_quote_parity() == 1) | is_blank).isEmpty()
    # Spark replaces unquoted empty fields with `nullValue`, then nulls every field equal to it.
    # A sentinel that appears in no file preserves quoted empty strings.
    # `charToEscapeQuoteEscaping` defaults to NUL, which would drop NULs from quoted text.
    return spark.read.options(**DIALECT).csv(
        path,
        schema=schema,
        sep=sep,
        header=header,
        lineSep=line_end,
        multiLine=multiline,
        nullValue=uuid.uuid4().hex,
        charToEscapeQuoteEscaping='"',
        mode="FAILFAST",
    )


def record_scan(spark: SparkSession, path: str) -> DataFrame:
    """Read delimited files as unparsed records: `file_id` (the path), `line_no` and `line`.

    Large files are split across tasks, and small ones share a task. A multiline record spans from
    a line with an odd number of quotes to the next such line, so a running count of those lines
    identifies the record boundaries.
    """
    block_key = ["file_id", "block"]
    lines_df = _materialize_indexed_lines(spark, path)
    block_counts_df = lines_df.groupBy(block_key).agg(
        count("*").alias("lines"), F.sum("odd").alias("odds")
    )
    file_window = Window.partitionBy("file_id").orderBy("block")
    block_offsets = {
        name: F.sum(name).over(file_window) - col(name) for name in ("lines", "odds")
    }
    block_window = Window.partitionBy(block_key).orderBy("place")
    numbered_df = lines_df.join(
        block_counts_df.withColumns(block_offsets), block_key
    ).select(
        "file_id",
        (col("lines") + row_number().over(block_window)).alias("line_no"),
        col("value").alias("line"),
        (col("odds") + F.sum("odd").over(block_window)).alias("odds"),
        "odd",
    )
    is_single_line = (col("odd") == 0) & (col("odds") % 2 == 0)
    sorted_lines = sort_array(collect_list(struct("line_no", "line")))["line"]
    multiline_df = (
        numbered_df.filter(~is_single_line)
        .groupBy("file_id", ceil(col("odds") / 2))
        .agg(
            F.min("line_no").alias("line_no"),
            array_join(sorted_lines, "\n").alias("line"),
        )
    )
    columns = ["file_id", "line_no", "line"]
    return (
        numbered_df.filter(is_single_line)
        .select(columns)
        .union(multiline_df.select(columns))
    )


def _materialize_indexed_lines(spark: SparkSession, path: str) -> DataFrame:
    """Materialize all lines with their file, block offset (`block`) and sort order (`place`)."""
    listing_tasks = LISTING_TASKS_PER_CORE * spark.sparkContext.defaultParallelism
    small_files_config = {
        "spark.sql.files.openCostInBytes": str(OPEN_COST_BYTES),
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": str(listing_tasks),
    }
    with overriding(spark, small_files_config):
        return materialize(
            spark.read.text(path, lineSep="\n").select(
                col("_metadata.file_path").alias("file_id"),
                col("_metadata.file_block_start").alias("block"),
                monotonically_increasing_id().alias("place"),
                _quote_parity().alias("odd"),
                "value",
            )
        )


def _quote_parity() -> Column:
    return regexp_count("value", lit('"')) % 2

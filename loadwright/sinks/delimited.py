"""CSV reports and headerless staging files.

Each export overwrites the directory of part files at its path and reads the rows back, so callers
can reconcile against what was actually written.
"""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, from_json, lit, raise_error, to_json
from pyspark.sql.types import ArrayType, MapType, StructType

from loadwright.functions.columns import MICROSECOND_TIMESTAMP_OPTIONS, named
from loadwright.functions.json_values import LOSSLESS_JSON_OPTIONS
from loadwright.operators.numbering import SortOrder, with_serial_id
from loadwright.session import run_concurrently
from loadwright.sinks.folders import create_overwrite_writer
from loadwright.sources.delimited import DIALECT, csv_scan

_WRITE_OPTIONS = (
    DIALECT
    | MICROSECOND_TIMESTAMP_OPTIONS
    | {
        "maxRecordsPerFile": 2_000_000,
        # The writer quotes a first field that starts with the comment character. Unquoted, a leading
        # U+FEFF would be treated as a byte order mark and stripped by readers.
        "comment": "\ufeff",
    }
)


def csv_export(rows: DataFrame, path: str) -> DataFrame:
    """Write a CSV report with a header. Arrays, maps and structs are serialized as JSON."""
    return _export(rows, path, sep=",", header=True)


def csv_export_indexed(rows: DataFrame, path: str, order_by: SortOrder) -> DataFrame:
    """Like `csv_export`, with a leading zero-based `row_index` that is sequential across files."""
    return csv_export(with_serial_id(rows, order_by, "row_index", start=0), path)


def delimited_export(rows: DataFrame, path: str, sep: str) -> DataFrame:
    """Write headerless staging files for a bulk load."""
    return _export(rows, path, sep=sep, header=False)


def multi_export(reports: Mapping[str, DataFrame], root: str) -> dict[str, DataFrame]:
    """Write several CSV reports concurrently, each to a directory with its name under `root`."""
    spark = next(iter(reports.values())).sparkSession
    exports = [
        partial(csv_export, rows, f"{root}/{name}") for name, rows in reports.items()
    ]
    return dict(zip(reports, run_concurrently(spark, *exports)))


def _export(rows: DataFrame, path: str, sep: str, header: bool) -> DataFrame:
    nested_types = {
        field.name: field.dataType
        for field in rows.schema
        if isinstance(field.dataType, ArrayType | MapType | StructType)
    }
    serialized_df = rows.withColumns(
        {name: to_json(named(name), LOSSLESS_JSON_OPTIONS) for name in nested_types}
    )
    if len(serialized_df.columns) == 1:
        null_error = raise_error(
            lit("a null in the only column would be a blank line, and lost")
        )
        serialized_df = serialized_df.withColumn(
            serialized_df.columns[0],
            coalesce(named(serialized_df.columns[0]), null_error),
        )
    create_overwrite_writer(serialized_df, path).options(**_WRITE_OPTIONS).csv(
        path, sep=sep, header=header
    )
    written_df = csv_scan(rows.sparkSession, path, serialized_df.schema, sep, header)
    return written_df.withColumns(
        {
            name: from_json(named(name), data_type)
            for name, data_type in nested_types.items()
        }
    )

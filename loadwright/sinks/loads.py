"""Strategies for loading a batch into a keyed table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, struct

from loadwright.functions.columns import named
from loadwright.operators.aggregations import first_per_key, last_per_key
from loadwright.operators.constraints import TableSpec
from loadwright.operators.numbering import with_serial_id_by_file
from loadwright.operators.records import decode_array_columns
from loadwright.session import fits_broadcast
from loadwright.sinks.tables import Table
from loadwright.sources.delimited import csv_scan
from loadwright.storage import materialize


def ensure_table(
    spark: SparkSession, path: str, spec: TableSpec, initial_df: DataFrame | None = None
) -> Table:
    """Open a table, creating it (empty or from `initial_df`) only if it does not exist."""
    table = Table(spark, path, spec)
    if not table.exists():
        table.replace(table.read() if initial_df is None else initial_df)
    return table


def keyed_append(
    df: DataFrame,
    table: Table,
    on_conflict: str = "error",
    order_by: Sequence[str] = (),
    label: str = "",
) -> int:
    """Append rows, enforcing key uniqueness, and return the number of rows inserted.

    With "error", any duplicate or existing key rejects the whole batch. With "skip", existing
    rows are left unchanged and the first row by `order_by` is inserted for each new key.
    """
    if on_conflict == "error":
        return table.append(df, label)
    if on_conflict != "skip":
        raise ValueError(f"on_conflict must be 'error' or 'skip', not {on_conflict!r}")
    new_df = deduplicate_new_keys(df, table, order_by or df.columns)
    return table.append(new_df, label, check_key=False)


def deduplicate_new_keys(
    df: DataFrame, table: Table, order_by: Sequence[str]
) -> DataFrame:
    """Return the first row by `order_by` for each key that is not yet in the table."""
    key_cols = list(table.spec.key)
    deduped_df, existing_df = _prepare_merge_inputs(
        first_per_key(df, key_cols, order_by), table
    )
    return deduped_df.join(existing_df, key_cols, "left_anti")


def merge_by_order(
    df: DataFrame, table: Table, order_by: Sequence[str], keep: str, label: str = ""
) -> int:
    """Merge a batch into the table, keeping the "first" or "last" row per key by `order_by`.

    The table stores the `order_by` columns, so batches may arrive out of order or be replayed.
    Nulls sort first. Only new or superseding rows are written, and their count is returned.
    """
    key_cols = list(table.spec.key)
    sort_key = struct(*order_by)
    existing_sort_key = col("_stored")
    deduplicate, should_update = {
        "first": (first_per_key, sort_key < existing_sort_key),
        "last": (last_per_key, sort_key > existing_sort_key),
    }[keep]
    deduped_df, existing_df = _prepare_merge_inputs(
        deduplicate(table.spec.conform(df), key_cols, order_by), table
    )
    joined_df = deduped_df.join(
        existing_df.select(*key_cols, sort_key.alias("_stored")), key_cols, "left"
    )
    changes_df = joined_df.filter(existing_sort_key.isNull() | should_update)
    return table.upsert(changes_df, label, check_key=False)


def add_counts(counts_df: DataFrame, table: Table, label: str) -> None:
    """Add a batch's counts to the stored totals per key, unless `label` is already loaded."""
    if table.has_load(label):
        return
    key_cols = list(table.spec.key)
    measures = [name for name in table.spec.columns if name not in key_cols]
    counts_df, existing_df = _prepare_merge_inputs(counts_df, table)
    joined_df = counts_df.join(
        existing_df.select(*key_cols, struct(*measures).alias("_stored")),
        key_cols,
        "left",
    )
    totals = {
        name: named(name) + coalesce(col("_stored")[name], lit(0)) for name in measures
    }
    table.upsert(joined_df.withColumns(totals), label, check_key=False)


def bulk_load_csv(
    path: str,
    table: Table,
    columns: Sequence[str],
    sep: str = ",",
    replace: bool = False,
    line_end: str = "\n",
    multiline: bool | None = None,
    label: str = "",
) -> int:
    """Load headerless CSV files atomically and return the row count.

    `columns` names the fields by position, and arrays are encoded as array literals. If the files
    lack the table's key, serial IDs are generated in file name and line order.
    `multiline` is passed to `csv_scan`.
    """
    types = {name: table.spec.columns[name] for name in columns}
    array_cols = [
        name for name, dtype in types.items() if dtype.lower().startswith("array")
    ]
    csv_spec = TableSpec(types | dict.fromkeys(array_cols, "string"))
    raw_df = csv_scan(
        table.spark, path, csv_spec.schema, sep, line_end=line_end, multiline=multiline
    )
    df = decode_array_columns(raw_df, array_cols)
    if not set(table.spec.key) <= set(columns):
        df = with_serial_id_by_file(
            df, *table.spec.key, start=1 if replace else _get_next_serial_id(table)
        )
    return table.replace(df, label) if replace else table.append(df, label)


def _get_next_serial_id(table: Table) -> int:
    max_id = (
        table.read().agg(F.max(*table.spec.key)).first()[0] if table.exists() else None
    )
    return (max_id or 0) + 1


def _prepare_merge_inputs(
    batch_df: DataFrame, table: Table
) -> tuple[DataFrame, DataFrame]:
    """Return the batch and the existing rows to compare it against.

    If the table is too large to broadcast, the batch is materialized first, because its size
    determines the join strategy.
    """
    existing_df = table.read()
    if fits_broadcast(existing_df):
        return batch_df, existing_df
    batch_df = materialize(batch_df)
    return batch_df, table.read_for(batch_df)

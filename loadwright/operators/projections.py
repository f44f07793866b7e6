"""Narrow transformations that select, rename, filter and union without a shuffle."""

from collections.abc import Iterable, Iterator, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, inline, lit, struct
from pyspark.sql.types import StructType

from loadwright.functions.columns import named


def require_columns(df: DataFrame, names: Iterable[str]) -> None:
    """Raise `KeyError` for missing columns, which Spark's `drop` and renames silently ignore."""
    missing = sorted(set(names) - set(df.columns))
    if missing:
        raise KeyError(f"no such columns: {', '.join(missing)}")


def drop_columns(df: DataFrame, names: Iterable[str]) -> DataFrame:
    """Drop columns, failing if any is missing so a typo cannot leak sensitive data to an export."""
    to_drop = set(names)
    require_columns(df, to_drop)
    return df.select(*[named(name) for name in df.columns if name not in to_drop])


def rename_columns(df: DataFrame, new_names: Mapping[str, str]) -> DataFrame:
    """Rename columns simultaneously, failing if any is missing. Preserves case, dots and spaces."""
    require_columns(df, new_names)
    return df.toDF(*[new_names.get(name, name) for name in df.columns])


def filter_equals(df: DataFrame, values: Mapping[str, object]) -> DataFrame:
    """Keep rows where every given column equals its value exactly. Nulls never match."""
    for name, value in values.items():
        df = df.filter(named(name) == lit(value))
    return df


def project_nested(df: DataFrame, paths: Mapping[str, str]) -> DataFrame:
    """Select and alias nested fields by dotted path. Only the selected fields are read."""
    return df.select(*[col(path).alias(name) for name, path in paths.items()])


def flatten_records(df: DataFrame, sep: str = ".") -> DataFrame:
    """Flatten nested structs into top-level columns such as `address.city`. Arrays are unchanged."""

    def iter_leaves(column: Column, name: str, data_type) -> Iterator[Column]:
        if isinstance(data_type, StructType):
            for child in data_type:
                yield from iter_leaves(
                    column[child.name], name + sep + child.name, child.dataType
                )
        else:
            yield column.alias(name)

    return df.select(
        *[
            leaf
            for field in df.schema
            for leaf in iter_leaves(named(field.name), field.name, field.dataType)
        ]
    )


def union_batches(*batches: DataFrame) -> DataFrame:
    """Union batches by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), batches
    )


def compute_once(df: DataFrame, columns: Mapping[str, Column]) -> DataFrame:
    """Add expensive columns so that downstream filters reuse their values.

    After a plain `withColumn`, the optimizer inlines the expression into every filter that
    references it, which would parse a JSON body several times per row. A generator acts as an
    optimization barrier.
    """
    values = struct(*[column.alias(name) for name, column in columns.items()])
    passthrough_cols = [named(name) for name in df.columns if name not in columns]
    return df.select(*passthrough_cols, inline(array(values)))

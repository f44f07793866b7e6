"""Pre-load checks for NOT NULL and PRIMARY KEY constraints, which Parquet does not enforce."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, count_if, inline, lit, struct

from loadwright.functions.columns import named, quote_identifier


class ConstraintError(ValueError):
    """Raised when rows violate a table's constraints. The table is left unchanged."""


@dataclass(frozen=True)
class TableSpec:
    """A table definition: column names and SQL types, primary key and required columns."""

    columns: Mapping[str, str]
    key: tuple[str, ...] = ()
    required: tuple[str, ...] = ()

    @property
    def schema(self) -> str:
        """The schema as a DDL string."""
        return ", ".join(
            f"{quote_identifier(name)} {sql_type}"
            for name, sql_type in self.columns.items()
        )

    @property
    def not_null(self) -> list[str]:
        """The non-nullable columns: required columns and primary key columns."""
        return [
            name for name in self.columns if name in self.required or name in self.key
        ]

    def conform(self, df: DataFrame) -> DataFrame:
        """Select and cast columns to match the table schema, filling missing columns with null."""
        input_columns = set(df.columns)
        return df.selectExpr(
            *[
                f"cast({quote_identifier(name) if name in input_columns else 'null'} as {sql_type}) as {quote_identifier(name)}"
                for name, sql_type in self.columns.items()
            ]
        )


def check_not_null(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the row count (`checked`) and null count (`violations`) for each `column_name`."""
    column_stats = [
        struct(
            lit(name).alias("column_name"),
            F.count("*").alias("checked"),
            count_if(named(name).isNull()).alias("violations"),
        )
        for name in columns
    ]
    return df.agg(array(*column_stats).alias("findings")).select(inline("findings"))


def check_primary_key(
    df: DataFrame, key: Sequence[str], existing: DataFrame | None = None
) -> DataFrame:
    """Return keys that are duplicated in `df` or already in `existing`, whose keys are unique."""
    counts = df.groupBy(*key).agg(F.count("*").alias("incoming"))
    return flag_existing_keys(counts, key, existing).filter(
        "incoming > 1 or already_stored"
    )


def flag_existing_keys(
    df: DataFrame, key: Sequence[str], existing: DataFrame | None
) -> DataFrame:
    """Add an `already_stored` flag. `df` should already be reduced to a few rows per key."""
    if existing is None:
        return df.withColumn("already_stored", lit(False))
    existing_keys = existing.select(*key, lit(True).alias("already_stored"))
    return df.join(existing_keys, list(key), "left").fillna({"already_stored": False})


def row_and_null_counts(spec: TableSpec) -> list[Column]:
    """Return aggregate expressions for the row count, then each non-nullable column's null count."""
    null_counts = [count_if(named(name).isNull()) for name in spec.not_null]
    return [
        count.alias(f"tally_{i}")
        for i, count in enumerate([F.count("*"), *null_counts])
    ]


def enforce_constraints(
    df: DataFrame,
    spec: TableSpec,
    existing: DataFrame | None = None,
    precomputed_counts: Sequence[int] | None = None,
) -> int:
    """Validate that `df` can be appended to `existing` and return its row count.

    Raises `ConstraintError` on any violation. Pass the evaluated `row_and_null_counts` as
    `precomputed_counts` to avoid an extra scan.
    """
    row_count, *null_counts = (
        precomputed_counts or df.agg(*row_and_null_counts(spec)).first()
    )
    violations = [
        f"{n} rows without {name}" for n, name in zip(null_counts, spec.not_null) if n
    ]
    if spec.key and row_count:
        duplicate_keys = check_primary_key(df, spec.key, existing)
        if not duplicate_keys.isEmpty():
            violations.append(
                f"{duplicate_keys.count()} repeated values of the key ({', '.join(spec.key)})"
            )
    if violations:
        raise ConstraintError("; ".join(violations))
    return row_count

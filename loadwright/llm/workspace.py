"""Prevent name collisions between input columns and an operator's intermediate columns."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, monotonically_increasing_id

from loadwright.storage import materialize


class Workspace:
    """Rename input columns to internal names and restore the original names on output.

    Each keyword argument maps a role, such as `text`, to an input column. In `rows`, those columns
    are named by role and all others by position, so names cannot collide.
    """

    def __init__(self, rows: DataFrame, **roles: str):
        self._given = rows.columns
        self.columns = [f"_{index}" for index in range(len(self._given))]
        for role, name in roles.items():
            if name not in self._given:
                raise ValueError(f"no column {name!r} among {self._given}")
            self.columns[self._given.index(name)] = role
        self.rows = rows.toDF(*self.columns)

    def result(self, df: DataFrame, *added_columns: str) -> DataFrame:
        """Select the input columns left in `df` with their original names, then `added_columns`."""
        replaced = {name.lower() for name in added_columns}
        restored_columns = [
            col(internal_name).alias(original_name)
            for internal_name, original_name in zip(self.columns, self._given)
            if internal_name in df.columns and original_name.lower() not in replaced
        ]
        return df.select(*restored_columns, *added_columns)


def with_row_id(rows: DataFrame) -> DataFrame:
    """Add a surrogate key, `row`, to distinguish rows with null or duplicate ids.

    The result is materialised so that task retries cannot assign different keys.
    """
    return materialize(rows.withColumn("row", monotonically_increasing_id()))

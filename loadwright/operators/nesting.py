"""Nest child rows under their parents, for documents that must embed all of their children."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_join,
    broadcast,
    col,
    concat,
    flatten,
    isnull,
    lit,
    struct,
)

from loadwright.operators.aggregations import ordered_list
from loadwright.operators.numbering import (
    POSITION_COLUMN,
    RANGE_COLUMN,
    with_range_positions,
)
from loadwright.operators.skew import find_hot_keys


def nest_as_json(
    parents: DataFrame,
    children: DataFrame,
    key: str,
    order_by: Sequence[str],
    json_col: str,
    listed: Sequence[str] = (),
) -> DataFrame:
    """Add a JSON array of each parent's children, sorted with nulls last, or null if it has none.

    `json_col` names both the child column holding the JSON strings and the output column. Child
    columns in `listed` are collected into plain arrays in the same order. For hot keys, children
    are range-partitioned, sorted and concatenated in parallel, and only the partial results are
    merged into the parent row. The final array must fit in memory.
    """

    def build_aggs(
        sort_keys: Sequence[str | Column], transform: Callable = lambda values: values
    ) -> list:
        sorted_structs = ordered_list(struct(json_col, *listed), sort_keys)
        arrays = [transform(sorted_structs[name]).alias(name) for name in listed]
        return [array_join(sorted_structs[json_col], ",").alias(json_col), *arrays]

    sort_keys = [expr for name in order_by for expr in (isnull(name), col(name))]
    children = children.filter(col(key).isNotNull())
    hot_keys = find_hot_keys(children, key)
    broadcast_keys = broadcast(hot_keys)
    is_hot_key = col(key) == col("_hot_key")
    unskewed = children.join(broadcast_keys, is_hot_key, "left_anti")
    unskewed_aggs = unskewed.groupBy(key).agg(*build_aggs(sort_keys))
    nested = parents.join(broadcast_keys, is_hot_key, "left_anti").join(
        unskewed_aggs, key, "left"
    )
    if not hot_keys.isEmpty():
        skewed = with_range_positions(
            children.join(broadcast_keys, is_hot_key, "left_semi"), [key, *sort_keys]
        )
        partial_aggs = skewed.groupBy(key, RANGE_COLUMN).agg(
            *build_aggs([POSITION_COLUMN])
        )
        parent_partials = parents.join(broadcast_keys, is_hot_key, "left_semi").join(
            partial_aggs, key
        )
        merged = parent_partials.groupBy(*parents.columns).agg(
            *build_aggs([RANGE_COLUMN], flatten)
        )
        nested = nested.unionByName(merged)
    return nested.withColumn(json_col, concat(lit("["), json_col, lit("]")))

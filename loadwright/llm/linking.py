"""Cluster duplicates from verified links without materializing every pair.

Rows with the same `digest` are exact duplicates and are compared as a single *node*. Each task
emits one record per node it compared, holding the number of rows it links to and a `root` it is
connected to. Output size is therefore linear in the number of members, even for a dense cluster.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, first, isnull, lit, struct

from loadwright.llm.arrays import sum_by
from loadwright.operators.components import connected_components
from loadwright.operators.joins import join_dimension
from loadwright.storage import materialize

LINKS_SCHEMA = "node bigint, n_links bigint, root bigint"
LABEL_COLUMNS = ("n_links", "component_id", "kept")


def collapse_duplicates(df: DataFrame, *shared_columns: str) -> DataFrame:
    """Deduplicate by `digest`, returning a `node` ID, `copies` count, `first` row and `shared_columns`.

    The first row is the one with the smallest `id` (nulls last), with ties broken by `row`.
    """
    sort_key = struct(isnull("id").alias("nameless"), "id", "row")
    return df.groupBy("digest").agg(
        F.min("row").alias("node"),
        count("*").alias("copies"),
        F.min(sort_key).alias("first"),
        *[first(name).alias(name) for name in shared_columns],
    )


def summarise_links(members: pa.Table, src: np.ndarray, dst: np.ndarray) -> pa.Table:
    """Return a `LINKS_SCHEMA` row per linked member, given edges as `src` and `dst` member indices."""
    nodes = members["node"].to_numpy()
    copies = members["copies"].to_numpy()
    n_links = sum_by(src, copies[dst], len(nodes)) + sum_by(
        dst, copies[src], len(nodes)
    )
    by_node = np.argsort(nodes)
    rank = np.argsort(by_node)
    src = rank[src]
    dst = rank[dst]
    root = np.arange(len(nodes))
    while (root[src] != root[dst]).any():
        np.minimum.at(
            root, np.maximum(root[src], root[dst]), np.minimum(root[src], root[dst])
        )
        while (root != root[root]).any():
            root = root[root]
    summary = pa.table(
        {"node": nodes, "n_links": n_links, "root": nodes[by_node[root[rank]]]}
    )
    return summary.filter(n_links > 0)


def label_rows(df: DataFrame, nodes: DataFrame, links: DataFrame) -> DataFrame:
    """Add `LABEL_COLUMNS` to a DataFrame with `row` and `digest`, using materialized nodes and links.

    `n_links` counts the other rows that a row links to directly, `component_id` is the smallest ID
    in its connected component, and `kept` flags the first row of each component.
    """
    components = connected_components(links.select("node", "root").toDF("a", "b"))
    members = components.join(nodes.select("node", "first"), "node")
    representatives = members.groupBy("component").agg(F.min("first").alias("leader"))
    degrees = links.groupBy("node").agg(F.sum("n_links").alias("linked"))
    linked_nodes = join_dimension(
        components, materialize(representatives), "component"
    ).join(degrees, "node")
    labels = nodes.join(linked_nodes, "node", "left").select(
        "digest",
        (col("copies") - 1 + coalesce("linked", lit(0))).alias("n_links"),
        coalesce("leader", "first").alias("leader"),
    )
    return join_dimension(df, materialize(labels), "digest").withColumns(
        {"component_id": col("leader.id"), "kept": col("leader.row") == col("row")}
    )

"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020).

Each iteration merges every node into its lowest-ranked neighbour, until no edges remain. Odd
iterations rank nodes by hash, which shrinks any graph, including long chains, by a constant factor
on average, so the number of iterations is logarithmic. Even iterations rank nodes by value, which
contracts a star centred on its smallest node in a single step.

The edges of a high-degree node are partially aggregated before the shuffle that finds its leader.
Adaptive query execution handles the skew in the subsequent joins.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    struct,
    xxhash64,
)

from loadwright.storage import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each `node` connected by edges `a`-`b` with a `component` ID, one of its member nodes."""
    edges = _simplify_edges(edges)
    leader_mappings = []
    while not edges.isEmpty():
        leaders = materialize(_find_min_neighbours(edges, len(leader_mappings)))
        leader_mappings.append(leaders)
        relabelled = edges.join(leaders.toDF("a", "one"), "a").join(
            leaders.toDF("b", "other"), "b"
        )
        edges = _simplify_edges(relabelled.select("one", "other").toDF("a", "b"))
    labels = (leader_mappings.pop() if leader_mappings else edges).toDF(
        "node", "component"
    )
    for leaders in reversed(leader_mappings):
        joined = leaders.join(labels.toDF("leader", "component"), "leader", "left")
        component = coalesce("component", "leader").alias("component")
        labels = materialize(joined.select("node", component))
    return labels


def _simplify_edges(edges: DataFrame) -> DataFrame:
    """Deduplicate undirected edges and remove self-loops."""
    ordered = edges.select(least("a", "b").alias("a"), greatest("a", "b").alias("b"))
    return materialize(ordered.filter("a != b").distinct())


def _find_min_neighbours(edges: DataFrame, iteration: int) -> DataFrame:
    """Return each node's `leader`: the lowest-ranked of the node and its neighbours."""

    def rank_node(name: str) -> Column:
        rank = xxhash64(lit(iteration), name) if iteration % 2 else lit(0)
        return struct(rank.alias("rank"), col(name).alias("node"))

    endpoints = edges.select(
        explode(array("a", "b")).alias("node"),
        least(rank_node("a"), rank_node("b")).alias("best"),
    )
    return endpoints.groupBy("node").agg(F.min("best")["node"].alias("leader"))

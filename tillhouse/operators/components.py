"""Connected components of an undirected graph, computed in a logarithmic number of join iterations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.joins import Lookup, join_lookups
from tillhouse.sources.storage import materialise


def find_connected_components(edges: DataFrame) -> DataFrame:
    """Map each `node` in a two-column edge list to its `root`, the smallest node in its component.

    Root nodes are omitted. Edges are always directed from the larger node to the smaller one. In each iteration,
    a node's edge to its smallest parent is redirected to that parent's own smallest parent, and its other edges
    are rewired to connect its parents to each other. This never adds an edge, roughly halves every path,
    and converges when each component is a star (hooking and shortcutting, as in Liu and Tarjan, "Simple Concurrent
    Labeling Algorithms for Connected Components", 2019). Each iteration is materialised to truncate the lineage.
    """
    parent_edges = _store(edges.toDF("one", "other").withColumn("moved", F.lit(True)))
    while not parent_edges.filter("moved").isEmpty():
        min_parents = parent_edges.groupBy("node").agg(
            F.min("parent").alias("smallest")
        )
        joined = join_lookups(
            parent_edges,
            Lookup(min_parents.toDF("node", "first_parent"), "node"),
            Lookup(min_parents.toDF("parent", "grandparent"), "parent"),
            spread_by="node, parent",
        )
        parent_edges = _store(
            joined.selectExpr(
                "if(parent = first_parent, node, first_parent) AS one",
                "coalesce(grandparent, parent) AS other",
                "parent != first_parent OR grandparent IS NOT NULL AS moved",
            )
        )
    return parent_edges.selectExpr("node", "parent AS root")


def _store(edges: DataFrame) -> DataFrame:
    directed_edges = edges.filter("one != other").selectExpr(
        "greatest(one, other) AS node", "least(one, other) AS parent", "moved"
    )
    return materialise(
        directed_edges.groupBy("node", "parent").agg(F.bool_or("moved").alias("moved")),
        "links",
    )

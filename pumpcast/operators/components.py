"""Connected components by alternating large-star and small-star contraction.

Implements Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The edge count
never grows, and the number of iterations is logarithmic in the length of a chain.
An edge is a pair `(node, parent)` in which the parent is the smaller of the two.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pumpcast.operators.joins import salted_join
from pumpcast.sources.scratch import Scratch


def build_shared_token_edges(df: DataFrame, node_col: str, token_col: str) -> DataFrame:
    """Link each node to the minimum node sharing its token, avoiding an edge for every pair."""
    min_nodes = df.groupBy(token_col).agg(F.min(node_col).alias("parent"))
    return salted_join(df, min_nodes, [token_col]).select(
        F.col(node_col).alias("node"), "parent"
    )


def connected_components(edges: DataFrame, scratch: Scratch) -> DataFrame:
    """Map each node to its component's root (the minimum node). Roots have no row of their own."""
    edges = scratch.save(_deduplicate_edges(edges))
    while not _is_star_forest(edges):
        edges = scratch.save(_small_star(scratch.save(_large_star(edges))))
    return edges


def _deduplicate_edges(edges: DataFrame) -> DataFrame:
    return edges.filter("node != parent").distinct()


def _min_parents(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("parent").alias("least"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Reattach each node's children to that node's minimum parent."""
    grandparents = _min_parents(edges).withColumnRenamed("node", "parent")
    joined = salted_join(edges, grandparents, ["parent"], "left")
    return _deduplicate_edges(
        joined.select("node", F.coalesce("least", "parent").alias("parent"))
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Attach each node and all of its parents to its minimum parent."""
    joined = salted_join(edges, _min_parents(edges), ["node"])
    return _deduplicate_edges(
        joined.selectExpr("if(parent = least, node, parent) AS node", "least AS parent")
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node that has a parent has exactly one edge."""
    endpoints = edges.selectExpr("stack(2, node, 1, parent, 0) AS (member, has_parent)")
    is_inner = F.expr("max(has_parent) = 1 AND count(*) > 1").alias("is_inner")
    return endpoints.groupBy("member").agg(is_inner).filter("is_inner").isEmpty()

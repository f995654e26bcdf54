"""Distributed connected components for graphs of any size.

Alternates the large-star and small-star steps of Kiveris et al., "Connected components in MapReduce and
beyond" (2014), until every component is a star centred on its minimum node. Adjacency lists are never
collected: minima use partial aggregation, and joins are salted. Every step is checkpointed.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, expr

from haulwatch.operators.joins import Lookup
from haulwatch.session import checkpoint


def connected_components(edges: DataFrame) -> DataFrame:
    """Given a two-column edge list, label each ``node`` with the minimum node of its ``component``.

    The output omits each component's minimum node, as well as nodes that have only self-loops.
    """
    edges = _canonicalize_edges(edges)
    while not _is_forest_of_stars(edges):
        edges = _small_star(_large_star(edges))
    return edges.toDF("node", "component")


def _canonicalize_edges(edges: DataFrame) -> DataFrame:
    pairs_df = edges.toDF("one", "other").filter("one != other")
    return checkpoint(
        pairs_df.selectExpr(
            "greatest(one, other) AS high", "least(one, other) AS low"
        ).distinct()
    )


def _get_min_neighbours(edges: DataFrame, join_key: str) -> Lookup:
    return Lookup(
        edges.groupBy("high").agg(F.min("low")).toDF(join_key, "least"), [join_key]
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    joined_df = _get_min_neighbours(edges, "low").join(
        edges, spread_by="high", how="left"
    )
    return _canonicalize_edges(joined_df.select("high", coalesce("least", "low")))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    joined_df = _get_min_neighbours(edges, "high").join(edges, spread_by="low")
    return _canonicalize_edges(
        joined_df.selectExpr("if(low = least, high, low)", "least")
    )


def _is_forest_of_stars(edges: DataFrame) -> bool:
    endpoints_df = edges.selectExpr(
        "stack(2, high, true, low, false) AS (node, is_high)"
    )
    return (
        endpoints_df.groupBy("node")
        .agg(expr("bool_or(is_high) AND count(*) > 1 AS is_inner"))
        .filter("is_inner")
        .isEmpty()
    )

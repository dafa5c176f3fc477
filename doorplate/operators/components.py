"""Connected components by alternating large-star and small-star steps.

Implements Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The edge count never grows,
and a chain of n nodes converges in about log n iterations.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from doorplate.operators.joins import lookup
from doorplate.session import materialize_sized


def find_component_roots(edges: DataFrame) -> DataFrame:
    """Map each ``node`` of the edges (``a``, ``b``) to ``root``, the smallest node in its component. Roots are omitted."""
    directed_edges = edges.filter("a <> b").selectExpr(
        "greatest(a, b) AS node", "least(a, b) AS root"
    )
    directed_edges = materialize_sized(directed_edges.distinct())
    while not _is_star_forest(directed_edges):
        directed_edges = materialize_sized(_small_star(_large_star(directed_edges)))
    return directed_edges


def _find_min_neighbours(directed_edges: DataFrame) -> DataFrame:
    return directed_edges.groupBy("node").agg(F.min("root").alias("lowest"))


def _large_star(directed_edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbours = _find_min_neighbours(directed_edges).withColumnRenamed(
        "node", "root"
    )
    return lookup(directed_edges, min_neighbours, ["root"]).selectExpr(
        "node", "coalesce(lowest, root) AS root"
    )


def _small_star(directed_edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    edges_with_min = lookup(
        directed_edges, _find_min_neighbours(directed_edges), ["node"], "inner"
    )
    return edges_with_min.selectExpr(
        "if(root = lowest, node, root) AS node", "lowest AS root"
    ).distinct()


def _is_star_forest(directed_edges: DataFrame) -> bool:
    endpoints = directed_edges.selectExpr(
        "stack(2, node, true, root, false) AS (node, is_leaf)"
    )
    return (
        endpoints.groupBy("node")
        .agg(F.expr("bool_or(is_leaf) AND count(*) > 1 AS open"))
        .filter("open")
        .isEmpty()
    )

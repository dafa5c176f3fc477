"""Union-find on DataFrames. A forest maps each ``node`` directly to ``root``, the smallest node in its component.

Roots and isolated nodes have no row. Each step applies its unions in parallel: every root is attached to its smallest
adjacent root, then paths are compressed by pointer jumping. Every two steps at least halve the number of roots that
still have edges.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from doorplate.llm.corpus import SizedFrame, materialize_with_count

Forest = SizedFrame | None

_POINTER_JUMPS_PER_ROUND = 4


def with_root(
    df: DataFrame, forest: Forest, node_col: str = "node", output_col: str = "root"
) -> DataFrame:
    """Add or replace ``output_col`` with the root of the node in ``node_col``."""
    if forest is None:
        return df.withColumn(output_col, F.col(node_col))
    joined = df.join(
        forest.join_side(f"node AS {node_col}", "root AS _root"), node_col, "left"
    )
    return joined.withColumn(output_col, F.coalesce("_root", node_col)).select(
        *dict.fromkeys([*df.columns, output_col])
    )


def union(
    edges: DataFrame | None, forest: Forest = None, max_edges: int | None = None
) -> Forest:
    """Merge the components of ``a`` and ``b`` for each edge. Return the forest, or None if no nodes are connected.

    ``max_edges`` is an optional upper bound on the number of edges, used only to size the tasks.
    """
    while edges is not None:
        forest, edges = union_step(edges, forest, max_edges)
    return forest


def union_step(
    edges: DataFrame, forest: Forest, max_edges: int | None = None
) -> tuple[Forest, DataFrame | None]:
    """Run one step and return the forest and the edges that may still cross components (None if none remain)."""
    cross_edges = materialize_with_count(
        _get_cross_component_edges(edges, forest), max_edges
    )
    if not cross_edges.size:
        return forest, None
    min_neighbors = cross_edges.rows.groupBy(F.col("a").alias("node")).agg(
        F.min("b").alias("root")
    )
    merged = root_updates = _compress_paths(
        materialize_with_count(min_neighbors, cross_edges.size)
    )
    if forest is not None:
        merged = materialize_with_count(
            with_root(forest.rows, root_updates, "root").unionByName(root_updates.rows),
            forest.size + root_updates.size,
        )
    return merged, cross_edges.rows if cross_edges.size > root_updates.size else None


def _get_cross_component_edges(edges: DataFrame, forest: Forest) -> DataFrame:
    root_edges = with_root(
        with_root(edges.select("a", "b"), forest, "a", "a"), forest, "b", "b"
    )
    return (
        root_edges.filter("a <> b")
        .selectExpr("greatest(a, b) AS a", "least(a, b) AS b")
        .distinct()
    )


def _compress_paths(parents: SizedFrame) -> SizedFrame:
    """Apply several pointer jumps per round until the last jump of a round changes no node's root."""
    while True:
        jumped, observation = parents.rows, Observation()
        for _ in range(_POINTER_JUMPS_PER_ROUND - 1):
            jumped = with_root(jumped, parents, "root")
        jumped = with_root(jumped, parents, "root", "next")
        jumped = jumped.observe(observation, F.expr("count_if(root <> next) AS moved"))
        parents = materialize_with_count(
            jumped.selectExpr("node", "next AS root"), parents.size
        )
        if not observation.get["moved"]:
            return parents

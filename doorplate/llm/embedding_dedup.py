"""Exact near-duplicate detection for embeddings, using dual-tree traversal of cover trees.

Identical unit vectors are deduplicated, sorted by locality and split into shards of bounded size, each indexed by a
cover tree. Spark builds a hierarchy of bounding balls over the shards and traverses it pairwise, pruning pairs that are
too far apart to contain a match. The remaining shard pairs are grouped into square tiles of bounded byte size. A tile
receives each tree it needs once, regardless of how many of its pairs use it, and returns link counts and a spanning
forest instead of pairs, so the output per tile is at most linear in the size of a dense cluster.

The result is exact for any input, but pruning depends on the data: vectors distributed uniformly over many dimensions
are nearly equidistant, in which case every pair of shards needs a matrix multiplication.

Each input row produces one output row. Vectors that are null, empty, zero, or contain a null or non-finite value have
no links, and vectors of different dimensions are never linked. Duplicate rows count as separate vectors and link to
each other. A null ``vec_id`` is never chosen as the id of a component, and other columns are ignored. The cosine
threshold is inclusive, and empty input produces empty output.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from doorplate.llm import cover_tree
from doorplate.llm.batches import to_list_array, lengths_to_offsets
from doorplate.llm.corpus import stored
from doorplate.llm.cover_tree import TOLERANCE, CoverTree
from doorplate.llm.union_find import union, with_root
from doorplate.operators.joins import lookup
from doorplate.operators.ordering import with_sequential_id
from doorplate.session import materialize

SHARD_SIZE = 4096
NUM_LANDMARKS = 1024
FAN_OUT = 16
TILE_BYTES = 64 << 20

_TILE_KEYS = ("dimensions", "tile_a", "tile_b")
_TREE_SCHEMA = (
    "dimensions int, shard bigint, node array<bigint>, copies array<bigint>, points array<double>, "
    "start array<bigint>, stop array<bigint>, radius array<double>, first_child array<bigint>, n_children array<bigint>"
)


def find_similar_vectors(
    vectors: DataFrame, min_cosine: float = 0.95, shard_size: int = SHARD_SIZE
) -> DataFrame:
    """Link rows whose ``embedding`` cosine similarity is at least ``min_cosine``, computed in double precision.

    Returns one row per input row with ``vec_id``, ``n_links`` (the number of other rows it links to), ``component_id``
    (the smallest id in its connected component) and ``kept`` (whether the row has that id).
    """
    normalized = _normalize_vectors(vectors)
    distinct_vectors = stored(
        normalized.filter("unit IS NOT NULL")
        .groupBy("node", "unit")
        .agg(F.count("*").alias("copies"))
    )
    trees = materialize(
        _assign_shards(distinct_vectors, shard_size)
        .groupBy("dimensions", "shard")
        .applyInArrow(_build_tree_row, _TREE_SCHEMA)
    )
    tile_assignments = assign_shards_to_tiles(
        stored(_find_candidate_shard_pairs(trees, min_cosine)), shard_size
    )
    tile_links = stored(_traverse_tiles(tile_assignments, trees, min_cosine))

    forest = union(tile_links.selectExpr("node AS a", "joins AS b"))
    nodes = with_root(
        tile_links.groupBy("node").agg((F.sum("partners") - 1).alias("n_links")), forest
    )
    linked = stored(lookup(normalized.drop("unit"), nodes, ["node"]))
    component_ids = (
        linked.filter("root IS NOT NULL")
        .groupBy("root")
        .agg(F.min("vec_id").alias("smallest"))
    )
    return lookup(linked, component_ids, ["root"]).selectExpr(
        "vec_id",
        "coalesce(n_links, 0L) AS n_links",
        "coalesce(smallest, vec_id) AS component_id",
        "coalesce(vec_id = coalesce(smallest, vec_id), false) AS kept",
    )


def _normalize_vectors(vectors: DataFrame) -> DataFrame:
    """Return ``vec_id``, the L2-normalized vector ``unit`` and its hash ``node``; both are null for invalid vectors."""
    max_abs_expr = "array_max(transform(given, x -> abs(coalesce(x, double('inf')))))"
    is_valid = "largest > 0 AND largest < double('inf')"
    return (
        vectors.selectExpr(
            "bigint(vec_id) AS vec_id", "cast(embedding AS array<double>) AS given"
        )
        .withColumn("largest", F.expr(max_abs_expr))
        .withColumn(
            "scaled",
            F.expr(f"if({is_valid}, transform(given, x -> x / largest), NULL)"),
        )
        .withColumn(
            "norm", F.expr("sqrt(aggregate(scaled, 0D, (total, x) -> total + x * x))")
        )
        .withColumn(
            "unit", F.expr("if(norm > 0, transform(scaled, x -> x / norm + 0D), NULL)")
        )
        .selectExpr(
            "inline(array(struct(vec_id, unit, if(unit IS NULL, NULL, xxhash64(unit)) AS node)))"
        )
    )


def _assign_shards(distinct_vectors: DataFrame, shard_size: int) -> DataFrame:
    """Add ``dimensions`` and ``shard``, sorting vectors by nearest landmark, with landmarks in cover tree order.

    The landmarks are a fixed-size sample. They affect pruning efficiency but never the result.
    """
    sample = (
        distinct_vectors.orderBy("node")
        .limit(NUM_LANDMARKS)
        .toArrow()["unit"]
        .combine_chunks()
    )
    landmarks_by_dim = {
        points.shape[1]: cover_tree.build_cover_tree(points)[0].points
        for _, points in _group_by_dimension(sample)
    }
    landmarks = distinct_vectors.sparkSession.sparkContext.broadcast(landmarks_by_dim)

    def find_nearest_landmark(unit_vectors: pa.Array) -> pa.Array:
        nearest = np.zeros(len(unit_vectors), np.int64)
        for mask, points in _group_by_dimension(unit_vectors):
            if points.shape[1] in landmarks.value:
                nearest[mask] = (points @ landmarks.value[points.shape[1]].T).argmax(
                    axis=1
                )
        return pa.array(nearest)

    sort_columns = {
        "dimensions": F.size("unit"),
        "landmark": F.arrow_udf(find_nearest_landmark, "bigint")("unit"),
    }
    ranked = with_sequential_id(
        stored(distinct_vectors.withColumns(sort_columns)),
        ["dimensions", "landmark", "unit"],
        "rank",
    )
    return ranked.withColumn("shard", F.expr(f"(rank - 1) DIV {shard_size}"))


def _group_by_dimension(
    unit_vectors: pa.ListArray,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield a row mask and the matrix of matching vectors for each distinct vector length."""
    lengths = unit_vectors.value_lengths().to_numpy()
    for length in np.unique(lengths):
        yield lengths == length, unit_vectors.filter(
            lengths == length
        ).flatten().to_numpy().reshape(-1, length)


def _build_tree_row(shard: pa.Table) -> pa.Table:
    shard = shard.sort_by("node")
    tree, order = cover_tree.build_cover_tree(
        shard["unit"].combine_chunks().flatten().to_numpy().reshape(len(shard), -1)
    )
    arrays = {
        name: shard[name].to_numpy()[order] for name in ("node", "copies")
    } | tree._asdict()
    keys = {name: shard[name][:1] for name in ("dimensions", "shard")}
    return pa.table(
        keys
        | {
            name: to_list_array(array.ravel(), [0, array.size])
            for name, array in arrays.items()
        }
    )


def _find_candidate_shard_pairs(trees: DataFrame, min_cosine: float) -> DataFrame:
    """Return the shard pairs ``a`` <= ``b`` that may contain a link, by traversing the bounding balls top-down."""

    def angle_expr(left: str, right: str) -> str:
        cosine = f"aggregate(zip_with({left}.centre, {right}.centre, (x, y) -> x * y), 0D, (total, x) -> total + x)"
        return f"acos(least(greatest({cosine}, -1D), 1D))"

    root_ball_exprs = ["slice(points, 1, dimensions) AS centre", "radius[0] AS radius"]
    balls = stored(trees.selectExpr("dimensions", "shard AS id", *root_ball_exprs))
    max_id = balls.agg(F.max("id")).first()[0]
    levels = []
    while max_id:
        parents = balls.groupBy("dimensions", F.expr(f"id DIV {FAN_OUT}").alias("id"))
        levels.append(
            stored(
                parents.agg(
                    F.expr(
                        "sort_array(collect_list(struct(id, centre, radius))) AS parts"
                    )
                )
            )
        )
        radius_expr = f"array_max(transform(parts, part -> {angle_expr('parts[0]', 'part')} + part.radius + {TOLERANCE}D))"
        balls = levels[-1].selectExpr(
            "dimensions", "id", "parts[0].centre AS centre", f"{radius_expr} AS radius"
        )
        max_id //= FAN_OUT

    pairs = balls.selectExpr("dimensions", "id AS a", "id AS b")
    for level in reversed(levels):
        for side in "ab":
            pairs = lookup(
                pairs,
                level.withColumnRenamed("id", side),
                ["dimensions", side],
                "inner",
            )
            pairs = pairs.withColumnRenamed("parts", f"parts_{side}")
        pairs = pairs.withColumn("a", F.explode("parts_a")).withColumn(
            "b", F.explode("parts_b")
        )
        is_candidate = f"{angle_expr('a', 'b')} - a.radius - b.radius <= {np.arccos(min_cosine) + TOLERANCE}D"
        pairs = pairs.filter(f"a.id <= b.id AND {is_candidate}").selectExpr(
            "dimensions", "a.id AS a", "b.id AS b"
        )
    return pairs


def assign_shards_to_tiles(
    pairs: DataFrame, shard_size: int, tile_bytes: int = TILE_BYTES
) -> DataFrame:
    """Return one row per tile and required ``shard``, with the shards to compare it to in that tile as ``against``.

    A tile holds at most ``tile_bytes`` of points, unless two shards alone exceed that limit. Small inputs use smaller
    tiles, roughly one per core.
    """
    tiles_per_side = math.ceil(
        math.sqrt(2 * pairs.sparkSession.sparkContext.defaultParallelism)
    )
    balanced_width = (
        pairs.agg(F.zeroifnull(F.max("b"))).first()[0] // tiles_per_side + 1
    )
    tile_width_expr = f"greatest(least({tile_bytes}L DIV ({2 * 8 * shard_size}L * dimensions), {balanced_width}), 1)"
    tiled_pairs = pairs.selectExpr(
        "*", *(f"{shard} DIV {tile_width_expr} AS tile_{shard}" for shard in "ab")
    )
    required_shards = tiled_pairs.withColumn(
        "shard", F.explode(F.array_distinct(F.array("a", "b")))
    )
    return required_shards.groupBy(*_TILE_KEYS, "shard").agg(
        F.expr("collect_list(if(shard = a, b, NULL)) AS against")
    )


def _traverse_tiles(
    tile_assignments: DataFrame, trees: DataFrame, min_cosine: float
) -> DataFrame:
    """Return one row per tile and linked ``node``.

    ``partners`` is the node's match count, including the self-match, and ``joins`` is its component's root in the tile.
    """

    def traverse_tile(tile: pa.Table) -> pa.Table:
        def get_arrays(name: str) -> list[np.ndarray]:
            return [cell.values.to_numpy() for cell in tile[name]]

        num_dims = tile["dimensions"][0].as_py()
        shard_trees = [
            CoverTree(points.reshape(-1, num_dims), *rest)
            for points, *rest in zip(*map(get_arrays, CoverTree._fields))
        ]
        nodes = np.concatenate(get_arrays("node"))
        duplicate_counts = np.concatenate(get_arrays("copies"))
        node_indices = np.split(
            np.arange(len(nodes)),
            lengths_to_offsets(np.array([len(tree.points) for tree in shard_trees]))[
                1:-1
            ],
        )
        row_by_shard = {
            shard: row for row, shard in enumerate(tile["shard"].to_pylist())
        }
        match_counts = np.zeros(len(nodes), np.int64)
        roots = np.arange(len(nodes))
        for a, paired_shards in enumerate(tile["against"].to_pylist()):
            for b in map(row_by_shard.get, paired_shards):
                pair_indices = np.concatenate([node_indices[a], node_indices[b]])
                counts, pair_roots = cover_tree.summarise_links(
                    shard_trees[a],
                    shard_trees[b],
                    duplicate_counts[pair_indices],
                    min_cosine,
                )
                roots = cover_tree.union_components(
                    roots, pair_indices, pair_indices[pair_roots]
                )
                if a == b:
                    match_counts[node_indices[a]] += np.maximum(
                        counts, duplicate_counts[pair_indices]
                    )[: len(node_indices[a])]
                else:
                    match_counts[pair_indices] += counts
        linked = np.flatnonzero(match_counts)
        return pa.table(
            {
                "node": nodes[linked],
                "partners": match_counts[linked],
                "joins": nodes[roots[linked]],
            }
        )

    tiles = tile_assignments.join(trees.hint("merge"), ["dimensions", "shard"]).groupBy(
        *_TILE_KEYS
    )
    return tiles.applyInArrow(
        traverse_tile, "node bigint, partners bigint, joins bigint"
    )

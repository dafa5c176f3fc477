from collections import Counter
from itertools import combinations_with_replacement

import numpy as np
import pyarrow as pa
import pytest

from doorplate.llm import cover_tree, embedding_dedup
from doorplate.session import create_small_dataframe
from tests.llm.support import (
    collect_sorted,
    sort_rows,
    brute_force_component_roots,
    min_component_ids,
)


def generate_clustered_vectors(seed, count, dimensions, clusters=12):
    """Generate unit vectors in clusters ranging from much tighter to much looser than the similarity threshold."""
    rng = np.random.default_rng(seed)
    cluster_ids = rng.integers(clusters, size=count)
    noise = np.geomspace(1e-9, 1, clusters)[cluster_ids, None] ** 0.25 * rng.normal(
        size=(count, dimensions)
    )
    points = rng.normal(size=(clusters, dimensions))[cluster_ids] + noise
    return points / np.linalg.norm(points, axis=1)[:, None]


@pytest.mark.parametrize("dimensions", [1, 2, 5, 64])
def test_cover_tree_satisfies_nesting_separation_and_covering_invariants(dimensions):
    tree, order = cover_tree.build_cover_tree(
        points := generate_clustered_vectors(0, 300, dimensions)
    )
    assert sorted(order) == list(range(300)) and np.array_equal(
        tree.points, points[order]
    )
    for node in np.flatnonzero(tree.radius > 1e-4):
        children = tree.first_child[node] + np.arange(tree.n_children[node])
        assert [*tree.start[children], tree.stop[node]] == [
            tree.start[node],
            *tree.stop[children],
        ]
        scale = np.pi / 2 ** (np.floor(np.log2(np.pi / tree.radius[node])) + 1)
        centres = tree.points[tree.start[children]]
        assert tree.radius[children].max() <= scale + cover_tree.TOLERANCE
        assert (centres @ centres.T)[np.triu_indices(len(children), 1)].max() < np.cos(
            scale
        )


@pytest.mark.parametrize("min_cosine", [-0.5, 0.5, 0.95, 0.999])
@pytest.mark.parametrize("dimensions", [1, 2, 5, 64])
def test_dual_tree_traversal_matches_brute_force(dimensions, min_cosine):
    points = generate_clustered_vectors(dimensions, 500, dimensions)
    (left, _), (right, _) = cover_tree.build_cover_tree(
        points[:200]
    ), cover_tree.build_cover_tree(points[200:])
    match_counts = np.zeros((200, 300), int)
    for nodes in cover_tree.find_linked_node_pairs(left, right, min_cosine):
        for a, b in zip(*nodes):
            match_counts[
                left.start[a] : left.stop[a], right.start[b] : right.stop[b]
            ] += 1
    assert np.array_equal(match_counts, left.points @ right.points.T >= min_cosine)


def test_tight_cluster_yields_single_node_pair():
    tree, _ = cover_tree.build_cover_tree(
        generate_clustered_vectors(0, 2000, 64, clusters=1)
    )
    assert [len(a) for a, _ in cover_tree.find_linked_node_pairs(tree, tree, 0.95)] == [
        1
    ]


def test_cosine_threshold_is_inclusive():
    def is_linked(cosine):
        left, right = (
            cover_tree.build_cover_tree(np.array([point]))[0]
            for point in ([1, 0.0], [cosine, np.sqrt(1 - cosine**2)])
        )
        return bool(list(cover_tree.find_linked_node_pairs(left, right, 0.95)))

    assert is_linked(0.95) and not is_linked(np.nextafter(0.95, 0))


def vectors(spark, ids, embeddings):
    columns = {
        "vec_id": pa.array(ids, pa.int64()),
        "embedding": pa.array(embeddings, pa.list_(pa.float64())),
    }
    conflicting_columns = {
        name: pa.array(["mine"] * len(ids), pa.string())
        for name in ("node", "unit", "kept", "rank")
    }
    return spark.createDataFrame(pa.table(columns | conflicting_columns))


def test_links_and_components_match_brute_force_across_shards(spark):
    valid_vectors = [
        *generate_clustered_vectors(1, 300, 4).tolist(),
        *generate_clustered_vectors(2, 60, 16).tolist(),
    ]
    valid_vectors += [valid_vectors[0]] * 30 + [
        [3 * x for x in valid_vectors[1]],
        [1.0, -0.0],
        [2.0, 0.0],
    ]
    invalid_vectors = [
        None,
        None,
        [],
        [0.0] * 4,
        [0.0] * 4,
        [1.0, None],
        [1.0, float("nan")],
        [float("-inf"), 1.0],
    ]
    ids = [*range(1000, 1000 - len(valid_vectors) - len(invalid_vectors), -1)]
    ids[5], ids[-1], ids[361] = None, None, ids[360]
    unit_vectors = [
        np.array(vector) / np.linalg.norm(vector) for vector in valid_vectors
    ]

    def is_linked(a, b):
        return (
            a != b
            and max(a, b) < len(unit_vectors)
            and len(unit_vectors[a]) == len(unit_vectors[b])
            and unit_vectors[a] @ unit_vectors[b] >= 0.95
        )

    components = min_component_ids(
        ids, brute_force_component_roots(len(ids), is_linked)
    )
    expected = [
        (
            vec_id,
            sum(bool(is_linked(a, b)) for b in range(len(ids))),
            component,
            vec_id == component and bool(vec_id),
        )
        for a, (vec_id, component) in enumerate(zip(ids, components))
    ]
    result_df = embedding_dedup.find_similar_vectors(
        vectors(spark, ids, valid_vectors + invalid_vectors), shard_size=16
    )
    assert collect_sorted(result_df) == sort_rows(expected)


def test_tiles_cover_each_shard_pair_once_and_reuse_trees(spark):
    pairs = list(combinations_with_replacement(range(120), 2))
    pairs_df = create_small_dataframe(
        spark, [(64, a, b) for a, b in pairs], "dimensions int, a bigint, b bigint"
    )
    eight_shards_bytes = 8 * 100 * 64 * 8
    rows = embedding_dedup.assign_shards_to_tiles(
        pairs_df, 100, eight_shards_bytes
    ).collect()
    assignments = {(row.tile_a, row.tile_b, row.shard) for row in rows}
    assert sorted((row.shard, b) for row in rows for b in row.against) == pairs
    assert all(
        (row.tile_a, row.tile_b, b) in assignments for row in rows for b in row.against
    )
    assert max(Counter((row.tile_a, row.tile_b) for row in rows).values()) == 8
    assert len(rows) == 120 * 120 // 4


def test_empty_input_returns_no_rows(spark):
    assert (
        collect_sorted(embedding_dedup.find_similar_vectors(vectors(spark, [], [])))
        == []
    )

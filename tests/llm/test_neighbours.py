import dataclasses
import math

import numpy as np
import pyarrow as pa
import pytest

from doorplate.llm import kmeans_tree, neighbours
from doorplate.llm.neighbours import SearchSettings
from tests.llm.support import collect_sorted, sort_rows

SMALL_SEARCH_SETTINGS = SearchSettings(
    leaf_points=12,
    sample_rows=1000,
    calibration_queries=100,
    block_rows=300,
    lot_queries=60,
)


def make_embeddings_df(spark, rows):
    """Build a DataFrame from (id, vector) pairs, with extra columns to test for name collisions."""
    ids = [vec_id for vec_id, _ in rows]
    vectors = [vector for _, vector in rows]
    columns = {
        "vec_id": pa.array(ids, pa.int64()),
        "embedding": pa.array(vectors, pa.list_(pa.float32())),
    }
    conflicting_columns = {
        name: pa.array([name] * len(ids), pa.string())
        for name in ("vector", "leaf", "rank", "score", "a.b")
    }
    return spark.createDataFrame(pa.table(columns | conflicting_columns))


def brute_force_neighbours(points):
    """Return the top 20 (id, score) pairs for each query id."""
    points, top_k = points.astype(float), {}
    for query in range(0, len(points), 20):
        scores = np.cumsum(points * points[query], axis=1)[:, -1]
        top_k[query] = [
            (n, scores[n])
            for n in np.argsort(-scores, kind="stable")[:21].tolist()
            if n != query
        ][:20]
    return top_k


def generate_points(kind):
    rng = np.random.default_rng(0)
    points = rng.normal(size=(4000, 24))
    if kind == "clustered":
        points = points / 8 + rng.normal(size=(60, 24))[rng.integers(60, size=4000)]
    if kind == "uneven":
        points *= rng.lognormal(size=(4000, 1))
        points[::3] = points[0] * 3
    return points.astype(np.float32)


@pytest.mark.parametrize("kind", ["spread", "clustered", "uneven"])
def test_calibrated_search_meets_target_recall_with_exact_scores(spark, kind):
    points = generate_points(kind)
    embeddings_df = make_embeddings_df(spark, list(enumerate(points)))
    ground_truth = brute_force_neighbours(points)
    index = neighbours.build_index(
        neighbours.select_valid_vectors(embeddings_df), SMALL_SEARCH_SETTINGS
    )
    queries_df = neighbours.select_valid_vectors(
        embeddings_df.filter("vec_id % 20 = 0")
    )
    n_probes, recall = neighbours.calibrate(index, queries_df, SMALL_SEARCH_SETTINGS)
    actual = sorted(
        collect_sorted(
            neighbours.search(index, queries_df, n_probes, SMALL_SEARCH_SETTINGS)
        )
    )

    assert (
        index.leaf_rows.sum() == len(points) and recall >= SMALL_SEARCH_SETTINGS.recall
    )
    assert [row[:2] for row in actual] == [
        (query, rank) for query in ground_truth for rank in range(1, 21)
    ]
    assert actual == sorted(actual, key=lambda row: (row[0], -row[3], row[2]))
    assert (
        np.mean(
            [
                (vec_id, score) in ground_truth[query]
                for query, _, vec_id, score in actual
            ]
        )
        >= 0.93
    )
    assert n_probes < len(index.leaf_rows) * (0.15 if kind == "clustered" else 1)


def test_full_recall_returns_exact_neighbours_including_ties(spark):
    points = generate_points("uneven")[:1500]
    embeddings_df = make_embeddings_df(spark, list(enumerate(points))[::-1])
    settings = dataclasses.replace(SMALL_SEARCH_SETTINGS, recall=1)
    result_df = neighbours.find_nearest_neighbours(
        embeddings_df, embeddings_df.filter("vec_id % 20 = 0"), settings
    )
    ground_truth = brute_force_neighbours(points).items()
    assert sorted(collect_sorted(result_df)) == [
        (n, rank, *pair, 1)
        for n, top_k in ground_truth
        for rank, pair in enumerate(top_k, 1)
    ]


def test_ignores_invalid_rows_and_returns_all_candidates_when_fewer_than_k(spark):
    invalid_vectors = [None, [], [0, 0], [1, None], [1, math.nan], [math.inf, 1]]
    rows = [
        (0, [1, 2]),
        (0, [1, 2]),
        (1, [-1, -1]),
        (2, [3]),
        (3, [1, 1, 9]),
        (None, [5, 5]),
    ]
    embeddings_df = make_embeddings_df(
        spark, rows + [(20 * n, vector) for n, vector in enumerate(invalid_vectors, 1)]
    )
    result_df = neighbours.find_nearest_neighbours(
        embeddings_df, embeddings_df.filter("vec_id % 20 = 0")
    ).drop("calibrated_recall")
    assert result_df.dtypes == [
        ("query_id", "bigint"),
        ("rank", "int"),
        ("vec_id", "bigint"),
        ("score", "double"),
    ]
    assert collect_sorted(result_df) == sort_rows(
        [(0, 1, 2, 3.0), (0, 2, 3, 3.0), (0, 3, 1, -3.0)]
    )


@pytest.mark.parametrize("rows", [[], [(0, [1.0])], [(1, [1.0]), (2, [2.0])]])
def test_returns_no_rows_without_queries_or_candidates(spark, rows):
    embeddings_df = make_embeddings_df(spark, rows)
    assert (
        collect_sorted(
            neighbours.find_nearest_neighbours(
                embeddings_df, embeddings_df.filter("vec_id % 20 = 0")
            )
        )
        == []
    )


def test_traversal_visits_each_leaf_once_and_duplicates_share_a_leaf():
    points = generate_points("uneven").astype(float)
    tree = kmeans_tree.fit(points, branching=4, leaf_points=20)
    leaves, _ = tree.descend(points)
    assert sorted(tree.best_bins(points[1])) == list(range(len(tree.leaf_numbers)))
    assert len(set(leaves[::3])) == 1 and len(set(leaves)) > 100

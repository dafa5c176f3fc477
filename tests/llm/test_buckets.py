import random

import pyarrow as pa
import pytest

from doorplate.llm import buckets, corpus
from doorplate.llm.buckets import Shingling, similar_components
from doorplate.llm.union_find import union
from doorplate.session import create_small_dataframe, tuned
from tests.llm.support import (
    collect_sorted,
    sort_rows,
    max_codegen_method_size,
    brute_force_component_roots,
)

# In these tests, the text column already holds each node's shingle set.
IDENTITY_SHINGLING = Shingling(lambda shingles: shingles)


def roots_to_forest(roots):
    return sort_rows((node, root) for node, root in enumerate(roots) if node != root)


@pytest.mark.parametrize("broadcast_rows", [0, corpus.BROADCAST_ROWS])
def test_incremental_union_merges_long_chains_and_stars(
    spark, monkeypatch, broadcast_rows
):
    monkeypatch.setattr(corpus, "BROADCAST_ROWS", broadcast_rows)
    shuffled = random.Random(0).sample(range(100, 160), 60)
    edges = [
        *zip(range(40), range(1, 41)),
        *zip(shuffled, shuffled[1:]),
        *((99, n) for n in range(50, 100)),
        (3, 2),
    ]
    forest = None
    for edge_batch in (edges[::3], edges):
        forest = union(
            create_small_dataframe(spark, edge_batch, "a bigint, b bigint"), forest
        )
    roots = brute_force_component_roots(
        160, lambda a, b: (a, b) in edges or (b, a) in edges
    )
    assert collect_sorted(forest.rows) == roots_to_forest(roots)


@pytest.mark.parametrize(
    ("from_rows", "files"),
    [(None, 8), (0, 1), (2 * corpus.ROWS_PER_TASK, 3), (10**12, 8)],
)
def test_materialize_scales_file_count_with_size_and_preserves_rows(
    spark, from_rows, files
):
    table = corpus.materialize_with_count(spark.range(0, 80, 1, 8), from_rows)
    assert (len(table.rows.inputFiles()), table.size, table.rows.count()) == (
        files,
        80,
        80,
    )


def cluster_single_bucket(spark, sets):
    """Cluster the sets at a similarity threshold of 0.8 and return the forest rows and the candidate pair count."""
    df = spark.createDataFrame(
        pa.table(
            {"node": range(len(sets)), "text": [list(shingles) for shingles in sets]}
        )
    )
    pair_counts = []

    def count_pairs(pairs, texts):
        pair_counts.append(pairs.count())
        return pairs

    memberships = df.selectExpr("node", "0L AS bucket")
    forest = similar_components(
        memberships,
        lambda nodes: df.join(nodes.rows, "node"),
        IDENTITY_SHINGLING,
        0.8,
        count_pairs,
    )
    return collect_sorted(forest.rows), sum(pair_counts)


def test_unprunable_bucket_matches_brute_force(spark):
    sets = [set(random.Random(n).sample(range(18), 10)) for n in range(120)]
    roots = brute_force_component_roots(
        len(sets), lambda a, b: len(sets[a] & sets[b]) >= 9
    )
    assert 0 < len(roots_to_forest(roots)) < 60 and cluster_single_bucket(spark, sets)[
        0
    ] == roots_to_forest(roots)


def test_large_bucket_of_near_duplicates_and_partial_overlaps_avoids_pair_explosion(
    spark,
):
    def make_shingles(node, num_unique):
        return [*range(40), *range(100 * node + 100, 100 * node + 100 + num_unique)]

    partial_overlaps = [make_shingles(node, 11) for node in range(3000)]
    near_duplicates = [make_shingles(node, 8) for node in range(3000, 6000)]
    forest, pair_count = cluster_single_bucket(
        spark, [*partial_overlaps, *near_duplicates, make_shingles(6000, 0)]
    )
    assert (
        forest == sort_rows((node, 3000) for node in range(3001, 6001))
        and pair_count <= 2 * 6000
    )


def test_pairs_sharing_multiple_buckets_are_compared_once(spark):
    df = spark.createDataFrame(
        pa.table({"node": range(4), "text": [[1], [2], [3], [3]]})
    )
    memberships = create_small_dataframe(
        spark,
        [(0, 0), (1, 0), (2, 0), (3, 0), (1, 1), (2, 1)],
        "node bigint, bucket bigint",
    )
    compared = []

    def record_pairs(pairs, texts):
        compared.extend(collect_sorted(pairs))
        return pairs

    forest = similar_components(
        memberships,
        lambda nodes: df.join(nodes.rows, "node"),
        IDENTITY_SHINGLING,
        0.8,
        record_pairs,
    )
    assert collect_sorted(forest.rows) == [(3, 2)] and sorted(compared) == [
        (a, b) for a in range(4) for b in range(a)
    ]


def test_texts_in_resolved_bucket_are_not_reread(spark):
    sets = [[*range(20), 100 + node] for node in range(50)] + [[200], [300], [300]]
    df = spark.createDataFrame(pa.table({"node": range(len(sets)), "text": sets}))
    text_counts = []

    def count_texts(pairs, texts):
        text_counts.append(texts.count())
        return pairs

    memberships = df.selectExpr("node", "node DIV 50 AS bucket")
    forest = similar_components(
        memberships,
        lambda nodes: df.join(nodes.rows, "node"),
        IDENTITY_SHINGLING,
        0.8,
        count_texts,
    )
    assert collect_sorted(forest.rows) == roots_to_forest(
        [0] * 50 + [50, 51, 51]
    ) and text_counts == [53, 2]


def test_profile_counts_and_bitmaps_reflect_shingles_shared_across_components(
    spark, monkeypatch
):
    monkeypatch.setattr(corpus, "BROADCAST_ROWS", 0)
    sets = [[1, 2, 70, 4097, 8], [1, 2, 8, 9, 9], [1, 2, 70, 4097, -5], [50, 51]]
    texts = spark.createDataFrame(pa.table({"node": range(4), "text": sets}))
    members = create_small_dataframe(
        spark, [(0, 0), (1, 0), (2, 2), (3, 3)], "node bigint, root bigint"
    )
    profiles = buckets._with_profiles(members, 4, texts, IDENTITY_SHINGLING)
    padding = [0] * (buckets.BITMAP_WORDS - 2)
    expected = [
        (0, 5, 1, [4, 64, *padding]),
        (1, 4, 2, [6, 0, *padding]),
        (2, 5, 1, [4, 64, *padding]),
    ]
    assert collect_sorted(profiles, "node", "n", "own", "bitmap") == expected


def test_bitmap_comparison_codegen_stays_within_jit_limit(spark):
    schema = "bucket long, node long, root long, size long, n int, own int, bitmap array<long>, is_pivot boolean"
    members = corpus.stored(
        create_small_dataframe(
            spark, [(0, 0, 0, 1, 2, 1, [0] * buckets.BITMAP_WORDS, True)], schema
        )
    )
    with tuned(
        spark, buckets._CODEGEN_CONF | {"spark.sql.autoBroadcastJoinThreshold": "-1"}
    ):
        assert (
            max_codegen_method_size(buckets._generate_pivot_pairs(members, 0.8)) <= 8000
        )

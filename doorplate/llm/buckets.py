"""Connected components of similar texts, computed from MinHash LSH buckets.

The result is the same as verifying every pair in every bucket, but buckets are not expanded into all pairs. Instead,
a bucket's members are compared with a *pivot*, which is then removed, and the bucket is closed once the remaining
members are in one component. One pivot resolves a group of near-duplicates of any size. If a large bucket stays open,
e.g. when many texts quote the same passage, members are pruned if too many of their shingles are unique to their
component for them to reach the threshold. The number of pivots grows geometrically for the remaining members, so no
bucket is truncated and the number of passes is logarithmic.

A text just below the threshold for a large group of near-duplicates may still match any one of them, so it must be
compared with every member of its buckets. These comparisons are partitioned into tiles and filtered by an exact
bitmap bound, without materializing the pairs.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from doorplate.llm.corpus import SizedFrame, materialize_with_count, stored
from doorplate.llm.union_find import Forest, union, union_step, with_root
from doorplate.operators.joins import lookup
from doorplate.session import with_optimizer_barrier, tuned

GROWTH_FACTOR = 16
TILE_SIZE = 1024
BITMAP_WORDS = 64

_PROFILE_FIELDS = {"n": "int", "own": "int", "bitmap": "array<bigint>"}

# Bitmaps are compared in generated code, one column per word. The JVM does not JIT-compile methods over 8,000 bytes.
_CODEGEN_CONF = {
    "spark.sql.codegen.hugeMethodLimit": "8000",
    "spark.sql.codegen.maxFields": str(3 * BITMAP_WORDS),
}

# Aggregate shingles one pair at a time rather than for all pairs in a task at once, and keep tasks small.
_PAIRWISE_CONF = {
    "spark.sql.execution.useObjectHashAggregateExec": "false",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8m",
}


class Shingling(NamedTuple):
    """Shingling strategy. ``shingles`` builds an expression for a text's shingle hashes, which may contain duplicates.

    ``jaccard`` optionally computes the similarity of two texts directly; otherwise their shingle arrays are compared.
    ``of_pairs`` is an optional faster way to build those arrays: it maps a DataFrame of distinct pairs ``a`` and ``b``
    with ``text_a`` and ``text_b`` to one with ``of_a`` and ``of_b``.
    """

    shingles: Callable[[Column], Column]
    jaccard: Callable[[Column, Column], Column] | None = None
    of_pairs: Callable[[DataFrame], DataFrame] | None = None


def similar_components(
    memberships: DataFrame,
    texts_of: Callable[[SizedFrame], DataFrame],
    shingling: Shingling,
    threshold: float,
    screen: Callable[[DataFrame, DataFrame], DataFrame] = lambda pairs, texts: pairs,
) -> Forest:
    """Return a union-find forest connecting nodes that share a bucket and have similarity of at least ``threshold``.

    ``memberships`` has columns ``bucket`` and ``node``. ``texts_of`` adds ``text`` to a table of nodes and is called
    only for nodes that share a bucket. ``screen`` can filter pairs (``a``, ``b``) before their texts are compared,
    using any extra columns from ``texts_of``. Each pass reads only the texts of buckets that are still open.
    """
    shared_buckets = memberships.groupBy("bucket").agg(
        F.min("node").alias("pivot"), F.max("node").alias("last")
    )
    shared_buckets = materialize_with_count(
        shared_buckets.filter("pivot < last").drop("last")
    )
    non_pivots = materialize_with_count(
        shared_buckets.matching(memberships, "bucket")
        .filter("node <> pivot")
        .distinct()
    )
    nodes = non_pivots.rows.select(
        F.explode(F.array("node", "pivot")).alias("node")
    ).distinct()
    texts = stored(texts_of(materialize_with_count(nodes, 2 * non_pivots.size)))

    forest = None
    pending_edges = None
    pairs = non_pivots.rows.selectExpr("node AS a", "pivot AS b")
    num_pivots = 1
    members = non_pivots.rows.withColumns(
        {name: F.lit(None).cast(dtype) for name, dtype in _PROFILE_FIELDS.items()}
    )
    member_count = non_pivots.size
    pair_count = 0
    seen_pairs = None
    while True:
        # Two texts often share several buckets, so the same pair can reappear in a later pass.
        new_pairs = (
            pairs.distinct()
            if seen_pairs is None
            else pairs.distinct().join(seen_pairs, ["a", "b"], "left_anti")
        )
        with tuned(pairs.sparkSession, _CODEGEN_CONF):
            candidates = materialize_with_count(
                screen(new_pairs, texts), member_count * num_pivots
            )
        seen_pairs = (
            candidates.rows
            if seen_pairs is None
            else seen_pairs.unionByName(candidates.rows)
        )
        pair_count += candidates.size
        edges = _verify_candidates(candidates, texts, shingling, threshold).select(
            "a", "b"
        )
        edges = edges if pending_edges is None else edges.unionByName(pending_edges)
        # One union-find step closes nearly as many buckets as a full run; unmerged edges carry over to the next pass.
        with tuned(pairs.sparkSession, _PAIRWISE_CONF):
            forest, pending_edges = union_step(edges, forest, pair_count)
        rooted_members = with_root(
            members.select("bucket", "node", *_PROFILE_FIELDS), forest
        )
        bucket_sizes = rooted_members.groupBy("bucket").agg(
            F.expr("if(min(root) < max(root), count(*), 0) AS size")
        )
        if not (
            open_buckets := materialize_with_count(
                bucket_sizes.filter("size > 0"), member_count
            )
        ).size:
            return union(pending_edges, forest, pair_count)
        open_members = materialize_with_count(
            rooted_members.join(open_buckets.join_side(), "bucket"), member_count
        )
        rooted_members, member_count = open_members
        texts = stored(open_members.matching(texts, "node", "left_semi"))
        is_large_bucket = F.col("size") > GROWTH_FACTOR * num_pivots
        flagged_members = rooted_members.filter(~is_large_bucket).withColumn(
            "is_pivot", F.lit(True)
        )
        if not (large_buckets := rooted_members.filter(is_large_bucket)).isEmpty():
            # Profiles stay valid as components merge. Recomputing tightens their bounds, which helps very large buckets.
            if num_pivots == 1 or GROWTH_FACTOR * num_pivots > TILE_SIZE:
                large_buckets = _with_profiles(
                    large_buckets, member_count, texts, shingling
                )
            flagged_members = flagged_members.unionByName(
                _select_candidates(large_buckets, member_count, threshold, num_pivots)
            )
        pairs = _generate_pivot_pairs(flagged_members, threshold)
        members = flagged_members.filter("NOT is_pivot")
        num_pivots = GROWTH_FACTOR * num_pivots


def _verify_candidates(
    candidates: SizedFrame, texts: DataFrame, shingling: Shingling, threshold: float
) -> DataFrame:
    # Join the pivot side first, so that the comparisons end up partitioned by the non-pivot side.
    pairs = candidates.rows
    for side in "ba":
        pairs = pairs.join(
            texts.selectExpr(f"node AS {side}", f"text AS text_{side}").hint("merge"),
            side,
        )
    if shingling.jaccard:
        return pairs.filter(
            shingling.jaccard(F.col("text_a"), F.col("text_b")) >= threshold
        )
    shingle_cols = (
        shingling.shingles(F.col(f"text_{side}")).alias(f"of_{side}") for side in "ab"
    )
    shingled = (
        shingling.of_pairs(pairs)
        if shingling.of_pairs
        else pairs.select("a", "b", *shingle_cols)
    )
    # The generator ensures each array is built once and the two are compared in generated code, without boxing.
    with_union_size = with_optimizer_barrier(shingled, "a", "b").withColumn(
        "either", F.expr("explode(array(size(array_union(of_a, of_b))))")
    )
    # The union size bounds the intersection size, so only intersect pairs that could reach the threshold.
    passes_bound = F.expr("(size(of_a) - either + size(of_b)) / either") >= threshold
    return with_union_size.filter(
        passes_bound
        & (F.expr("size(array_intersect(of_a, of_b)) / either") >= threshold)
    )


def _with_profiles(
    members: DataFrame, max_rows: int, texts: DataFrame, shingling: Shingling
) -> DataFrame:
    """Return the members that share a shingle with another component, with their profile columns.

    ``n`` counts a node's distinct shingles and ``own`` counts those unique to its component. Every other shingle
    toggles one bit of ``bitmap``, so the Hamming distance between two bitmaps is a lower bound on the number of such
    shingles in which the nodes differ.
    """
    nodes = texts.join(
        materialize_with_count(
            members.select("node", "root").distinct(), max_rows
        ).join_side(),
        "node",
    )
    shingle_sets = stored(
        nodes.select(
            "node",
            "root",
            F.array_distinct(shingling.shingles(F.col("text"))).alias("shingles"),
        )
    )
    # Compute the size in a separate step so that the whole array is not carried along with each exploded row.
    with_counts = shingle_sets.withColumn("n", F.size("shingles"))
    shingles = with_counts.select(
        "node", "root", "n", F.explode("shingles").alias("shingle")
    )
    unique_shingles = materialize_with_count(
        shingles.groupBy("shingle")
        .agg(F.expr("min(root) = max(root) AS is_own"))
        .filter("is_own")
    )
    # Members of a bucket share most of their shingles. Toggle the bits for all shingles without a join, then join only
    # the few component-unique shingles to toggle theirs back.
    reversals = unique_shingles.matching(shingles, "shingle", "left_semi").withColumn(
        "shared", F.lit(-1)
    )
    bit_flips = shingles.withColumn("shared", F.lit(1)).unionByName(reversals)
    bitmap_words = bit_flips.groupBy(
        "node",
        "n",
        F.expr(f"int(pmod(shiftright(shingle, 6), {BITMAP_WORDS})) AS word"),
    ).agg(
        F.expr("bit_xor(shiftleft(1L, int(shingle & 63))) AS bits"),
        F.sum("shared").alias("shared"),
    )
    by_node = bitmap_words.repartition("node").groupBy("node", "n")
    profiles = by_node.agg(
        F.expr("int(n - sum(shared)) AS own"),
        F.array(
            *(
                F.expr(f"bit_or(if(word = {word}, bits, 0L))")
                for word in range(BITMAP_WORDS)
            )
        ).alias("bitmap"),
    ).filter("own < n")
    return members.drop(*_PROFILE_FIELDS).join(
        stored(profiles, max_rows * BITMAP_WORDS), "node"
    )


def _select_candidates(
    members: DataFrame, max_rows: int, threshold: float, num_pivots: int
) -> DataFrame:
    """Return the members that can still match another component, with an ``is_pivot`` flag.

    The pivots are each bucket's member with the lowest ``own`` count, plus a hash-based sample. A node shares at most
    ``n - own`` shingles with another component's node, and their union has at least ``n`` plus that node's ``own``.
    """
    representatives = materialize_with_count(
        members.groupBy("bucket").agg(F.min(F.struct("own", "node")).alias("typical")),
        max_rows,
    )
    candidates = members.join(representatives.join_side(), "bucket").filter(
        F.expr("(n - own) / (n + typical.own)") >= threshold
    )
    is_sampled = f"pmod(xxhash64(node, {num_pivots}L), {2**40}) / {2**40} * size < {num_pivots - 1}"
    is_pivot = F.expr(f"node = typical.node OR {is_sampled}")
    return stored(candidates.withColumn("is_pivot", is_pivot).drop("typical"), max_rows)


def _generate_pivot_pairs(members: DataFrame, threshold: float) -> DataFrame:
    """Pair each pivot with its bucket's members from other components, unless their profiles rule out a match."""
    unpacked = (
        F.expr(f"coalesce(get(bitmap, {word}), 0L)") for word in range(BITMAP_WORDS)
    )
    # Spark extracts a repeated subexpression into its own method, keeping the other methods small enough to JIT-compile.
    word_cols = {
        f"word_{word}": bits.bitwiseOR(bits) for word, bits in enumerate(unpacked)
    }
    hamming_distance = _balanced_sum_expr(
        [f"bit_count({word} ^ pivot_{word})" for word in word_cols]
    )
    overlap_bounds = [
        "least(n - own, pivot_n - pivot_own)",
        f"(n - own + pivot_n - pivot_own - {hamming_distance}) / 2",
    ]
    min_overlap = f"(n + pivot_n) * {threshold / (1 + threshold) - 1e-12!r}D"
    # Either all members of a bucket have a profile or none do.
    profiled = members.filter("own IS NOT NULL").withColumns(word_cols)
    filtered_pairs = _join_members_to_pivots(
        profiled, *(f"{bound} >= {min_overlap}" for bound in overlap_bounds)
    )
    return filtered_pairs.unionByName(
        _join_members_to_pivots(members.filter("own IS NULL"))
    )


def _join_members_to_pivots(members: DataFrame, *conditions: str) -> DataFrame:
    """Return the member-pivot pairs that satisfy ``conditions``. Buckets are salted into tiles to spread the work."""
    num_tiles = f"(size DIV {TILE_SIZE} + 1)"
    tiled = members.withColumn("tile", F.expr(f"pmod(xxhash64(node), {num_tiles})"))
    pivot_cols = (f"{name} AS pivot_{name}" for name in members.columns)
    pivots = members.filter("is_pivot").selectExpr(
        "bucket", f"explode(sequence(0L, {num_tiles} - 1)) AS tile", *pivot_cols
    )
    is_new_pair = "root <> pivot_root AND (NOT is_pivot OR node > pivot_node)"
    pairs = lookup(
        tiled,
        pivots,
        ["bucket", "tile"],
        "inner",
        " AND ".join([is_new_pair, *conditions]),
    )
    return pairs.selectExpr("node AS a", "pivot_node AS b")


def _balanced_sum_expr(terms: list[str]) -> str:
    """Build a SQL sum of the terms as a balanced tree, which keeps the expression shallow."""
    mid = len(terms) // 2
    return (
        f"({_balanced_sum_expr(terms[:mid])} + {_balanced_sum_expr(terms[mid:])})"
        if mid
        else terms[0]
    )

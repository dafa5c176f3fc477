"""Near-duplicate detection with MinHash LSH and sequential Bayesian verification (Satuluri and Parthasarathy, 2012).

Each document is represented as a set of five-word shingles, with ASCII letters lowercased; a shorter document is a
single shingle. Documents with identical sets collapse into one graph node. LSH banding on one signature generates
candidate pairs. A second, independent signature is compared batch by batch, and a candidate is pruned as soon as the
posterior probability that it reaches the threshold is too low. The remaining pairs are verified on their full shingle
sets, so no edge is below the threshold. Shingles are 64-bit hashes.

Every input row produces one output row. A text that is null or has no words has an empty set and matches nothing.
Duplicate rows get the same result. A null ``doc_id`` is never used as a component ID, and other columns are not read.
Texts are never truncated, the similarity threshold is inclusive, and empty input produces no rows.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from doorplate.llm.batches import (
    extended,
    to_list_array,
    lengths_to_offsets,
    slice_text_batches,
    hash_words,
)
from doorplate.llm.buckets import similar_components
from doorplate.llm.corpus import (
    SizedFrame,
    doc_id,
    row_key,
    materialize_with_count,
    stored,
    row_struct,
    text_or_empty,
)
from doorplate.llm.minhash import (
    SLICE_BYTES,
    compute_band_keys,
    compute_minhashes,
    iter_sorted_shingle_sets,
    vectorised_shingling,
)
from doorplate.llm.union_find import with_root
from doorplate.operators.joins import lookup

HASHES_PER_BATCH = 32
BITS_PER_HASH = 4


@dataclass(frozen=True)
class MinHashSettings:
    """MinHash LSH parameters. With the defaults, banding misses a pair at the threshold with probability 3e-7.

    ``miss_probability`` bounds the probability that the ``batches`` of the second signature prune such a pair.
    """

    threshold: float = 0.85
    shingle_words: int = 5
    bands: int = 32
    rows: int = 6
    batches: int = 4
    miss_probability: float = 1e-6


def posterior_above(threshold: float, num_matches: int, num_hashes: int) -> float:
    """Return the posterior probability that the similarity is at least ``threshold``, assuming a uniform prior.

    Hashes are truncated to ``BITS_PER_HASH`` bits, so some match by chance. The tail of the beta distribution is
    computed as a binomial sum.
    """

    def beta_tail(similarity: float) -> float:
        rate = similarity + (1 - similarity) / 2**BITS_PER_HASH
        trials = num_hashes + 1
        return sum(
            math.comb(trials, k) * rate**k * (1 - rate) ** (trials - k)
            for k in range(num_matches + 1)
        )

    return beta_tail(threshold) / beta_tail(0)


def compute_required_matches(settings: MinHashSettings) -> list[int]:
    """Return the minimum cumulative match count a candidate needs after each batch to avoid being pruned."""
    batch_miss_prob = settings.miss_probability / settings.batches
    return [
        next(
            (
                m
                for m in range(num_hashes)
                if posterior_above(settings.threshold, m + 1, num_hashes)
                >= batch_miss_prob
            ),
            num_hashes,
        )
        for num_hashes in range(
            HASHES_PER_BATCH, HASHES_PER_BATCH * settings.batches + 1, HASHES_PER_BATCH
        )
    ]


def find_near_duplicates(
    docs: DataFrame, settings: MinHashSettings = MinHashSettings()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each row.

    ``component_id`` is the smallest ``doc_id`` in the connected component, and ``kept`` flags the rows with that ID.
    """
    is_kept = F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(False))
    return _find_components(docs, settings).select(
        "doc_id", "n_shingles", "component_id", is_kept.alias("kept")
    )


def drop_near_duplicates(
    docs: DataFrame, settings: MinHashSettings = MinHashSettings()
) -> DataFrame:
    """Keep exactly one unmodified row per component: the one with the smallest ``doc_id``, even if it is duplicated."""
    representatives = (
        _find_components(docs, settings)
        .filter("doc_id <=> component_id")
        .groupBy("root")
        .agg(F.min("row_key"))
    )
    keys_to_keep = stored(
        representatives.select(F.col("min(row_key)").alias("row_key"))
    )
    row_number = F.row_number().over(Window.partitionBy("row_key").orderBy("row_key"))
    distinct_rows = (
        docs.select(row_key(), row_struct())
        .withColumn("copy", row_number)
        .filter("copy = 1")
    )
    return distinct_rows.join(keys_to_keep, "row_key", "left_semi").select("row.*")


def _find_components(docs: DataFrame, settings: MinHashSettings) -> DataFrame:
    texts = docs.select(doc_id(), row_key(), text_or_empty())
    signatures, row_count = materialize_with_count(_compute_signatures(texts, settings))
    non_empty = signatures.filter("n_shingles > 0")

    def get_node_texts(nodes: SizedFrame) -> DataFrame:
        requested = non_empty.join(nodes.join_side(), "node")
        representatives = materialize_with_count(
            requested.groupBy("node", "sketch").agg(F.min("row_key").alias("row_key")),
            row_count,
        )
        return (
            representatives.matching(texts, "row_key")
            .select("node", "sketch", "text")
            .distinct()
        )

    memberships = non_empty.select("node", F.explode("bands").alias("bucket"))
    shingling = vectorised_shingling(
        partial(_hash_word_shingles, width=settings.shingle_words)
    )
    prune_pairs = partial(_prune_candidate_pairs, settings=settings)
    forest = similar_components(
        memberships, get_node_texts, shingling, settings.threshold, prune_pairs
    )
    docs_with_root = stored(
        with_root(signatures.drop("bands", "sketch"), forest), row_count
    )
    return lookup(
        docs_with_root,
        docs_with_root.groupBy("root").agg(F.min("doc_id").alias("component_id")),
        ["root"],
        "inner",
    )


def _prune_candidate_pairs(
    pairs: DataFrame, sketches: DataFrame, settings: MinHashSettings
) -> DataFrame:
    """Keep the pairs with enough matches after every batch, short-circuiting at the first batch that fails."""
    for side in "ab":
        pairs = lookup(
            pairs,
            sketches.selectExpr(f"node AS {side}", f"sketch AS of_{side}"),
            [side],
            "inner",
        )
    num_matches = F.lit(0)
    for batch, min_matches in enumerate(compute_required_matches(settings)):
        mismatch_mask = " | ".join(
            f"(of_a[{plane}] ^ of_b[{plane}])"
            for plane in range(batch * BITS_PER_HASH, (batch + 1) * BITS_PER_HASH)
        )
        num_matches += HASHES_PER_BATCH - F.expr(f"bit_count({mismatch_mask})")
        pairs = pairs.filter(num_matches >= min_matches)
    return pairs.select("a", "b")


def _compute_signatures(texts: DataFrame, settings: MinHashSettings) -> DataFrame:
    """Compute ``n_shingles``, ``node`` (a hash of the shingle set), ``bands`` (LSH keys) and ``sketch`` for each row.

    The sketch stores the second signature as bit planes: ``BITS_PER_HASH`` integers per batch, each holding one bit
    from every hash in the batch.
    """
    num_band_hashes = settings.bands * settings.rows

    def compute_batch_signatures(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches, SLICE_BYTES):
            shingles, offsets = _hash_word_shingles(
                batch["text"], settings.shingle_words
            )
            shingle_sets = list(iter_sorted_shingle_sets(shingles, offsets))
            minhashes = compute_minhashes(
                shingles, offsets, num_band_hashes + HASHES_PER_BATCH * settings.batches
            )
            sketch_hashes = minhashes[:, num_band_hashes:].reshape(
                len(shingle_sets), settings.batches, 1, HASHES_PER_BATCH
            )
            bit_planes = (sketch_hashes >> np.arange(BITS_PER_HASH)[:, None] & 1) @ (
                1 << np.arange(HASHES_PER_BATCH)
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "row_key": batch["row_key"],
                    "n_shingles": np.fromiter(map(len, shingle_sets), np.int64),
                    "node": np.fromiter(
                        map(xxhash.xxh3_64_intdigest, shingle_sets), np.uint64
                    ).view(np.int64),
                    "bands": compute_band_keys(
                        minhashes[:, :num_band_hashes], settings.rows
                    ),
                    "sketch": to_list_array(
                        bit_planes.ravel(),
                        np.arange(len(shingle_sets) + 1)
                        * settings.batches
                        * BITS_PER_HASH,
                    ),
                }
            )

    schema = "doc_id bigint, row_key bigint, n_shingles bigint, node bigint, bands array<bigint>, sketch array<bigint>"
    return texts.mapInArrow(compute_batch_signatures, schema).withColumn(
        "node", F.expr("if(n_shingles > 0, node, row_key)")
    )


def _hash_word_shingles(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat array of the hashes of all ``width``-word shingles, and each text's offset into it."""
    word_hashes, offsets = hash_words(texts)
    word_counts = np.diff(offsets)
    shingle_counts = np.maximum(word_counts - width + 1, np.minimum(word_counts, 1))
    starts = np.arange(shingle_counts.sum()) + np.repeat(
        offsets[:-1] - lengths_to_offsets(shingle_counts)[:-1], shingle_counts
    )
    hashes = word_hashes[starts]
    for step in range(1, width):
        extended_hashes = extended(hashes, word_hashes.take(starts + step, mode="clip"))
        hashes = np.where(
            np.repeat(word_counts > step, shingle_counts), extended_hashes, hashes
        )
    return hashes, lengths_to_offsets(shingle_counts)

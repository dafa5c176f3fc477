"""MinHash signatures and exact Jaccard similarity of shingle sets, computed with NumPy on batches of texts."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import functions as F

from doorplate.llm.batches import extended, to_list_array, slice_text_batches
from doorplate.llm.buckets import Shingling

SLICE_BYTES = 2 << 20
_SHINGLES_PER_CHUNK = 100_000


def compute_minhashes(
    shingles: np.ndarray, offsets: np.ndarray, num_permutations: int
) -> np.ndarray:
    """Return MinHash signatures with shape (texts, ``num_permutations``), using the top 32 bits of each shingle hash."""
    multipliers = [
        np.uint32(xxhash.xxh32_intdigest(b"", seed) | 1)
        for seed in range(num_permutations)
    ]
    minima = np.full(
        (num_permutations, len(offsets) - 1), np.iinfo(np.uint32).max, np.uint32
    )
    for start in range(0, len(shingles), _SHINGLES_PER_CHUNK):
        values = (shingles[start : start + _SHINGLES_PER_CHUNK] >> 32).astype(np.uint32)
        chunk_offsets = np.clip(offsets - start, 0, len(values))
        text_indices = np.flatnonzero(np.diff(chunk_offsets))
        text_starts = chunk_offsets[text_indices]
        chunk_minima = [
            np.minimum.reduceat(values * multiplier, text_starts)
            for multiplier in multipliers
        ]
        minima[:, text_indices] = np.minimum(minima[:, text_indices], chunk_minima)
    return minima.T


def compute_band_keys(signatures: np.ndarray, rows_per_band: int) -> pa.ListArray:
    """Return one LSH key per band for each signature. Keys are seeded by band number to avoid cross-band collisions."""
    keys = np.arange(1, signatures.shape[1] // rows_per_band + 1, dtype=np.uint64)
    for row in range(rows_per_band):
        keys = extended(keys, signatures[:, row::rows_per_band])
    return to_list_array(
        keys.ravel().view(np.int64), np.arange(len(keys) + 1) * keys.shape[1]
    )


def vectorised_shingling(
    hash_shingles: Callable[[pa.Array], tuple[np.ndarray, np.ndarray]],
    slice_bytes: int = SLICE_BYTES,
) -> Shingling:
    """Build a ``Shingling`` from a function that returns a flat array of shingle hashes and each text's offset."""

    def iter_shingle_sets(texts: pa.Array) -> Iterator[np.ndarray]:
        for batch in slice_text_batches(
            [pa.record_batch({"text": texts})], slice_bytes
        ):
            yield from iter_sorted_shingle_sets(*hash_shingles(batch["text"]))

    def compute_shingles(texts: pa.Array) -> pa.Array:
        return pa.array(
            [shingle_set.view(np.int64) for shingle_set in iter_shingle_sets(texts)],
            pa.list_(pa.int64()),
        )

    def jaccard(texts_a: pa.Array, texts_b: pa.Array) -> pa.Array:
        return pa.array(
            list(map(_jaccard, iter_shingle_sets(texts_a), iter_shingle_sets(texts_b))),
            pa.float64(),
        )

    return Shingling(
        F.arrow_udf(compute_shingles, "array<bigint>"), F.arrow_udf(jaccard, "double")
    )


def iter_sorted_shingle_sets(
    shingles: np.ndarray, offsets: np.ndarray
) -> Iterator[np.ndarray]:
    for start, stop in zip(offsets.tolist(), offsets[1:].tolist()):
        sorted_hashes = np.sort(shingles[start:stop])
        is_duplicate = sorted_hashes[1:] == sorted_hashes[:-1]
        yield (
            np.delete(sorted_hashes, np.flatnonzero(is_duplicate))
            if np.count_nonzero(is_duplicate)
            else sorted_hashes
        )


def _jaccard(a: np.ndarray, b: np.ndarray) -> float:
    merged = np.sort(np.concatenate([a, b]), kind="stable")
    intersection_size = np.count_nonzero(merged[1:] == merged[:-1])
    return intersection_size / (len(merged) - intersection_size)

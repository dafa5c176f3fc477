"""Vectorised 64-bit hashing of word n-grams for a batch of documents."""

from __future__ import annotations

from functools import reduce

import numpy as np

from doorplate.llm.batches import extended


def hash_ngrams(
    word_hashes: np.ndarray, offsets: np.ndarray, n: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash of each n-gram and the position of its last word. N-grams never cross document boundaries."""
    end_positions = np.flatnonzero(
        np.arange(len(word_hashes)) - np.repeat(offsets[:-1], np.diff(offsets)) >= n - 1
    )
    num_windows = max(len(word_hashes) - n + 1, 0)
    return (
        reduce(extended, (word_hashes[step : step + num_windows] for step in range(n)))[
            end_positions - n + 1
        ],
        end_positions,
    )


def stable_argsort(hashes: np.ndarray) -> np.ndarray:
    """Return the indices that stably sort ``hashes``.

    A plain sort with each index packed into its hash's low bits gives a nearly sorted order several times faster than
    argsort. A final stable argsort corrects that order.
    """
    index_mask = np.uint64((1 << len(hashes).bit_length()) - 1)
    approx_order = (
        np.sort(hashes & ~index_mask | np.arange(len(hashes), dtype=np.uint64))
        & index_mask
    ).view(np.int64)
    return approx_order[np.argsort(hashes[approx_order], kind="stable")]

"""Code lengths under prediction by partial matching (PPM), using escape method C with exclusions (Moffat, 1990).

A *gram* is a byte plus the ``order`` preceding bytes, packed into an integer with the last byte least significant.
The model is static, so the code length of a byte depends only on its gram and each distinct gram is scored once.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from doorplate.llm.batches import get_string_buffers

_CHUNK_BYTES = 1 << 21
_SPACE_PADDING = 0x2020202020202020


def iter_gram_chunks(
    texts: pa.Array, order: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the gram of every byte in bounded-size chunks, along with the text offsets within each chunk.

    Each text is treated as left-padded with spaces.
    """
    data, offsets = get_string_buffers(texts)
    padded = np.concatenate([np.zeros(7, np.uint8), data])
    byte_windows = np.ndarray(len(data), ">i8", padded, strides=(1,))
    for start in range(0, len(data), _CHUNK_BYTES):
        grams = byte_windows[start : start + _CHUNK_BYTES] & _byte_mask(order + 1)
        for position in range(order):
            pad_idx = (offsets[:-1] + position - start)[np.diff(offsets) > position]
            pad_idx = pad_idx[(pad_idx >= 0) & (pad_idx < len(grams))]
            grams[pad_idx] = grams[pad_idx] & _byte_mask(
                position + 1
            ) | _SPACE_PADDING & _byte_mask(order + 1) & ~_byte_mask(position + 1)
        yield grams, np.clip(offsets - start, 0, len(grams))


def _byte_mask(length: int) -> int:
    return (1 << 8 * length) - 1


class _ContextLevel(NamedTuple):
    """Contexts of one length and their next-byte statistics, stored as sorted arrays."""

    grams: np.ndarray
    counts: np.ndarray
    contexts: np.ndarray
    totals: np.ndarray
    followers: np.ndarray
    count_in_shorter: np.ndarray


class ContextTree:
    """Next-byte statistics for each context of up to ``order`` bytes, built from the gram counts of one language."""

    def __init__(self, grams: np.ndarray, counts: np.ndarray, order: int):
        self.levels: list[_ContextLevel] = []
        for length in range(order + 1):
            suffixes, suffix_idx = np.unique(
                grams & _byte_mask(length + 1), return_inverse=True
            )
            suffix_counts = np.bincount(suffix_idx, counts)
            contexts, context_idx, num_successors = np.unique(
                suffixes >> 8, return_inverse=True, return_counts=True
            )
            lower_order_counts = np.zeros(len(suffixes))
            if self.levels:
                lower_order_counts = self.levels[-1].counts[
                    np.searchsorted(
                        self.levels[-1].grams, suffixes & _byte_mask(length)
                    )
                ]
            totals = np.bincount(context_idx, suffix_counts)
            lower_order_counts = np.bincount(context_idx, lower_order_counts)
            self.levels.append(
                _ContextLevel(
                    suffixes,
                    suffix_counts,
                    contexts,
                    totals,
                    num_successors,
                    lower_order_counts,
                )
            )

    def bits(self, grams: np.ndarray) -> np.ndarray:
        """Return the code length in bits of the last byte of each gram.

        Coding starts at the longest known context and escapes to shorter ones until one predicts the byte. Bytes
        predicted by a longer context are excluded from the shorter one. After escaping from the empty context, the
        remaining bytes are uniformly distributed.
        """
        bits, excluded_count, excluded_bytes = np.zeros((3, len(grams)))
        pending = np.ones(len(grams), bool)
        for length, level in reversed(list(enumerate(self.levels))):
            rows = np.flatnonzero(pending)
            context_idx, context_found = _search_sorted(
                level.contexts, grams[rows] >> 8 & _byte_mask(length)
            )
            rows = rows[context_found]
            context_idx = context_idx[context_found]
            gram_idx, gram_found = _search_sorted(
                level.grams, grams[rows] & _byte_mask(length + 1)
            )
            escape_counts = level.followers[context_idx]
            total = level.totals[context_idx] - excluded_count[rows] + escape_counts
            bits[rows] += np.log2(
                total / np.where(gram_found, level.counts[gram_idx], escape_counts)
            )
            excluded_count[rows], excluded_bytes[rows] = (
                level.count_in_shorter[context_idx],
                escape_counts,
            )
            pending[rows[gram_found]] = False
        bits[pending] += np.log2(256 - excluded_bytes[pending])
        return bits


def _search_sorted(
    keys: np.ndarray, targets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    indices = np.minimum(np.searchsorted(keys, targets), len(keys) - 1)
    return indices, keys[indices] == targets

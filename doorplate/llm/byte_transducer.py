"""Count words, distinct words, capitals, symbols and code points in one table-driven pass over UTF-8 bytes.

The transducer has two states: between words and inside a word. Two lookup tables map a state and a byte to the next
state and the emitted events. Word start and end events delimit each word's span, which is inserted into an
open-addressing hash table. Duplicates are confirmed by comparing bytes, so hash collisions cannot affect the counts.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from doorplate.llm.batches import (
    extended,
    lengths_to_offsets,
    concat_ranges,
    get_string_buffers,
)

COUNT_COLUMNS = (
    "n_words",
    "n_distinct_words",
    "n_capitals",
    "n_symbols",
    "n_code_points",
)

_BETWEEN_WORDS, _IN_WORD = range(2)
_OPENS_WORD, _CLOSES_WORD, _CAPITAL, _SYMBOL, _CONTINUES_CODE_POINT = (
    1 << bit for bit in range(5)
)
_WHITE_SPACE = list(b" \t\n\v\f\r")

_CHUNK_BYTES = 8
_PREFIX_MASKS = np.array(
    [(1 << 8 * count) - 1 for count in range(_CHUNK_BYTES + 1)], np.uint64
)


class ByteTransducer:
    """State transition and event tables for a given set of ASCII ``symbols``."""

    def __init__(self, symbols: str):
        if not symbols.isascii():
            raise ValueError("Symbols must be ASCII characters.")
        self.next_state = np.full((2, 256), _IN_WORD, np.uint16)
        self.next_state[:, _WHITE_SPACE] = _BETWEEN_WORDS
        self.events = np.zeros((2, 256), np.uint8)
        self.events[_BETWEEN_WORDS, self.next_state[_BETWEEN_WORDS] == _IN_WORD] = (
            _OPENS_WORD
        )
        self.events[_IN_WORD, self.next_state[_IN_WORD] == _BETWEEN_WORDS] = (
            _CLOSES_WORD
        )
        self.events[:, ord("A") : ord("Z") + 1] |= _CAPITAL
        self.events[:, list(symbols.encode())] |= _SYMBOL
        self.events[:, 0x80:0xC0] |= _CONTINUES_CODE_POINT

    def run(self, data: np.ndarray) -> np.ndarray:
        """Return the event flags for each byte. The next state depends only on the byte, so the scan is vectorized."""
        table_indices = data.astype(np.uint16)
        table_indices[1:] |= self.next_state[_BETWEEN_WORDS].take(data[:-1]) << 8
        return self.events.take(table_indices)

    def count(self, texts: pa.Array) -> dict[str, np.ndarray]:
        """Compute the ``COUNT_COLUMNS`` for each text."""
        # Pad each text with spaces to terminate its last word and allow a full chunk to be read from any offset.
        data, offsets = get_string_buffers(
            pc.binary_join_element_wise(texts.cast(pa.string()), "", " " * _CHUNK_BYTES)
        )
        events = self.run(data)

        def find_positions(event: int) -> np.ndarray:
            return np.flatnonzero((events & event).astype(bool))

        def count_per_text(positions: np.ndarray) -> np.ndarray:
            return np.diff(np.searchsorted(positions, offsets))

        starts = find_positions(_OPENS_WORD)
        word_counts = count_per_text(starts)
        spans = WordSpans(
            data,
            starts,
            find_positions(_CLOSES_WORD) - starts,
            np.repeat(np.arange(len(texts)), word_counts),
        )
        distinct_counts = count_per_text(
            starts[deduplicate_by_hash(spans.hashes(), spans.equal)]
        )
        code_point_counts = (
            np.diff(offsets)
            - _CHUNK_BYTES
            - count_per_text(find_positions(_CONTINUES_CODE_POINT))
        )
        return dict(
            zip(
                COUNT_COLUMNS,
                (
                    word_counts,
                    distinct_counts,
                    count_per_text(find_positions(_CAPITAL)),
                    count_per_text(find_positions(_SYMBOL)),
                    code_point_counts,
                ),
            )
        )


class WordSpans:
    """Byte spans of ``data``, stored as 8-byte integer chunks. Spans with different ``text_ids`` are never equal."""

    def __init__(
        self,
        data: np.ndarray,
        starts: np.ndarray,
        lengths: np.ndarray,
        text_ids: np.ndarray,
    ):
        self._headers = text_ids << 32 | lengths
        self._sizes = (lengths + _CHUNK_BYTES - 1) // _CHUNK_BYTES
        self._firsts = lengths_to_offsets(self._sizes)[:-1]
        self._done = _CHUNK_BYTES * concat_ranges(0, self._sizes)
        unaligned_view = np.ndarray(
            max(len(data) - _CHUNK_BYTES + 1, 0), "<u8", data, strides=(1,)
        )
        span_masks = _PREFIX_MASKS.take(
            np.repeat(lengths, self._sizes) - self._done, mode="clip"
        )
        self._chunks = (
            unaligned_view[np.repeat(starts, self._sizes) + self._done] & span_masks
        )

    def hashes(self) -> np.ndarray:
        chunk_hashes = extended(
            extended(self._chunks, self._done.view(np.uint64)), np.uint64(0)
        )
        return extended(
            np.add.reduceat(chunk_hashes, self._firsts) + self._headers.view(np.uint64),
            np.uint64(0),
        )

    def equal(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Return, elementwise, whether the spans at indices ``a`` and ``b`` have the same text ID and bytes."""
        offsets_a = self._firsts[a]
        offsets_b = self._firsts[b]
        chunk_counts = self._sizes[a]
        is_equal = (self._headers[a] == self._headers[b]) & (
            self._chunks[offsets_a] == self._chunks[offsets_b]
        )
        multi_chunk = np.flatnonzero(is_equal & (chunk_counts > 1))
        chunks_a, chunks_b = (
            self._chunks[concat_ranges(offsets[multi_chunk], chunk_counts[multi_chunk])]
            for offsets in (offsets_a, offsets_b)
        )
        is_equal[multi_chunk] = np.logical_and.reduceat(
            chunks_a == chunks_b, lengths_to_offsets(chunk_counts[multi_chunk])[:-1]
        )
        return is_equal


def deduplicate_by_hash(
    hashes: np.ndarray, equal: Callable[[np.ndarray, np.ndarray], np.ndarray]
) -> np.ndarray:
    """Return a mask selecting one item from each group of ``equal`` items, using a hash table with linear probing.

    Probing is vectorized across items. An item whose slot is occupied is dropped if it equals the occupant, and
    otherwise probes the next slot.
    """
    slot_mask = (2 << len(hashes).bit_length()) - 1
    table = np.full(slot_mask + 1, -1, np.int32)
    has_slot = np.zeros(len(hashes), bool)
    items = np.arange(len(hashes))
    slots = hashes.view(np.int64) & slot_mask
    while len(items):
        occupants = table[slots]
        table[slots] = np.where(occupants < 0, items, occupants)
        occupants = table[slots].astype(np.int64)
        has_slot[items] = inserted = occupants == items
        collided = np.flatnonzero(~inserted)
        unresolved = collided[~equal(items[collided], occupants[collided])]
        items = items[unresolved]
        slots = (slots[unresolved] + 1) & slot_mask
    return has_slot

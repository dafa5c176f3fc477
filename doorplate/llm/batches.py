"""Array helpers for the operators that process Arrow batches of text on executors."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

_SHORT_WORD_BYTES = 32
_PREFIX_MASKS = np.array(
    [(1 << 8 * num_bytes) - 1 for num_bytes in range(9)], np.uint64
)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert run lengths to start offsets, followed by the end offset of the last run."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def slice_text_batches(
    batches: Iterable[pa.RecordBatch], max_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Split batches on row boundaries into slices of at most ``max_bytes`` of ``text``, not counting the last row."""
    for batch in filter(len, batches):
        byte_offsets = lengths_to_offsets(pc.binary_length(batch["text"]).to_numpy())[
            :-1
        ]
        boundaries = [
            0,
            *(np.flatnonzero(np.diff(byte_offsets // max_bytes)) + 1),
            len(batch),
        ]
        for start, stop in zip(boundaries, boundaries[1:]):
            yield batch.slice(start, stop - start)


def get_string_buffers(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes of the strings, and each string's offset into them."""
    _, offsets, data = (strings := strings.cast(pa.large_binary())).buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        strings.offset : strings.offset + len(strings) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.LargeBinaryArray:
    """Like ``to_list_array``, but pack each list as raw bytes, which Spark transfers without per-element processing."""
    buffers = [None, pa.py_buffer(offsets * values.itemsize), pa.py_buffer(values)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def split_words(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Tokenize on ASCII whitespace. Return the flattened words of all texts, and each text's offset into them."""
    tokens = pc.ascii_split_whitespace(texts)
    words = tokens.flatten().dictionary_encode()
    non_empty = (pc.binary_length(words.dictionary).to_numpy() > 0)[
        words.indices.to_numpy()
    ]
    return (
        words.filter(non_empty),
        lengths_to_offsets(non_empty)[
            lengths_to_offsets(tokens.value_lengths().to_numpy())
        ],
    )


def hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Like ``split_words``, but return a 64-bit hash of each word, with A to Z lowercased.

    Hashing is vectorized across all words, eight bytes at a time. Only the rare long words are hashed individually.
    """
    data, offsets = get_string_buffers(
        pc.binary_join_element_wise(
            pc.ascii_lower(texts).cast(pa.string()), "", " " * 8
        )
    )
    boundaries = np.flatnonzero(
        np.diff((data != 0x20) & ((data < 0x09) | (data > 0x0D)), prepend=False)
    )
    starts = boundaries[::2]
    lengths = boundaries[1::2] - boundaries[::2]
    uint64_view = np.ndarray(max(len(data) - 7, 0), "<u8", data, strides=(1,))
    hashes = extended(
        uint64_view[starts] & _PREFIX_MASKS.take(lengths, mode="clip"),
        lengths.view(np.uint64),
    )
    for byte_offset in range(8, _SHORT_WORD_BYTES, 8):
        remaining = np.flatnonzero(lengths > byte_offset)
        chunks = uint64_view[starts[remaining] + byte_offset] & _PREFIX_MASKS.take(
            lengths[remaining] - byte_offset, mode="clip"
        )
        hashes[remaining] = extended(hashes[remaining], chunks)
    for index in np.flatnonzero(lengths > _SHORT_WORD_BYTES):
        hashes[index] = xxhash.xxh3_64_intdigest(
            data[starts[index] : starts[index] + lengths[index]]
        )
    return extended(hashes, np.uint64(0)), np.searchsorted(starts, offsets)


def extended(prefixes: np.ndarray, last: np.ndarray) -> np.ndarray:
    """Compute sequence hashes by combining the hash of each prefix with the hash of the last item."""
    # The shifts and multipliers come from the SplitMix64 generator.
    mixed = (prefixes ^ (prefixes >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    mixed = (mixed ^ (mixed >> 27)) * np.uint64(0x94D049BB133111EB)
    return (mixed ^ (mixed >> 31)) + last


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length."""
    return np.arange(lengths.sum()) + np.repeat(
        starts - lengths_to_offsets(lengths)[:-1], lengths
    )


def find_run_offsets(*columns: np.ndarray) -> np.ndarray:
    """Return the offsets of the runs of consecutive rows that are equal in all columns."""
    is_boundary = np.ones(len(columns[0]) + 1, bool)
    is_boundary[1:-1] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return np.flatnonzero(is_boundary)


def get_positions_in_runs(column: np.ndarray) -> np.ndarray:
    """Return each value's zero-based position within its run of consecutive equal values."""
    return concat_ranges(0, np.diff(find_run_offsets(column)))


def release_freed_memory() -> None:
    """Release unused memory pool reserves. Workers outlive their tasks and would otherwise retain each stage's peak."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()

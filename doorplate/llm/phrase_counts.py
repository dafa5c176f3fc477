"""Exact counts of the frequent phrases in a corpus, using Rabin-Karp fingerprints.

Texts are ASCII-lowercased, split into segments on punctuation and line breaks, and tokenized on spaces and tabs. A
phrase is a word n-gram within a segment. Most phrases are rare, so the pipeline prunes them before building strings:

1. The texts of each language are batched into materialized blocks of a few megabytes.
2. A polynomial rolling hash fingerprints every n-gram in a block. Occurrences with equal fingerprints are compared word
   by word and pre-aggregated into one *partial count*: a count and a pointer to the first occurrence. A block therefore
   emits even its most frequent word only once.
3. Partial counts are shuffled by fingerprint range and summed. A hash collision can only increase a total, so
   fingerprints below the minimum count are safe to prune.
4. The remaining pointers are cogrouped with their blocks and resolved to phrases. Aggregating by phrase text separates
   phrases that only shared a fingerprint, so the counts are exact regardless of collisions.

The partial counts for each (block, range) pair are shuffled as one row of packed arrays. There are never more rows than
partial counts, and no table is broadcast or collected.

Null text is treated as empty and a null language as ``und``. A text larger than the block size gets its own block.
Duplicate rows are counted, and empty input returns no rows. No other columns are read, including ``doc_id``.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from doorplate.llm.batches import (
    to_binary_array,
    extended,
    lengths_to_offsets,
    get_string_buffers,
    find_run_offsets,
    slice_text_batches,
    hash_words,
)
from doorplate.llm.corpus import (
    SizedFrame,
    materialize_with_count,
    stored,
    text_or_empty,
)
from doorplate.session import tuned

UNDETERMINED = "und"
BLOCK_BYTES = 4 << 20
NGRAMS_PER_RANGE = 2 << 20

_LETTER, _SPACE, _PIECE_END = range(3)
_BYTE_KINDS = np.full(256, _LETTER, np.uint8)
_BYTE_KINDS[list(b" \t")] = _SPACE
_BYTE_KINDS[list(b".,;:!?\n\v\f\r")] = _PIECE_END

# The base must be odd to be invertible modulo 2^64. This value is 2^64 divided by the golden ratio.
_BASE = 0x9E3779B97F4A7C15

_POINTER_DTYPES = {"first_word": np.int32, "words": np.uint8, "count": np.int32}
_PACKED_POINTER_SCHEMA = ", ".join(f"{name} binary" for name in _POINTER_DTYPES)

# A single row can be megabytes, so Parquet must check page and row group sizes after every row.
_LARGE_ROW_CONF = {
    "parquet.page.size.row.check.min": "1",
    "parquet.block.size": str(16 << 20),
}


class PhraseCounts(NamedTuple):
    """Per ``lang``: each ``phrase`` with its length in ``words`` and its ``count``, plus the total word count ``n``."""

    phrases: SizedFrame
    totals: DataFrame


def count_phrases(
    docs: DataFrame,
    max_words: int = 3,
    min_count: int = 10,
    block_bytes: int = BLOCK_BYTES,
) -> PhraseCounts:
    """Count phrases of up to ``max_words`` words per language, keeping those that occur at least ``min_count`` times.

    Overlapping occurrences are counted.
    """
    if not 1 <= max_words <= 255:
        raise ValueError("Phrases have 1 to 255 words.")
    spark = docs.sparkSession
    observation = Observation()
    with tuned(spark, _LARGE_ROW_CONF):
        blocks = stored(
            _build_blocks(docs, block_bytes).observe(
                observation, F.zeroifnull(F.sum("n")).alias("words")
            )
        )
        num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
        num_ranges = max(
            observation.get["words"] // NGRAMS_PER_RANGE, num_partitions // max_words, 1
        )
        pointers = stored(
            _find_frequent_pointers(
                _emit_fingerprints(blocks, max_words, num_ranges), min_count
            )
        )
    cogrouped = blocks.groupBy("block").cogroup(pointers.groupBy("block"))
    phrase_counts = (
        cogrouped.applyInArrow(
            _resolve_phrases, "lang string, phrase string, count int"
        )
        .groupBy("lang", "phrase")
        .agg(F.sum("count").alias("count"))
        .filter(F.col("count") >= min_count)
        .select(
            "lang", "phrase", F.size(F.split("phrase", " ")).alias("words"), "count"
        )
    )
    return PhraseCounts(
        materialize_with_count(phrase_counts),
        blocks.groupBy("lang").agg(F.sum("n").alias("n")),
    )


def rolling_fingerprints(values: np.ndarray, max_length: int) -> Iterator[np.ndarray]:
    """Yield the polynomial hashes of all sliding windows for each length from 1 to ``max_length``, via prefix sums."""
    powers, inverses = (
        np.cumprod(np.full(len(values), base, np.uint64))
        for base in (_BASE, pow(_BASE, -1, 2**64))
    )
    prefix_sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(values * powers)])
    for length in range(1, max_length + 1):
        yield (prefix_sums[length:] - prefix_sums[:-length]) * inverses[
            : max(len(prefix_sums) - length, 0)
        ]


def _build_blocks(docs: DataFrame, size: int) -> DataFrame:
    """Return one row per ``block`` with its ``lang``, word count ``n``, and compressed words in ``content``."""

    def serialize_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for texts in _batch_by_language(batches, size):
            words = _words(texts["text"])
            sink = pa.BufferOutputStream()
            with pa.ipc.new_stream(
                sink, words.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")
            ) as stream:
                stream.write_batch(words)
            if len(words):
                content = sink.getvalue().to_pybytes()
                yield pa.record_batch(
                    {"lang": texts["lang"][:1], "n": [len(words)], "content": [content]}
                )
        # The worker is reused by later stages, and Arrow's pool would otherwise hold this memory until it exits.
        pa.default_memory_pool().release_unused()

    texts = docs.select(
        F.coalesce(F.col("lang").cast("string"), F.lit(UNDETERMINED)).alias("lang"),
        text_or_empty(),
    )
    blocks = texts.mapInArrow(serialize_blocks, "lang string, n bigint, content binary")
    return blocks.withColumn("block", F.monotonically_increasing_id())


def _batch_by_language(
    batches: Iterable[pa.RecordBatch], size: int
) -> Iterator[pa.RecordBatch]:
    """Yield single-language batches of up to about ``size`` bytes, buffering a few times that much to fill them."""

    def flush(pending: list[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        texts = pa.concat_batches(pending).sort_by("lang")
        pending.clear()
        offsets = find_run_offsets(texts["lang"].dictionary_encode().indices.to_numpy())
        return slice_text_batches(
            (
                texts.slice(start, stop - start)
                for start, stop in zip(offsets, offsets[1:])
            ),
            size,
        )

    buffer, buffered_bytes = [], 0
    for batch in slice_text_batches(batches, size):
        buffer.append(batch)
        if (buffered_bytes := buffered_bytes + batch.nbytes) >= 4 * size:
            yield from flush(buffer)
            buffered_bytes = 0
    if buffer:
        yield from flush(buffer)


def _words(texts: pa.Array) -> pa.RecordBatch:
    """Tokenize texts into a dictionary-encoded ``word`` column, with ``opens_piece`` marking segment boundaries."""
    data, _ = get_string_buffers(
        pc.binary_join_element_wise(pc.ascii_lower(texts).cast(pa.string()), "", "\n")
    )
    byte_kinds = _BYTE_KINDS[data]
    edges = np.flatnonzero(np.diff(is_letter := byte_kinds == _LETTER, prepend=False))
    words = to_binary_array(
        data[is_letter], lengths_to_offsets(edges[1::2] - edges[::2])
    ).view(pa.large_string())
    starts_segment = np.zeros(len(words) + 1, bool)
    starts_segment[
        np.searchsorted(edges[::2], np.flatnonzero(byte_kinds == _PIECE_END))
    ] = True
    return pa.record_batch(
        {
            "word": words.cast(pa.string()).dictionary_encode(),
            "opens_piece": starts_segment[:-1],
        }
    )


def _deserialize_block(content: pa.BinaryScalar) -> pa.RecordBatch:
    return pa.ipc.open_stream(content.as_buffer()).read_next_batch()


def _pack_columns(
    columns: Mapping[str, np.ndarray], offsets: np.ndarray
) -> dict[str, pa.Array]:
    return {
        name: to_binary_array(values, offsets).cast(pa.binary())
        for name, values in columns.items()
    }


def _unpack_column(rows: pa.Table, name: str, kind: type) -> np.ndarray:
    return get_string_buffers(rows[name].combine_chunks())[0].view(kind)


def _emit_fingerprints(blocks: DataFrame, max_words: int, num_ranges: int) -> DataFrame:
    """Return one row per block and ``range`` with the low 32 bits of each fingerprint and its pointer.

    Each phrase length has its own ``num_ranges`` ranges, selected by the high 32 bits. Only the arrays for one length
    are therefore in memory at a time.
    """

    def fingerprint_blocks(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block, lang, content in zip(
                batch["block"], batch["lang"], batch["content"]
            ):
                ngrams_by_length = _iter_verified_ngrams(
                    _deserialize_block(content), lang.as_py(), max_words
                )
                for length_idx, (fingerprints, *pointers) in enumerate(
                    ngrams_by_length
                ):
                    range_ids = (
                        (fingerprints >> 32) * np.uint64(num_ranges) >> 32
                    ).view(np.int64)
                    offsets = find_run_offsets(range_ids)
                    keys = {
                        "block": pa.repeat(block, len(offsets) - 1),
                        "range": length_idx * num_ranges + range_ids[offsets[:-1]],
                    }
                    columns = {"fingerprint": fingerprints.astype(np.uint32)} | dict(
                        zip(_POINTER_DTYPES, pointers)
                    )
                    yield pa.record_batch(keys | _pack_columns(columns, offsets))

    return blocks.mapInArrow(
        fingerprint_blocks,
        f"block bigint, range bigint, fingerprint binary, {_PACKED_POINTER_SCHEMA}",
    )


def _iter_verified_ngrams(
    block: pa.RecordBatch, lang: str, max_words: int
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield sorted fingerprints and pointers for each length, merging only occurrences that match word by word."""
    word_ids = block["word"].indices.to_numpy()
    segment_ids = np.cumsum(block["opens_piece"].to_numpy(zero_copy_only=False))
    lang_hash = np.uint64(xxhash.xxh3_64_intdigest(lang.encode()))
    word_hashes = extended(
        hash_words(block["word"].dictionary)[0] ^ lang_hash, lang_hash
    )[word_ids]
    for length, fingerprints in enumerate(
        rolling_fingerprints(word_hashes, min(max_words, len(block))), 1
    ):
        positions = np.flatnonzero(
            segment_ids[: len(fingerprints)] == segment_ids[length - 1 :]
        )
        positions = positions[np.argsort(fingerprints[positions])]
        run_offsets = find_run_offsets(
            *(word_ids[shift:][positions] for shift in range(length))
        )
        first_positions = positions[run_offsets[:-1]]
        pointers = (
            first_positions,
            np.full(len(first_positions), length),
            np.diff(run_offsets),
        )
        yield fingerprints[first_positions], *map(
            np.ndarray.astype, pointers, _POINTER_DTYPES.values()
        )


def _find_frequent_pointers(partial_counts: DataFrame, min_count: int) -> DataFrame:
    """Return, per block and range, the pointers whose fingerprint occurs at least ``min_count`` times in total."""

    def filter_frequent(rows: pa.Table) -> pa.Table:
        fingerprints = _unpack_column(rows, "fingerprint", np.uint32)
        pointers = {
            name: _unpack_column(rows, name, dtype)
            for name, dtype in _POINTER_DTYPES.items()
        }
        order = np.argsort(fingerprints)
        run_offsets = find_run_offsets(fingerprints[order])
        is_frequent = np.empty(len(order), bool)
        is_frequent[order] = np.repeat(
            np.diff(lengths_to_offsets(pointers["count"][order])[run_offsets])
            >= min_count,
            np.diff(run_offsets),
        )
        offsets = lengths_to_offsets(is_frequent)[
            lengths_to_offsets(pc.binary_length(rows["words"]).to_numpy())
        ]
        frequent = _pack_columns(
            {name: values[is_frequent] for name, values in pointers.items()}, offsets
        )
        return pa.table({"block": rows["block"]} | frequent).filter(
            np.diff(offsets) > 0
        )

    return partial_counts.groupBy("range").applyInArrow(
        filter_frequent, f"block bigint, {_PACKED_POINTER_SCHEMA}"
    )


def _resolve_phrases(block: pa.Table, pointers: pa.Table) -> pa.Table:
    tables = [
        pa.schema(
            {"lang": pa.string(), "phrase": pa.string(), "count": pa.int32()}
        ).empty_table()
    ]
    if len(pointers):
        words = _deserialize_block(block["content"][0])["word"]
        first_positions, lengths, counts = (
            _unpack_column(pointers, name, dtype)
            for name, dtype in _POINTER_DTYPES.items()
        )
        for length in np.unique(lengths):
            positions = first_positions[lengths == length]
            phrase_words = (
                words.take(positions + shift).dictionary_decode()
                for shift in range(length)
            )
            columns = pa.repeat(
                block["lang"][0], len(positions)
            ), pc.binary_join_element_wise(*phrase_words, " ")
            tables.append(
                pa.table([*columns, counts[lengths == length]], schema=tables[0].schema)
            )
    return pa.concat_tables(tables)

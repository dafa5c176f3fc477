"""Pack documents into as few training sequences as possible, splitting only those longer than a sequence.

Spark tokenizes the documents, splits them into pieces and builds a histogram of piece lengths, which has at most
``capacity`` entries. The packing plan for that histogram maps piece ranks to positions in sequences; Spark then ranks
the pieces and joins them to the plan.

A null text is treated as empty and produces only the end token. Every row is packed, including duplicates. Pieces of
equal length are ranked by ``doc_id`` and ``piece``. Empty input produces no pieces, and other columns are not read.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from doorplate.llm.batches import (
    lengths_to_offsets,
    get_string_buffers,
    release_freed_memory,
    slice_text_batches,
)
from doorplate.llm.corpus import doc_id, stored, row_struct, text_or_empty
from doorplate.llm.packing_plan import plan_layouts
from doorplate.llm.tokenizing import ID_BYTES, WordCachingTokenizer
from doorplate.operators.ordering import with_sequential_id
from doorplate.session import create_small_dataframe

CAPACITY = 4096
END_ID = 1
_SLICE_BYTES = 4 << 20


def chunk_documents(
    docs: DataFrame, tokenizer_path: str, capacity: int = CAPACITY, end_id: int = END_ID
) -> DataFrame:
    """Tokenize each text, append ``end_id``, and split it every ``capacity`` tokens.

    Returns one row per piece: ``doc_id``, ``piece`` (0-based), ``start`` (token offset in the document), ``length``,
    and ``ids`` as little-endian unsigned 32-bit integers.
    """
    broadcast = docs.sparkSession.sparkContext.broadcast(
        {"definition": Path(tokenizer_path).read_text(encoding="utf-8")}
    )

    def tokenize_and_chunk(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        # Workers keep broadcast values between tasks, so storing the tokenizer there preserves its word cache.
        if "tokenizer" not in broadcast.value:
            broadcast.value["tokenizer"] = WordCachingTokenizer(
                broadcast.value["definition"]
            )
        tokenizer = broadcast.value["tokenizer"]
        for batch in slice_text_batches(batches, _SLICE_BYTES):
            data, offsets = get_string_buffers(tokenizer.encode(batch["text"]))
            token_ids = np.insert(data.view("<u4"), offsets[1:] // ID_BYTES, end_id)
            token_counts = np.diff(offsets) // ID_BYTES + 1
            piece_offsets = lengths_to_offsets(-(-token_counts // capacity))
            doc_indices = np.repeat(np.arange(len(batch)), np.diff(piece_offsets))
            piece_indices = np.arange(len(doc_indices)) - piece_offsets[doc_indices]
            piece_lengths = np.minimum(
                token_counts[doc_indices] - piece_indices * capacity, capacity
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(doc_indices),
                    "piece": piece_indices.astype(np.int32),
                    "start": piece_indices * capacity,
                    "length": piece_lengths,
                    "ids": [
                        piece.tobytes()
                        for piece in np.split(token_ids, np.cumsum(piece_lengths)[:-1])
                    ],
                }
            )
        release_freed_memory()

    schema = "doc_id bigint, piece int, start bigint, length bigint, ids binary"
    return docs.select(doc_id(), text_or_empty()).mapInArrow(tokenize_and_chunk, schema)


def place_pieces(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Add or replace ``sequence_id`` and ``offset`` based on ``doc_id``, ``piece`` and ``length``.

    All other columns are preserved.
    """
    tiebreaker = F.monotonically_increasing_id().alias("serial")
    pieces = stored(
        pieces.drop("sequence_id", "offset").select("length", tiebreaker, row_struct())
    )
    valid_length = F.when(F.col("length").between(1, capacity), F.col("length"))
    histogram = dict(pieces.groupBy(valid_length).count().collect())
    if None in histogram:
        raise ValueError(f"Every piece must have 1 to {capacity} tokens.")
    schema = "length bigint, first_rank bigint, last_rank bigint, number int, first_sequence bigint, first_offset int"
    slots = create_small_dataframe(
        pieces.sparkSession, _allocate_slots(histogram, capacity), schema
    )
    ranked = with_sequential_id(
        pieces, ["length", "row.doc_id", "row.piece", "serial"], "rank"
    )
    return (
        ranked.join(F.broadcast(slots), "length")
        .filter("rank BETWEEN first_rank AND last_rank")
        .selectExpr(
            "row.*",
            "first_sequence + (rank - first_rank) DIV number AS sequence_id",
            "first_offset + (rank - first_rank) % number * length AS offset",
        )
    )


def _allocate_slots(
    histogram: Mapping[int, int], capacity: int
) -> Iterator[tuple[int, ...]]:
    """Yield rank ranges for each piece length, each filling the same offsets in consecutive sequences."""
    lengths = sorted(histogram)
    next_rank = dict(
        zip(lengths, accumulate((histogram[length] for length in lengths), initial=1))
    )
    first_sequence = 0
    for layout in plan_layouts(histogram, capacity):
        offset = 0
        for length, pieces_per_sequence in layout.contents:
            first_rank = next_rank[length]
            next_rank[length] += pieces_per_sequence * layout.sequences
            yield length, first_rank, next_rank[
                length
            ] - 1, pieces_per_sequence, first_sequence, offset
            offset += pieces_per_sequence * length
        first_sequence += layout.sequences


def pack_documents(
    docs: DataFrame, tokenizer_path: str, capacity: int = CAPACITY, end_id: int = END_ID
) -> DataFrame:
    """Return the pieces from ``chunk_documents``, each with its ``sequence_id`` and ``offset`` in that sequence."""
    return place_pieces(
        chunk_documents(docs, tokenizer_path, capacity, end_id), capacity
    )


def assemble_sequences(placed_pieces: DataFrame) -> DataFrame:
    """Return one row per sequence, with its concatenated ``ids`` and the ``doc_ids`` and ``offsets`` of its pieces."""
    sorted_pieces = F.sort_array(F.collect_list(F.struct("offset", "doc_id")))
    return placed_pieces.groupBy("sequence_id").agg(
        F.expr("listagg(ids) WITHIN GROUP (ORDER BY offset) AS ids"),
        sorted_pieces["doc_id"].alias("doc_ids"),
        sorted_pieces["offset"].alias("offsets"),
    )

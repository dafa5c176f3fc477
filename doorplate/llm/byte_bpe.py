"""Byte-level BPE encoding and decoding with tiktoken and a local rank file.

The rank file is read on the driver and broadcast; its size depends only on the vocabulary. No step shuffles. Each input
row produces one output row, including duplicates. A null text or ID list is treated as empty, strings that look like
special tokens are encoded as ordinary text, and other columns are ignored. Empty input produces no rows.
"""

from __future__ import annotations

import base64
import itertools
import re
from collections.abc import Callable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from doorplate.functions.text import WHITE_SPACE
from doorplate.llm.batches import to_list_array, lengths_to_offsets, slice_text_batches
from doorplate.llm.corpus import doc_id, text_or_empty

# Pre-tokenization pattern for byte-level vocabularies: contractions, letters, numbers, other symbols, whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# No SPLIT_PATTERN match crosses the start of a whitespace run or a transition from a letter or digit to punctuation.
# Only characters classified as letters in every Unicode version are listed.
_SAFE_BOUNDARY = re.compile(
    r"(?<=\S)[ \t\r\n]|(?<=[0-9A-Za-z\u3041-\u3094\u30a1-\u30fa\u4e00-\u9fa5])[.,;:!?、。，]"
)

# Matches a long whitespace run as SPLIT_PATTERN would: the whole run, minus the last character if a word follows.
_LONG_WHITESPACE = re.compile(
    f"(?<![{WHITE_SPACE}])([{WHITE_SPACE}]{{1024,}})(?![^{WHITE_SPACE}])"
)
SEGMENT_CHARS = 32_768
_SLICE_BYTES = 1 << 20


def split_at_safe_boundaries(text: str, min_chars: int) -> Iterator[str]:
    """Split the text at the first safe boundary after every ``min_chars`` characters, preserving its tokenization."""
    start = 0
    while boundary := _SAFE_BOUNDARY.search(text, start + min_chars):
        yield text[start : boundary.start()]
        start = boundary.start()
    yield text[start:]


class Codec:
    """A tiktoken encoding built from the contents of a rank file."""

    def __init__(self, rank_file: bytes, segment_chars: int = SEGMENT_CHARS):
        entries = filter(None, map(bytes.split, rank_file.splitlines()))
        ranks = {base64.b64decode(token): int(rank) for token, rank in entries}
        self.splitting = tiktoken.Encoding(
            "split", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
        )
        self.unsplit = tiktoken.Encoding(
            "unsplit", pat_str="(?s).+", mergeable_ranks=ranks, special_tokens={}
        )
        self.segment_chars = segment_chars

    def encode(self, text: str) -> np.ndarray:
        return np.concatenate(
            [
                self._encode_segment(segment)
                for segment in split_at_safe_boundaries(text, self.segment_chars)
            ]
        )

    def _encode_segment(self, segment: str) -> np.ndarray:
        # tiktoken's regex engine overflows its stack on very long whitespace runs, so split those out and encode them
        # separately. tiktoken pre-tokenizes everything else.
        parts = (
            _LONG_WHITESPACE.split(segment)
            if len(segment) > self.segment_chars
            else [segment]
        )
        encodings = itertools.cycle([self.splitting, self.unsplit])
        return np.concatenate(
            [
                encoding.encode_to_numpy(part, disallowed_special=())
                for encoding, part in zip(encodings, parts)
            ]
        )

    def encode_all(self, texts: pa.Array) -> pa.ListArray:
        encoded = [self.encode(text) for text in texts.to_pylist()]
        return to_list_array(
            np.concatenate(encoded).view(np.int32),
            lengths_to_offsets([len(ids) for ids in encoded]),
        )

    def decode_all(self, encoded: pa.ListArray) -> pa.BinaryArray:
        return pa.array(
            [
                self.splitting.decode_bytes(ids.values.to_numpy().tolist())
                for ids in encoded
            ],
            pa.binary(),
        )


def encode_documents(
    docs: DataFrame, rank_path: str, segment_chars: int = SEGMENT_CHARS
) -> DataFrame:
    """Tokenize each row's full text, returning ``doc_id`` and the token ``ids``."""
    create_codec = _codec_factory(docs, rank_path, segment_chars)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = create_codec()
        for batch in slice_text_batches(batches, _SLICE_BYTES):
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "ids": codec.encode_all(batch["text"])}
            )

    return docs.select(doc_id(), text_or_empty()).mapInArrow(
        encode, "doc_id bigint, ids array<int>"
    )


def decode_documents(encoded: DataFrame, rank_path: str) -> DataFrame:
    """Decode each row's token ``ids``, returning ``doc_id`` and the ``decoded`` bytes.

    The output is binary because a token sequence may start or end in the middle of a character. Null IDs are skipped,
    and an out-of-vocabulary ID raises an error.
    """
    create_codec = _codec_factory(encoded, rank_path, SEGMENT_CHARS)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = create_codec()
        for batch in batches:
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "decoded": codec.decode_all(batch["ids"])}
            )

    ids = F.coalesce(F.array_compact(F.col("ids").cast("array<int>")), F.array()).alias(
        "ids"
    )
    return encoded.select(doc_id(), ids).mapInArrow(
        decode, "doc_id bigint, decoded binary"
    )


def round_trip(
    docs: DataFrame, rank_path: str, segment_chars: int = SEGMENT_CHARS
) -> DataFrame:
    """Encode and decode each row in a single pass, returning ``doc_id``, ``ids`` and ``decoded``."""
    create_codec = _codec_factory(docs, rank_path, segment_chars)

    def encode_and_decode(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        codec = create_codec()
        for batch in slice_text_batches(batches, _SLICE_BYTES):
            ids = codec.encode_all(batch["text"])
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "ids": ids,
                    "decoded": codec.decode_all(ids),
                }
            )

    schema = "doc_id bigint, ids array<int>, decoded binary"
    return docs.select(doc_id(), text_or_empty()).mapInArrow(encode_and_decode, schema)


def _codec_factory(
    df: DataFrame, rank_path: str, segment_chars: int
) -> Callable[[], Codec]:
    rank_broadcast = df.sparkSession.sparkContext.broadcast(
        Path(rank_path).read_bytes()
    )
    return lambda: Codec(rank_broadcast.value, segment_chars)

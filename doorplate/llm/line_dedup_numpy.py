"""NumPy implementation of line signatures and similarities, run in Arrow UDFs.

Pass ``NumpyLineDedupSettings`` to the ``line_dedup`` functions when executors can run Python. It uses the same
shingles, bands and threshold as the built-in implementation and takes half the CPU time. The permutations differ, so
LSH misses a different 1-2% of the pairs at the threshold.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from doorplate.llm.batches import (
    lengths_to_offsets,
    get_string_buffers,
    slice_text_batches,
)
from doorplate.llm.buckets import Shingling
from doorplate.llm.line_dedup import LineDedupSettings
from doorplate.llm.minhash import (
    compute_band_keys,
    compute_minhashes,
    vectorised_shingling,
)

_CACHE_SLICE_BYTES = 1 << 16
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class NumpyLineDedupSettings(LineDedupSettings):
    def with_bands(self, lines: DataFrame) -> DataFrame:
        width = self.shingle_chars
        num_permutations = self.bands * self.rows
        rows_per_band = self.rows

        def compute_bands(texts: pa.Array) -> pa.Array:
            batches = slice_text_batches(
                [pa.record_batch({"text": texts})], _CACHE_SLICE_BYTES
            )
            return compute_band_keys(
                np.vstack(
                    [
                        compute_minhashes(
                            *_hash_char_shingles(batch["text"], width), num_permutations
                        )
                        for batch in batches
                    ]
                ),
                rows_per_band,
            )

        signatures = lines.select(
            "node", F.arrow_udf(compute_bands, "array<bigint>")("line").alias("bands")
        )
        return signatures.groupBy("node", "bands").agg(F.count("*").alias("times"))

    def shingling(self) -> Shingling:
        return vectorised_shingling(
            partial(_hash_char_shingles, width=self.shingle_chars), _CACHE_SLICE_BYTES
        )


def _hash_char_shingles(lines: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat array of the hashes of all ``width``-character shingles, and each line's offset into it.

    Newlines cannot occur within a line, so they serve as separators and as padding for short lines. Hashing reads four
    UTF-16 code units at a time.
    """
    data, _ = get_string_buffers(
        pc.binary_join_element_wise(lines, "", "\n" * (width + 3))
    )
    code_units = np.frombuffer(str(data, "utf-8", "replace").encode("utf-16-le"), "<u2")
    boundaries = np.flatnonzero(np.diff(code_units != ord("\n"), prepend=False))
    shingle_counts = np.maximum(boundaries[1::2] - boundaries[::2] - width + 1, 1)
    num_positions = len(code_units) - width - 3
    is_start = (code_units[:num_positions] != ord("\n")) & (
        code_units[width - 1 :][:num_positions] != ord("\n")
    )
    is_start[boundaries[::2]] = True

    packed_units = np.ndarray(
        len(code_units) - 3, "<u8", code_units, strides=(2,)
    ).copy()
    hashes = np.zeros(num_positions, np.uint64)
    for offset in range(0, width, 4):
        hashes ^= packed_units[offset:][:num_positions] << 16 * max(
            offset + 4 - width, 0
        )
        hashes *= _HASH_MULTIPLIER
        hashes ^= hashes >> 32
        hashes *= _HASH_MULTIPLIER
    return hashes[is_start], lengths_to_offsets(shingle_counts)

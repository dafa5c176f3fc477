"""Stupid backoff language-model scoring (Brants et al., 2007), using joins against hash-partitioned count tables.

A word's score is its relative frequency given the longest context it was seen with, multiplied by ``alpha`` for each
backoff step. An out-of-vocabulary word scores ``alpha`` times as much as a word seen once. A document's own n-grams are
subtracted from the counts used to score it (leave-one-out); otherwise all of its n-grams would count as seen. A to Z
are lowercased, contexts do not cross document boundaries, and n-grams are represented as 64-bit hashes.

Documents are grouped into blocks of a few megabytes. For each n-gram order:

1. Each block is exploded into n-grams, which are pre-aggregated within the block and partitioned by hash. A block
   emits each distinct n-gram once, however frequent it is.
2. Each partition sums these partial counts into its shard of the count table and joins it to every block's n-grams.

The counts are then shuffled back to their blocks, where word scores are summed per document. All n-grams sent from one
block to one partition are packed into a single row, and no count table is ever broadcast or collected.

A block writes to at most ``fan_out`` partitions. With more blocks than that, a tree aggregation merges them into
bundles, which are treated as blocks with finer partitions and propagate the totals back. The row count at each level
therefore grows linearly with the corpus, and at any scale a group holds about one block's worth of n-grams, even the
group containing the most common word.

For counts that need to be persisted, inspected or reused, see ``ngram_tables``.

Every input row produces one output row, and duplicate rows count as separate documents. A text that is null or has no
words gets a null perplexity and a score of 0. Other columns are not read. Texts are never truncated, and an empty table
produces no rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from doorplate.llm.batches import (
    to_binary_array,
    lengths_to_offsets,
    get_string_buffers,
    release_freed_memory,
    find_run_offsets,
    slice_text_batches,
    hash_words,
)
from doorplate.llm.corpus import doc_id, stored, text_or_empty
from doorplate.llm.ngrams import hash_ngrams, stable_argsort
from doorplate.session import tuned

BLOCK_BYTES = 4 << 20
FAN_OUT = 256

_HASH_SLICE_BYTES = 1 << 18
_BLOCK_COUNTS_SCHEMA = (
    "block bigint, scored boolean, partition bigint, ngrams binary, counts binary"
)
_CORPUS_COUNTS_SCHEMA = (
    "block bigint, scored boolean, partition bigint, totals binary, occurrences bigint"
)

# Rows can be megabytes in size, so Parquet must check its page and row group sizes after every row. A task sorts all of
# its rows in memory before counting the first group, so shuffle partitions are sized to hold only a few groups.
_LARGE_ROW_CONF = {
    "parquet.page.size.row.check.min": "1",
    "parquet.block.size": str(16 << 20),
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(24 << 20),
}


def score_documents(
    docs: DataFrame,
    corpus: DataFrame | None = None,
    order: int = 3,
    alpha: float = 0.4,
    block_bytes: int = BLOCK_BYTES,
    fan_out: int = FAN_OUT,
) -> DataFrame:
    """Score ``docs`` against the n-gram counts of ``corpus``, or leave-one-out against ``docs`` if no corpus is given.

    Each output row has ``doc_id``, ``n_words``, ``n_unknown`` (out-of-vocabulary words), ``log10_score`` summed over
    the words, and ``perplexity``, which is low for typical or duplicated text and high for noise. Scores are not
    normalised. ``block_bytes`` and ``fan_out`` affect only performance.
    """
    if fan_out < 2:
        raise ValueError("fan_out must be at least 2.")
    blocks = _build_blocks(docs, block_bytes, counted=corpus is None, scored=True)
    if corpus is not None:
        blocks = blocks.unionByName(
            _build_blocks(corpus, block_bytes, counted=True, scored=False)
        )
    with tuned(docs.sparkSession, _LARGE_ROW_CONF):
        blocks = stored(blocks.withColumn("block", F.monotonically_increasing_id()))
        num_blocks = max(blocks.count(), 1)
        num_partitions, counts = min(num_blocks, fan_out), []
        for n in range(1, order + 1):
            totals = _lookup_corpus_counts(
                _count_block_ngrams(blocks, n, num_partitions),
                num_blocks,
                num_partitions,
                fan_out,
            )
            counts.append(stored(totals.withColumn("n", F.lit(n))))
    total_words = counts[0].agg(F.zeroifnull(F.sum("occurrences"))).first()[0]
    leave_one_out = corpus is None

    def score_block(block: pa.Table, corpus_counts: pa.Table) -> pa.Table:
        return _compute_scores(
            _deserialize_block(block["documents"][0]),
            corpus_counts,
            total_words,
            order,
            alpha,
            leave_one_out,
        )

    counts = reduce(DataFrame.unionByName, counts).filter("scored").groupBy("block")
    schema = "doc_id bigint, n_words bigint, n_unknown bigint, log10_score double"
    scores = (
        blocks.filter("scored")
        .groupBy("block")
        .cogroup(counts)
        .applyInArrow(score_block, schema)
    )
    return scores.withColumn(
        "perplexity", F.pow(10.0, F.try_divide(-F.col("log10_score"), "n_words"))
    )


def _build_blocks(
    docs: DataFrame, block_bytes: int, counted: bool, scored: bool
) -> DataFrame:
    """Group whole documents into blocks, each serialized as one compressed Arrow batch."""

    def serialize_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches, block_bytes):
            sink = pa.BufferOutputStream()
            with pa.ipc.new_stream(
                sink, batch.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")
            ) as stream:
                stream.write_batch(batch)
            yield pa.record_batch({"documents": [sink.getvalue().to_pybytes()]})
        release_freed_memory()

    blocks = docs.select(doc_id(), text_or_empty()).mapInArrow(
        serialize_blocks, "documents binary"
    )
    return blocks.withColumns({"counted": F.lit(counted), "scored": F.lit(scored)})


def _deserialize_block(documents: pa.BinaryScalar) -> pa.RecordBatch:
    return pa.ipc.open_stream(documents.as_buffer()).read_next_batch()


def _count_block_ngrams(blocks: DataFrame, n: int, num_partitions: int) -> DataFrame:
    """Return the sorted distinct ``ngrams`` and their ``counts`` for each block and partition (a hash range)."""

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, documents in enumerate(batch["documents"]):
                chunks = slice_text_batches(
                    [_deserialize_block(documents)], _HASH_SLICE_BYTES
                )
                ngrams = np.sort(
                    np.concatenate(
                        [
                            hash_ngrams(*hash_words(chunk["text"]), n)[0]
                            for chunk in chunks
                        ]
                    )
                )
                run_offsets = find_run_offsets(ngrams)
                counts = (
                    np.diff(run_offsets).astype(np.int32)
                    * batch["counted"][row].as_py()
                )
                yield _dealt(
                    batch["block"][row],
                    batch["scored"][row],
                    ngrams[run_offsets[:-1]],
                    counts,
                    num_partitions,
                )
        release_freed_memory()

    return blocks.mapInArrow(count_ngrams, _BLOCK_COUNTS_SCHEMA)


def _dealt(
    block: pa.Scalar,
    scored: pa.Scalar,
    ngrams: np.ndarray,
    counts: np.ndarray,
    num_partitions: int,
) -> pa.RecordBatch:
    """Partition sorted n-grams into one row per hash range. Any multiple of ``num_partitions`` subdivides the ranges."""
    partition_ids = ((ngrams >> 32) * np.uint64(num_partitions) >> 32).view(np.int64)
    offsets = find_run_offsets(partition_ids)
    return pa.record_batch(
        {
            "block": pa.repeat(block, len(offsets) - 1),
            "scored": pa.repeat(scored, len(offsets) - 1),
            "partition": partition_ids[offsets[:-1]],
            "ngrams": to_binary_array(ngrams, offsets).cast(pa.binary()),
            "counts": to_binary_array(counts, offsets).cast(pa.binary()),
        }
    )


class _CountTable:
    """The sorted distinct ``ngrams`` and summed ``counts`` of one group of partial-count rows."""

    def __init__(self, rows: pa.Table):
        (ngrams, byte_offsets), (counts, _) = (
            get_string_buffers(rows[name].combine_chunks())
            for name in ("ngrams", "counts")
        )
        # Counts are int32 for a block and int64 for a bundle.
        counts = counts.view(np.int64 if len(counts) == len(ngrams) else np.int32)
        ngrams = ngrams.view(np.uint64)
        self._cuts = byte_offsets // 8
        sort_order = stable_argsort(ngrams)
        self._entries = np.empty(len(ngrams), np.int64)
        run_offsets = find_run_offsets(ngrams[sort_order])
        self._entries[sort_order] = np.repeat(
            np.arange(len(run_offsets) - 1), np.diff(run_offsets)
        )
        self._senders = rows.select(["block", "scored", "partition"])
        self._occurrences = np.diff(lengths_to_offsets(counts)[self._cuts])
        self.ngrams, self.counts = ngrams[sort_order[run_offsets[:-1]]], np.bincount(
            self._entries, counts
        ).astype(np.int64)

    def joined(self, totals: np.ndarray) -> pa.Table:
        """Join ``totals``, which has one value per n-gram in this table, back to the input rows."""
        row_totals = to_binary_array(totals[self._entries], self._cuts).cast(
            pa.binary()
        )
        return self._senders.append_column("totals", row_totals).append_column(
            "occurrences", pa.array(self._occurrences)
        )


def _lookup_corpus_counts(
    block_counts: DataFrame, num_blocks: int, num_partitions: int, fan_out: int
) -> DataFrame:
    """Return, for each row, the corpus-wide ``totals`` of its n-grams in the same order, and its own ``occurrences``."""

    def count_and_join(rows: pa.Table) -> pa.Table:
        table = _CountTable(rows)
        return table.joined(table.counts)

    if num_blocks <= fan_out:
        return block_counts.groupBy("partition").applyInArrow(
            count_and_join, _CORPUS_COUNTS_SCHEMA
        )

    num_bundles = -(-num_blocks // fan_out)
    num_splits = min(num_bundles, fan_out)

    def merge_counts(rows: pa.Table) -> pa.Table:
        table = _CountTable(rows)
        return pa.table(
            _dealt(
                rows["bundle"][0],
                pa.scalar(True),
                table.ngrams,
                table.counts,
                num_partitions * num_splits,
            )
        )

    def propagate_totals(rows: pa.Table, bundle_totals: pa.Table) -> pa.Table:
        totals, _ = get_string_buffers(
            bundle_totals.sort_by("finer")["totals"].combine_chunks()
        )
        return _CountTable(rows).joined(totals.view(np.int64))

    bundled = stored(
        block_counts.withColumn(
            "bundle", F.pmod(F.xxhash64("block"), F.lit(num_bundles))
        )
    )
    groups = bundled.groupBy("bundle", "partition")
    bundle_totals = stored(
        _lookup_corpus_counts(
            groups.applyInArrow(merge_counts, _BLOCK_COUNTS_SCHEMA),
            num_bundles,
            num_partitions * num_splits,
            fan_out,
        )
    )
    bundle_totals = bundle_totals.selectExpr(
        "block AS bundle",
        f"partition DIV {num_splits} AS coarse",
        "partition AS finer",
        "totals",
    )
    return groups.cogroup(bundle_totals.groupBy("bundle", "coarse")).applyInArrow(
        propagate_totals, _CORPUS_COUNTS_SCHEMA
    )


def _compute_scores(
    documents: pa.RecordBatch,
    corpus_counts: pa.Table,
    total_words: int,
    order: int,
    alpha: float,
    leave_one_out: bool,
) -> pa.Table:
    words, offsets = hash_words(documents["text"])
    lengths = np.diff(offsets)
    doc_indices = np.repeat(np.arange(len(documents)), lengths)
    corpus_counts = corpus_counts.sort_by("partition")

    def get_counts_by_end_position(n: int) -> tuple[np.ndarray, np.ndarray]:
        ngrams, end_positions = hash_ngrams(words, offsets, n)
        sort_order = stable_argsort(ngrams)
        ngrams = ngrams[sort_order]
        positions = end_positions[sort_order]
        totals = get_string_buffers(
            corpus_counts["totals"]
            .filter(corpus_counts["n"].to_numpy() == n)
            .combine_chunks()
        )[0].view(np.int64)
        in_doc_counts = np.diff(find_run_offsets(ngrams, doc_indices[positions]))
        counts = np.zeros(len(words), np.int64)
        counts[positions] = np.repeat(
            totals, np.diff(find_run_offsets(ngrams))
        ) - leave_one_out * np.repeat(in_doc_counts, in_doc_counts)
        return counts, end_positions

    lower_order_counts, _ = get_counts_by_end_position(1)
    is_unknown = lower_order_counts == 0
    scores = (
        np.where(is_unknown, alpha, lower_order_counts)
        / np.maximum(total_words - leave_one_out * lengths, 1)[doc_indices]
    )
    for n in range(2, order + 1):
        counts, end_positions = get_counts_by_end_position(n)
        seen_positions = np.flatnonzero(counts)
        scores[end_positions] *= alpha
        scores[seen_positions] = (
            counts[seen_positions] / lower_order_counts[seen_positions - 1]
        )
        lower_order_counts = counts
    return pa.table(
        {
            "doc_id": documents["doc_id"],
            "n_words": lengths,
            "n_unknown": np.bincount(doc_indices[is_unknown], minlength=len(documents)),
            "log10_score": np.bincount(
                doc_indices, np.log10(scores), len(documents)
            ).astype(float),
        }
    )

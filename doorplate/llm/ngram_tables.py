"""Stupid backoff scoring from a plain n-gram table, which can be written once and reused to score other documents.

A word is scored by the longest observed n-gram that ends in it, which implies that all shorter ones were observed too.
Each n-gram can therefore store its ``gain`` in log score over backing off to the next shorter one, and a document's
score is a sum over a single join of its n-grams to the table. The scores match those of ``backoff.score_documents``
given a corpus. That function packs its n-grams and is cheaper when the counts are used only once.

N-grams are pre-aggregated per document before any shuffle, and the joins are structured so that adaptive query
execution can split the skewed partitions of frequent words. Null texts and texts without words have no n-grams, and
duplicate rows are counted and scored once per occurrence. Other columns are not read, texts are never truncated, and
empty input produces no rows.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from doorplate.llm.batches import find_run_offsets, slice_text_batches, hash_words
from doorplate.llm.corpus import doc_id, row_key, stored, text_or_empty
from doorplate.llm.ngrams import hash_ngrams, stable_argsort
from doorplate.operators.joins import lookup

_SLICE_BYTES = 1 << 20


def count_ngrams(corpus: DataFrame, order: int = 3) -> DataFrame:
    """Return one row per distinct n-gram with ``n`` <= ``order``, identified by its hash ``ngram``.

    ``count`` is the number of occurrences, ``share`` is the relative frequency given the first ``n - 1`` words, and
    ``gain`` is the log10 ratio of that share to the share of the last ``n - 1`` words. For a unigram, the gain is
    relative to a word seen once.
    """
    grouped_ngrams = _explode_ngrams(corpus, order).groupBy(
        "n", "ngram", "context", "fallback"
    )
    counts = stored(grouped_ngrams.agg(F.sum("times").alias("count")))
    total_words = _count_corpus_words(counts)
    context_counts = counts.filter(F.col("n") < order).selectExpr(
        "n + 1 AS n", "ngram AS context", "count AS of_context"
    )
    relative_freq = (
        F.col("count") / F.coalesce("of_context", F.lit(total_words))
    ).alias("share")
    frequencies = stored(
        lookup(counts, context_counts, ["n", "context"]).select(
            "n", "ngram", "fallback", "count", relative_freq
        )
    )
    backoff_frequencies = frequencies.filter(F.col("n") < order).selectExpr(
        "n + 1 AS n", "ngram AS fallback", "share AS of_fallback"
    )
    gain = F.log10(F.coalesce(F.col("share") / F.col("of_fallback"), "count")).alias(
        "gain"
    )
    return lookup(frequencies, backoff_frequencies, ["n", "fallback"]).select(
        "n", "ngram", "count", "share", gain
    )


def score_by_table(
    docs: DataFrame, ngram_table: DataFrame, order: int = 3, alpha: float = 0.4
) -> DataFrame:
    """Score ``docs`` against a materialized result of ``count_ngrams``, whose order must be at least ``order``.

    Returns ``doc_id``, ``n_words``, ``n_unknown``, ``log10_score`` and ``perplexity`` for each row. ``perplexity`` is
    null for a document with no words.
    """
    ngrams = _explode_ngrams(docs, order).drop("context", "fallback")
    joined = lookup(
        ngrams,
        ngram_table.filter(F.col("n") <= order).select("n", "ngram", "gain"),
        ["n", "ngram"],
    )
    totals = joined.groupBy("row_key").agg(
        F.expr("sum(times) FILTER (WHERE n = 1) AS words"),
        F.expr("sum(times) FILTER (WHERE n = 1 AND gain IS NULL) AS unseen"),
        F.sum(F.col("times") * F.coalesce("gain", F.lit(math.log10(alpha)))).alias(
            "gains"
        ),
    )
    doc_keys = stored(docs.select(doc_id(), row_key()))
    totals_with_copies = (
        doc_keys.groupBy("row_key")
        .agg(F.count("*").alias("copies"))
        .join(totals, "row_key")
    )
    scores = lookup(doc_keys, totals_with_copies, ["row_key"]).selectExpr(
        "doc_id",
        "zeroifnull(words DIV copies) AS n_words",
        "zeroifnull(unseen DIV copies) AS n_unknown",
        f"zeroifnull((gains - words * {math.log10(_count_corpus_words(ngram_table))!r}D) / copies) AS log10_score",
    )
    return scores.withColumn(
        "perplexity", F.pow(10.0, F.try_divide(-F.col("log10_score"), "n_words"))
    )


def _count_corpus_words(counts: DataFrame) -> int:
    return counts.filter("n = 1").agg(F.sum("count")).first()[0] or 1


def _explode_ngrams(docs: DataFrame, order: int) -> DataFrame:
    """Return one row per input row and distinct n-gram, with its occurrence count in ``times``.

    ``context`` and ``fallback`` are the hashes of the n-gram's first and last ``n - 1`` words.
    """

    def extract_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches, _SLICE_BYTES):
            word_hashes, offsets = hash_words(batch["text"])
            doc_indices = np.repeat(np.arange(len(batch)), np.diff(offsets))
            lower_order_hashes = np.zeros(len(word_hashes), np.int64)
            for n in range(1, order + 1):
                hashes, end_positions = hash_ngrams(word_hashes, offsets, n)
                sort_order = stable_argsort(hashes)
                run_offsets = find_run_offsets(
                    hashes[sort_order], doc_indices[end_positions[sort_order]]
                )
                first_indices = sort_order[run_offsets[:-1]]
                yield pa.record_batch(
                    {
                        "row_key": batch["row_key"].take(
                            doc_indices[end_positions[first_indices]]
                        ),
                        "n": np.full(len(first_indices), n, np.int32),
                        "ngram": hashes[first_indices].view(np.int64),
                        "context": lower_order_hashes[end_positions[first_indices] - 1],
                        "fallback": lower_order_hashes[end_positions[first_indices]],
                        "times": np.diff(run_offsets),
                    }
                )
                lower_order_hashes[end_positions] = hashes.view(np.int64)

    schema = "row_key bigint, n int, ngram bigint, context bigint, fallback bigint, times bigint"
    return docs.select(row_key(), text_or_empty()).mapInArrow(extract_ngrams, schema)

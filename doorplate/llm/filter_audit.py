"""Audit the overlap between corpus filters: what each removes under every ordering, and how many good documents it drops.

A byte transducer scans each text once, and the result is reduced to one pass/fail flag per filter. The outcome of any
filter ordering depends only on the number of documents with each combination of flags, so orderings are evaluated on
those few aggregate counts instead of on the documents. Text is never shuffled.

Null text is treated as empty, a null language maps to the part "", and texts are never truncated. A value exactly at a
threshold passes. Every row is counted, including duplicates. Rows with the same id are not treated as duplicates of
each other, and a null id compares neither lower nor higher than any other id. A document has a label if any of its rows
in ``labels`` does. Empty input produces empty output, and other columns are ignored.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import permutations

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from doorplate.functions.text import literal
from doorplate.llm.batches import slice_text_batches
from doorplate.llm.byte_transducer import COUNT_COLUMNS, ByteTransducer
from doorplate.llm.corpus import doc_id, stored, text_or_empty
from doorplate.operators.joins import lookup

FILTER_CODES = "ABCDE"

# Small enough for each slice's working arrays to fit in the CPU cache.
_SLICE_BYTES = 1 << 17


@dataclass(frozen=True)
class FilterSettings:
    """Thresholds for the document filters.

    A: too few words. B: too few distinct words. C: too many uppercase letters. D: contains any of ``symbols``.
    E: exact duplicate of a document with a lower id.
    """

    min_words: int = 200
    min_distinct_percent: int = 50
    max_capital_percent: int = 3
    symbols: str = "#$%&*|"

    def failures(self) -> list[Column]:
        return [
            F.col("n_words") < self.min_words,
            100 * F.col("n_distinct_words")
            < self.min_distinct_percent * F.col("n_words"),
            100 * F.col("n_capitals")
            > self.max_capital_percent * F.col("n_code_points"),
            F.col("n_symbols") > 0,
            F.col("doc_id") > F.col("first_id"),
        ]


def audit_filters(
    docs: DataFrame, labels: DataFrame, settings: FilterSettings = FilterSettings()
) -> DataFrame:
    """Run ``audit_filter_orders`` on the five filters configured by ``settings``, using the language as ``part``."""
    return audit_filter_orders(evaluate_filters(docs, settings), labels)


def evaluate_filters(
    docs: DataFrame, settings: FilterSettings = FilterSettings()
) -> DataFrame:
    """Return ``doc_id``, ``part``, the transducer counts and ``failed`` (the codes of the failed filters) for each row.

    Exact duplicates are detected by comparing SHA-256 digests.
    """
    transducer = ByteTransducer(settings.symbols)

    def compute_text_stats(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches, _SLICE_BYTES):
            passthrough_columns = {
                name: batch[name] for name in ("doc_id", "part", "digest")
            }
            yield pa.record_batch(passthrough_columns | transducer.count(batch["text"]))

    texts = docs.select(
        doc_id(),
        F.coalesce(F.col("lang").cast("string"), F.lit("")).alias("part"),
        text_or_empty(),
    )
    schema = ", ".join(
        [
            "doc_id bigint, part string, digest binary",
            *(f"{name} bigint" for name in COUNT_COLUMNS),
        ]
    )
    text_stats = stored(
        texts.withColumn("digest", F.unhex(F.sha2("text", 256))).mapInArrow(
            compute_text_stats, schema
        )
    )
    id_ranges = text_stats.groupBy("digest").agg(
        F.min("doc_id").alias("first_id"), F.max("doc_id").alias("last_id")
    )
    failed_codes = F.concat_ws(
        "",
        *(
            F.when(condition, code)
            for code, condition in zip(FILTER_CODES, settings.failures())
        ),
    )
    joined = lookup(text_stats, id_ranges.filter("first_id < last_id"), ["digest"])
    return joined.select("doc_id", "part", *COUNT_COLUMNS, failed_codes.alias("failed"))


def audit_filter_orders(
    filter_results: DataFrame, labels: DataFrame, filter_codes: str = FILTER_CODES
) -> DataFrame:
    """Return document counts per ``part``, ``filter_order`` (a permutation of the distinct ``filter_codes``) and ``step``.

    ================  =========================================================================================
    ``kept``          remaining after this step
    ``removed``       removed by this step
    ``redundant``     failing this filter, but already removed by an earlier step
    ``unique_fails``  failing only this filter
    ``good_lost``     removed by this step, with ``quality`` = 1 in ``labels``
    ``toxic_lost``    removed by this step, with ``toxic`` = 1 in ``labels``
    ``shapley``       removed by this filter, summed over all orderings (Shapley value * number of orderings)
    ================  =========================================================================================

    ``filter_results`` must have ``doc_id``, ``part`` and ``failed``, whose codes may represent any set of filters.
    """
    doc_labels = labels.groupBy(doc_id()).agg(
        F.expr("bool_or(quality = 1) AS good"), F.expr("bool_or(toxic = 1) AS toxic")
    )
    combination_counts = (
        lookup(
            filter_results.select("doc_id", "part", "failed"),
            doc_labels.filter("doc_id IS NOT NULL"),
            ["doc_id"],
        )
        .groupBy("part", "failed")
        .agg(
            F.count("*").alias("documents"),
            F.count_if("good").alias("good"),
            F.count_if("toxic").alias("toxic"),
        )
    )
    order_literals = ", ".join(
        literal("".join(order)) for order in permutations(filter_codes)
    )
    steps = (
        combination_counts.selectExpr(
            "*", f"explode(array({order_literals})) AS filter_order"
        )
        .selectExpr("*", f"explode(sequence(1, {len(filter_codes)})) AS step")
        .selectExpr(
            "*",
            "contains(failed, substr(filter_order, step, 1)) AS fails",
            "translate(failed, left(filter_order, step - 1), '') <> failed AS gone",
        )
    )
    # Shapley value: each filter that a document fails is the first to remove it in an equal share of the orderings.
    metrics = {
        "kept": ("NOT fails AND NOT gone", "documents"),
        "removed": ("fails AND NOT gone", "documents"),
        "redundant": ("fails AND gone", "documents"),
        "unique_fails": ("fails AND length(failed) = 1", "documents"),
        "good_lost": ("fails AND NOT gone", "good"),
        "toxic_lost": ("fails AND NOT gone", "toxic"),
        "shapley": (
            "fails",
            f"documents * ({math.factorial(len(filter_codes))} DIV length(failed))",
        ),
    }
    agg_exprs = (
        F.expr(f"sum(if({condition}, {value}, 0L)) AS {name}")
        for name, (condition, value) in metrics.items()
    )
    return steps.groupBy("part", "filter_order", "step").agg(*agg_exprs)

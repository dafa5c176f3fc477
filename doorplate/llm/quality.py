"""Document quality filters with adaptive thresholds per language and source.

German words are longer than French ones, and a programming forum has more symbols than a newspaper, so no fixed
threshold suits them all. Each signal is summarized in a quantile sketch per language and source, thresholds are set a
few interquartile ranges (IQRs) beyond the quartiles, and documents are joined to the thresholds of their group. The
thresholds remove nothing from a group without outliers.

Null text has no words. A null language or source forms its own group. Duplicate rows are each counted and evaluated,
thresholds are inclusive, and empty input returns no rows. Other columns are not read. Texts are never truncated.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from doorplate.llm import quantile_sketch
from doorplate.llm.corpus import (
    WORD_PATTERN,
    doc_id,
    row_key,
    stored,
    row_struct,
    text_or_empty,
)
from doorplate.operators.joins import lookup

GROUP_KEYS = ("lang", "source")
COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


@dataclass(frozen=True)
class Signal:
    """The ratio of two counts, ``part / whole``. ``least_spread`` is the minimum IQR, for near-constant values."""

    name: str
    part: str
    whole: str
    least_spread: float
    has_floor: bool = False


SIGNALS = (
    Signal("word_length", "word_chars", "n_words", 0.25, has_floor=True),
    Signal("symbols", "n_symbols", "n_words", 0.02),
    Signal("capitals", "n_capitals", "word_chars", 0.03),
    Signal("duplicate_lines", "n_dup_lines", "n_lines", 0.1),
    Signal("repeated_words", "n_repeat_words", "n_words", 0.1),
)


def compute_text_statistics(docs: DataFrame) -> DataFrame:
    """Return each row's keys, group columns and counts computed over its full text.

    ``word_chars``: characters in words. ``n_symbols``: any of ``#*$%&|<>``. ``n_lines``: lines containing a word, of
    which ``n_dup_lines`` duplicate an earlier line. ``n_repeat_words``: words in a trigram that occurs more than once.
    """
    tokenized = docs.select(
        doc_id(),
        row_key(),
        text_or_empty(),
        *(F.col(name).cast("string") for name in GROUP_KEYS),
    ).withColumns(
        {
            "words": F.regexp_extract_all("text", F.lit(WORD_PATTERN), 0),
            "lines": F.filter(
                F.split("text", "\n"), lambda line: line.rlike(WORD_PATTERN)
            ),
        }
    )
    counts = {
        "n_words": F.size("words"),
        "word_chars": F.length(F.array_join("words", "")),
        "n_symbols": F.regexp_count("text", F.lit("[#*$%&|<>]")),
        "n_capitals": F.regexp_count("text", F.lit(r"\p{Lu}")),
        "n_lines": F.size("lines"),
        "n_dup_lines": F.size("lines") - F.size(F.array_distinct("lines")),
        "n_repeat_words": F.expr(
            "size(array_distinct(flatten(transform(repeats, i -> array(i, i + 1, i + 2)))))"
        ),
    }
    counts = [count.cast("bigint").alias(name) for name, count in counts.items()]
    return _with_repeated_trigrams(tokenized).select(
        "doc_id", "row_key", *GROUP_KEYS, *counts
    )


def _with_repeated_trigrams(tokenized: DataFrame) -> DataFrame:
    """Add ``repeats``, the start positions of repeated trigrams in ``words``. Texts without repeats skip the sort."""
    trigram_hashes = "transform(sequence(2, size(words) - 1), i -> xxhash64(words[i - 2], words[i - 1], words[i]))"
    sorted_trigrams = "sort_array(transform(runs, (run, place) -> named_struct('run', run, 'place', place)))"
    is_duplicate = (
        "this.run = get(ordered, i - 1).run OR this.run = get(ordered, i + 1).run"
    )
    return (
        tokenized.withColumn(
            "runs", F.expr(f"if(size(words) > 3, {trigram_hashes}, array())")
        )
        .withColumn(
            "ordered",
            F.expr(
                f"if(size(array_distinct(runs)) < size(runs), {sorted_trigrams}, array())"
            ),
        )
        .withColumn(
            "repeats", F.expr(f"filter(ordered, (this, i) -> {is_duplicate}).place")
        )
    )


def build_signal_sketches(
    statistics: DataFrame, signals: Sequence[Signal] = SIGNALS
) -> DataFrame:
    """Build one quantile sketch per language, source and signal. Sketches from separate batches can be unioned."""
    values = statistics.select(
        *GROUP_KEYS, F.explode(_values(signals)).alias("signal", "value")
    )
    return quantile_sketch.build_sketches(values, [*GROUP_KEYS, "signal"], "value")


def compute_adaptive_thresholds(
    sketches: DataFrame,
    signals: Sequence[Signal] = SIGNALS,
    iqr_multiplier: float = 3.0,
    min_documents: int = 30,
) -> DataFrame:
    """Return ``limits`` per language and source, mapping each signal to its ``low`` and ``high`` bounds.

    The bounds lie ``iqr_multiplier`` IQRs beyond the quartiles. A group with fewer than ``min_documents`` documents
    falls back to the merged sketch of its language, or to that of the whole corpus if the language is also too small.
    """

    def estimate_quartiles(group_cols: Sequence[str], output_col: str) -> DataFrame:
        keys = [*group_cols, "signal"]
        estimates = quantile_sketch.estimate_quantiles(
            quantile_sketch.merge_sketches(sketches, keys),
            keys,
            {"q1": 0.25, "q3": 0.75},
        )
        has_enough_docs = F.col("count") >= (min_documents if group_cols else 0)
        return estimates.select(
            *keys, F.when(has_enough_docs, F.struct("q1", "q3")).alias(output_col)
        )

    joined = lookup(
        estimate_quartiles(GROUP_KEYS, "of_group"),
        estimate_quartiles(["lang"], "of_language"),
        ["lang", "signal"],
    )
    joined = lookup(joined, estimate_quartiles([], "of_corpus"), ["signal"])
    quartiles = F.coalesce("of_group", "of_language", "of_corpus")
    min_iqr = _to_map_column(
        {signal.name: F.lit(signal.least_spread) for signal in signals}
    )[F.col("signal")]
    margin = iqr_multiplier * F.greatest(quartiles.q3 - quartiles.q1, min_iqr)
    has_lower_bound = F.col("signal").isin(
        [signal.name for signal in signals if signal.has_floor]
    )
    bounds = F.struct(
        F.when(has_lower_bound, quartiles.q1 - margin).alias("low"),
        (quartiles.q3 + margin).alias("high"),
    )
    return joined.groupBy(*GROUP_KEYS).agg(
        F.map_from_entries(F.collect_list(F.struct("signal", bounds))).alias("limits")
    )


def evaluate_document_quality(
    docs: DataFrame,
    signals: Sequence[Signal] = SIGNALS,
    thresholds: DataFrame | None = None,
    min_words: int = 50,
) -> DataFrame:
    """Return each row's statistics and quality check results. ``thresholds`` default to those computed from ``docs``.

    ``base_failed``: fewer than ``min_words`` words, or over half of them in repeated trigrams. ``failed_signals``: the
    signals outside the limits of the row's group, empty if the group has no limits. ``kept``: both checks passed.
    """
    statistics = compute_text_statistics(docs)
    if thresholds is None:
        statistics = stored(statistics)
        thresholds = stored(
            compute_adaptive_thresholds(
                stored(build_signal_sketches(statistics, signals)), signals
            )
        )

    def is_out_of_bounds(name: Column, value: Column) -> Column:
        bounds = F.try_element_at("limits", name)
        return (value < bounds.low) | (value > bounds.high)

    checks = {
        "base_failed": (F.col("n_words") < min_words)
        | (2 * F.col("n_repeat_words") > F.col("n_words")),
        "failed_signals": F.map_keys(F.map_filter(_values(signals), is_out_of_bounds)),
    }
    evaluated = (
        lookup(statistics, thresholds, GROUP_KEYS).withColumns(checks).drop("limits")
    )
    return evaluated.withColumn(
        "kept", ~F.col("base_failed") & (F.size("failed_signals") == 0)
    )


def filter_quality_documents(docs: DataFrame, **options) -> DataFrame:
    """Return the unmodified rows of ``docs`` that pass ``evaluate_document_quality`` with the given options."""
    rejected_keys = (
        evaluate_document_quality(docs, **options)
        .filter("NOT kept")
        .select("row_key")
        .distinct()
    )
    return lookup(
        docs.select(row_key(), row_struct()), rejected_keys, ["row_key"], "left_anti"
    ).select("row.*")


def _values(signals: Sequence[Signal]) -> Column:
    return _to_map_column(
        {signal.name: F.try_divide(signal.part, signal.whole) for signal in signals}
    )


def _to_map_column(values: dict[str, Column]) -> Column:
    return F.map_from_arrays(F.lit(list(values)), F.array(*values.values()))

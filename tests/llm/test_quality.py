import random
import re
from collections import Counter

import numpy as np
import pytest

from doorplate.llm import quality, quantile_sketch
from tests.llm.support import (
    expected_document_rows,
    collect_sorted,
    make_documents_df,
    sort_rows,
    make_records,
    make_edge_case_records,
    generate_text,
    make_record,
    split_words,
)


def reference_counts(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for offset in range(3)
    }
    symbol_count = len(re.findall("[#*$%&|<>]", text or ""))
    return (
        len(words),
        sum(map(len, words)),
        symbol_count,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_counts_and_base_rules_match_reference(spark):
    half_repeated = (
        f"{generate_text(1, 15)} {generate_text(2, 30)} {generate_text(1, 15)}"
    )
    texts = [
        "a a a",
        "a a a a",
        "a b c x a b c",
        "ab c d a bc d",
        "x\n\nx\n \n \nx \nx",
        "#*$%&|<>!",
        half_repeated,
    ]
    records = (
        make_records([*texts, generate_text(3, 49), generate_text(3, 50)])
        + make_edge_case_records()
    )
    counts = [reference_counts(row["text"]) for row in records]
    expected = [
        (row["doc_id"], *n, n[0] < 50 or 2 * n[4] > n[0])
        for row, n in zip(records, counts)
    ]
    quality_df = quality.evaluate_document_quality(make_documents_df(spark, records))
    assert collect_sorted(
        quality_df, "doc_id", *quality.COUNT_COLUMNS, "base_failed"
    ) == sort_rows(expected)


def test_quality_filter_uses_per_source_thresholds(spark):
    def generate_symbol_text(seed):
        return generate_text(seed, 80).replace(" ", "# ", 40)

    inliers = make_records(generate_text(seed, 80) for seed in range(130))
    inliers += make_records(map(generate_symbol_text, range(35)), 200, source="forum")
    inliers += make_records([generate_text("rare", 80)] * 2, 300, source=None)
    outliers = make_records(
        [
            generate_symbol_text(0),
            generate_text(0, 80).upper(),
            " ".join("abcdefghijklmnopqrstuvwxyz"),
            None,
        ],
        400,
    )
    outliers += make_records(
        [generate_symbol_text(1)], 500, source=None
    ) + make_records([generate_symbol_text(2)], 600, lang=None)
    assert collect_sorted(
        quality.filter_quality_documents(make_documents_df(spark, inliers + outliers))
    ) == expected_document_rows(inliers)


def test_merged_sketches_estimate_global_quantiles(spark):
    values = np.concatenate(
        [np.zeros(150), np.random.default_rng(0).lognormal(0, 3, 850)]
    )
    values_df = spark.createDataFrame(
        [(n % 7, float(v)) for n, v in enumerate(values)] + [(0, None)],
        "part int, v double",
    )
    probabilities = {"low": 0.1, "middle": 0.5, "high": 0.99}
    merged_df = quantile_sketch.merge_sketches(
        quantile_sketch.build_sketches(values_df, ["part"], "v"), []
    )
    count, *estimates = quantile_sketch.estimate_quantiles(
        merged_df, [], probabilities
    ).first()
    exact = np.quantile(values, list(probabilities.values()), method="inverted_cdf")
    assert count == 1000 and estimates == pytest.approx(
        exact, rel=quantile_sketch.RELATIVE_ERROR
    )


def test_empty_input_returns_no_rows(spark):
    assert (
        collect_sorted(quality.evaluate_document_quality(make_documents_df(spark, [])))
        == []
    )


def test_quality_flags_match_exact_quantile_thresholds(spark):
    def generate_symbol_text(seed):
        rng = random.Random(seed)
        return generate_text(seed, 60).replace(
            " ", "# ", min(int(rng.lognormvariate(seed % 3, 1)), 59)
        )

    sources = ["web", "wiki", "forum"] * 60 + ["rare", None] * 8
    records = [
        make_record(n, generate_symbol_text(n), "de" if n > 190 else "en", source)
        for n, source in enumerate(sources)
    ]
    symbol_ratios = {row["doc_id"]: row["text"].count("#") / 60 for row in records}

    def compute_upper_threshold(row):
        groups = (
            [
                other
                for other in records
                if all(other[k] == row[k] for k in quality.GROUP_KEYS[:n])
            ]
            for n in (2, 1, 0)
        )
        values = [
            symbol_ratios[other["doc_id"]]
            for other in next(group for group in groups if len(group) >= 30)
        ]
        q1, q3 = np.quantile(values, [0.25, 0.75], method="inverted_cdf")
        return q3 + 3 * max(q3 - q1, 0.02)

    actual_flags = dict(
        collect_sorted(
            quality.evaluate_document_quality(
                make_documents_df(spark, records), quality.SIGNALS[1:2]
            ),
            "doc_id",
            "kept",
        )
    )
    threshold_ratios = {
        row["doc_id"]: symbol_ratios[row["doc_id"]] / compute_upper_threshold(row)
        for row in records
    }
    flags_beyond_sketch_error = {
        n: ratio < 1 for n, ratio in threshold_ratios.items() if abs(ratio - 1) > 0.02
    }
    assert len(flags_beyond_sketch_error) > 185 and 3 < sum(
        not passed for passed in flags_beyond_sketch_error.values()
    )
    assert {
        n: actual_flags[n] for n in flags_beyond_sketch_error
    } == flags_beyond_sketch_error


def test_upper_threshold_is_inclusive(spark):
    limits_sql = "map('symbols', named_struct('low', double(NULL), 'high', 0.25D))"
    thresholds_df = spark.sql(
        f"SELECT 'en' AS lang, 'web' AS source, {limits_sql} AS limits"
    )
    docs_df = make_documents_df(
        spark,
        make_records(
            generate_text(0, 60).replace(" ", "# ", symbol_count)
            for symbol_count in (15, 16)
        ),
    )
    assert collect_sorted(
        quality.evaluate_document_quality(docs_df, thresholds=thresholds_df),
        "doc_id",
        "kept",
    ) == [(0, True), (1, False)]

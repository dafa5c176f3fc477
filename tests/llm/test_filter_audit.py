import random
import re
from collections import Counter
from itertools import permutations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from doorplate.llm import filter_audit
from doorplate.llm.byte_transducer import ByteTransducer, WordSpans
from doorplate.llm.filter_audit_sql import FILTER_INTERACTIONS_SQL
from tests.llm.support import (
    run_reference_sql,
    collect_sorted,
    make_documents_df,
    sort_rows,
    make_records,
    make_edge_case_records,
    generate_text,
    make_record,
    split_words,
)

LABELS_SCHEMA = pa.schema(
    {"doc_id": pa.int64(), "quality": pa.int32(), "toxic": pa.int32()}
)
TEXT_FRAGMENTS = [*"aAZ[É😀\x00\x1c\xa0|# \t\x0b", "\r\n", "seven77", "eight888"]


def plain_counts(text):
    words = split_words(text)
    return (
        len(words),
        len(set(words)),
        len(re.findall("[A-Z]", text)),
        len(re.findall("[#$%&*|]", text)),
        len(text),
    )


def count_with_transducer(texts):
    return list(
        zip(*ByteTransducer("#$%&*|").count(pa.array(texts, pa.string())).values())
    )


@settings(max_examples=300, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=40).map("".join),
        min_size=1,
        max_size=4,
    )
)
def test_transducer_counts_match_regex_counts(texts):
    assert count_with_transducer(texts) == list(map(plain_counts, texts))


def test_word_hash_collisions_are_resolved_by_byte_comparison(monkeypatch):
    original_hashes = WordSpans.hashes
    monkeypatch.setattr(
        WordSpans, "hashes", lambda spans: original_hashes(spans) | ~np.uint64(1)
    )
    long_word = "x" * 100
    texts = [
        f"a a\x00 b a {long_word}1 {long_word}2 {long_word}1 1{long_word} {generate_text(0, 200)}",
        "a b",
        "",
        "a",
    ]
    assert count_with_transducer(texts) == list(map(plain_counts, texts))


def test_boundary_values_pass_and_only_later_duplicates_fail(spark):
    distinct_words = [f"w{n}" for n in range(200)]
    base = " ".join(distinct_words).ljust(970, "é")
    cases = {
        " ".join(distinct_words): "",
        " ".join(distinct_words[1:]): "A",
        " ".join(distinct_words[:100] * 2): "",
        " ".join(distinct_words[:100] * 2 + ["w0"]): "B",
        base + "X" * 30: "",
        base[:-1] + "X" * 30: "C",
        base + "|": "D",
        "A A A# A A": "ABCD",
    }
    records = make_records(cases) + [
        make_record(20, base + "|", "de"),
        make_record(21, None),
        make_record(22, ""),
        make_record(None, ""),
    ]
    expected = [
        *enumerate(cases.values()),
        (20, "DE"),
        (21, "A"),
        (22, "AE"),
        (None, "A"),
        (0, ""),
    ]
    result_df = filter_audit.evaluate_filters(
        make_documents_df(spark, records + records[:1])
    )
    assert collect_sorted(result_df, "doc_id", "failed") == sort_rows(expected)


def reference_audit(records, labels):
    """Compute the expected audit by applying the filters sequentially in every possible order."""

    def get_failed_filters(row):
        text, doc_id = row["text"] or "", row["doc_id"]
        n_words, n_distinct, n_uppercase, n_symbols, length = plain_counts(text)
        ids = [
            other["doc_id"]
            for other in records
            if (other["text"] or "") == text and other["doc_id"] is not None
        ]
        is_duplicate = doc_id is not None and min(ids) < doc_id
        failure_flags = (
            n_words < 200,
            100 * n_distinct < 50 * n_words,
            100 * n_uppercase > 3 * length,
            n_symbols,
            is_duplicate,
        )
        return {
            filter_id for filter_id, failed in zip("ABCDE", failure_flags) if failed
        }

    positive_ids = [
        {row["doc_id"] for row in labels if row[name] == 1} - {None}
        for name in ("quality", "toxic")
    ]
    result, shapley = [], Counter()
    for lang in {row["lang"] or "" for row in records}:
        lang_docs = [
            (row["doc_id"], get_failed_filters(row))
            for row in records
            if (row["lang"] or "") == lang
        ]
        for order in map("".join, permutations("ABCDE")):
            remaining = lang_docs
            for step, filter_id in enumerate(order, 1):
                removed = [
                    doc_id
                    for doc_id, failed_filters in remaining
                    if filter_id in failed_filters
                ]
                remaining = [
                    (doc_id, failed_filters)
                    for doc_id, failed_filters in remaining
                    if filter_id not in failed_filters
                ]
                failures = [
                    failed_filters
                    for _, failed_filters in lang_docs
                    if filter_id in failed_filters
                ]
                counts = (
                    len(remaining),
                    len(removed),
                    len(failures) - len(removed),
                    failures.count({filter_id}),
                )
                result.append(
                    (
                        lang,
                        order,
                        step,
                        *counts,
                        *(sum(n in ids for n in removed) for ids in positive_ids),
                    )
                )
                shapley[lang, filter_id] += len(removed)
    return sort_rows(
        (lang, order, step, *rest, shapley[lang, order[step - 1]])
        for lang, order, step, *rest in result
    )


def test_audit_matches_reference_for_all_filter_permutations(spark):
    rng = random.Random(0)
    suffixes = ["", "", " $", " SHOUT" * 20, " again" * 300, " LOUD#" * 300]
    texts = [
        generate_text(n % 9, rng.choice([50, 250])) + rng.choice(suffixes)
        for n in range(120)
    ]
    records = [
        make_record(n, text, rng.choice(["en", "de", "", None]))
        for n, text in enumerate(texts)
    ] + make_edge_case_records()
    ids = [None, 5000, 9007, *rng.choices(range(120), k=90)]
    labels = [
        {
            "doc_id": n,
            "quality": rng.choice([0, 1, None]),
            "toxic": rng.choice([0, 1, None]),
        }
        for n in ids
    ]
    labels_table = pa.Table.from_pylist(labels, LABELS_SCHEMA)
    actual = collect_sorted(
        filter_audit.audit_filters(
            make_documents_df(spark, records), spark.createDataFrame(labels_table)
        )
    )
    assert len(actual) == 3 * 120 * 5 and actual == reference_audit(records, labels)
    assert actual == run_reference_sql(
        FILTER_INTERACTIONS_SQL, records, labels=labels_table
    )


@pytest.mark.parametrize(
    ("texts", "rows"),
    [([], 0), ([None], 600), (["word " * 400_000 + "x" * 1_000_000], 600)],
)
def test_audit_returns_all_steps_unless_input_is_empty(spark, texts, rows):
    labels_df = spark.createDataFrame(LABELS_SCHEMA.empty_table())
    assert (
        len(
            collect_sorted(
                filter_audit.audit_filters(
                    make_documents_df(spark, make_records(texts)), labels_df
                )
            )
        )
        == rows
    )

import math
import random
from collections import Counter

import duckdb
import pyarrow as pa
import pytest

from doorplate.llm import backoff
from doorplate.llm.backoff_sql import BACKOFF_SCORES_SQL
from tests.llm.support import (
    SCHEMA,
    collect_sorted,
    make_documents_df,
    make_records,
    make_edge_case_records,
    generate_text,
)
from tests.support import assert_same_rows


def test_multi_block_scores_match_reference_sql(spark):
    texts = [
        " ".join(
            random.Random(n).choices(["The", "the", "É", "é", *"abcdefghij"], k=n % 30)
        )
        for n in range(150)
    ]
    records = make_records(texts) + make_edge_case_records()
    with duckdb.connect() as connection:
        connection.register("documents", pa.Table.from_pylist(records, SCHEMA))
        expected = pa.table(connection.sql(BACKOFF_SCORES_SQL))
    assert_same_rows(
        backoff.score_documents(make_documents_df(spark, records), block_bytes=500),
        expected,
    )


def test_scores_use_leave_one_out_counts(spark):
    texts = [
        random.Random(n % 50).choices(f"abcdefg{n % 50}", k=1 + n % 25)
        for n in range(60)
    ]
    texts.append(["once", "a", "once"])

    def score(counts, total, ngram):
        if len(ngram) == 1:
            return max(counts[ngram], 0.4) / total
        return (
            counts[ngram] / counts[ngram[:-1]]
            if counts[ngram]
            else 0.4 * score(counts, total, ngram[1:])
        )

    expected = []
    for doc_id, words in enumerate(texts):
        others = texts[:doc_id] + texts[doc_id + 1 :]
        counts = Counter(
            ngram
            for other in others
            for n in (1, 2, 3)
            for ngram in zip(*(other[i:] for i in range(n)))
        )
        ngrams = (tuple(words[max(end - 2, 0) : end + 1]) for end in range(len(words)))
        expected.append(
            (
                doc_id,
                sum(
                    math.log10(score(counts, sum(map(len, others)), ngram))
                    for ngram in ngrams
                ),
            )
        )
    scored_df = backoff.score_documents(
        make_documents_df(spark, make_records(map(" ".join, texts))), block_bytes=300
    )
    assert_same_rows(scored_df.select("doc_id", "log10_score"), expected)


def test_scores_use_counts_from_reference_corpus(spark):
    corpus_df = make_documents_df(spark, make_records(["a b c", "a b d", "b c"]))
    scored_df = backoff.score_documents(
        make_documents_df(spark, make_records(["A b c d z", "d b c", None])), corpus_df
    )
    first_score = 2 / 8 * 2 / 2 * 1 / 2 * (0.4**2 * 1 / 8) * (0.4**3 / 8)
    second_score = 1 / 8 * (0.4 * 3 / 8) * (0.4 * 2 / 3)
    assert collect_sorted(scored_df) == [
        pytest.approx((0, 5, 1, math.log10(first_score), first_score ** (-1 / 5))),
        pytest.approx((1, 3, 0, math.log10(second_score), second_score ** (-1 / 3))),
        (2, 0, 0, 0.0, None),
    ]


@pytest.mark.parametrize(
    ("texts", "expected"), [([], []), ([None], [(0, 0, 0, 0.0, None)])]
)
def test_corpus_without_words_has_no_perplexity(spark, texts, expected):
    assert (
        collect_sorted(
            backoff.score_documents(make_documents_df(spark, make_records(texts)))
        )
        == expected
    )


def test_multi_level_block_merge_preserves_scores(spark):
    docs_df = make_documents_df(
        spark,
        make_records([generate_text(n % 9, 40) for n in range(12)] + [None, "one"]),
    )
    expected_df = backoff.score_documents(docs_df, order=2)
    assert collect_sorted(
        backoff.score_documents(docs_df, order=2, block_bytes=1, fan_out=3)
    ) == collect_sorted(expected_df)

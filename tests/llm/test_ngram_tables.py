import math
from collections import Counter

import pytest

from doorplate.llm import ngram_tables
from tests.llm.support import (
    make_documents_df,
    make_records,
    make_edge_case_records,
    generate_text,
    split_words,
)

ASCII_LOWERCASE_MAP = {code: code + 32 for code in range(ord("A"), ord("Z") + 1)}


def tokenize_documents(docs_df):
    return [
        (
            row.doc_id,
            tuple(split_words((row.text or "").translate(ASCII_LOWERCASE_MAP))),
        )
        for row in docs_df.collect()
    ]


def reference_backoff_score(counts, total_words, ngram):
    if len(ngram) == 1:
        return (counts[ngram] or 0.4) / total_words
    return (
        counts[ngram] / counts[ngram[:-1]]
        if counts[ngram]
        else 0.4 * reference_backoff_score(counts, total_words, ngram[1:])
    )


def test_persisted_table_counts_and_scores_match_brute_force(spark, tmp_path):
    corpus_df = make_documents_df(
        spark,
        make_records(
            [generate_text(n % 25, 60) for n in range(30)] + [None, "", "A a a a"]
        ),
    )
    docs_df = make_documents_df(
        spark,
        make_records([generate_text(n, 60) for n in range(20, 30)] + ["a A a b"])
        + make_edge_case_records(),
    )
    tokenized_texts = [words for _, words in tokenize_documents(corpus_df)]
    counts = Counter(
        words[i : i + n]
        for words in tokenized_texts
        for n in (1, 2, 3)
        for i in range(len(words) - n + 1)
    )
    total_words = sum(map(len, tokenized_texts))

    ngram_tables.count_ngrams(corpus_df).write.parquet(str(tmp_path / "ngrams"))
    ngrams_df = spark.read.parquet(str(tmp_path / "ngrams"))
    assert sorted(map(tuple, ngrams_df.select("n", "count").collect())) == sorted(
        (len(k), v) for k, v in counts.items()
    )

    def score_document(doc_id, words):
        scores = (
            reference_backoff_score(counts, total_words, words[max(i - 2, 0) : i + 1])
            for i in range(len(words))
        )
        return (
            str(doc_id),
            len(words),
            sum(not counts[word,] for word in words),
            sum(map(math.log10, scores)),
        )

    expected = sorted(score_document(*row) for row in tokenize_documents(docs_df))
    actual = sorted(
        (str(row[0]), *row[1:4])
        for row in ngram_tables.score_by_table(docs_df, ngrams_df).collect()
    )
    assert [row[:3] for row in actual] == [row[:3] for row in expected]
    assert [row[3] for row in actual] == pytest.approx([row[3] for row in expected])


def test_empty_corpus_marks_all_words_unknown_and_empty_input_returns_no_rows(spark):
    ngrams_df = ngram_tables.count_ngrams(make_documents_df(spark, []))
    (row,) = ngram_tables.score_by_table(
        make_documents_df(spark, make_records(["a b"])), ngrams_df
    ).collect()
    assert (row.n_unknown, row.log10_score) == (2, pytest.approx(3 * math.log10(0.4)))
    assert ngram_tables.score_by_table(
        make_documents_df(spark, []), ngrams_df
    ).isEmpty()

import random
import re
from collections import Counter

import numpy as np
import pytest

from doorplate.llm import collocations, phrase_counts
from doorplate.llm.collocations import CollocationSettings
from doorplate.llm.collocations_sql import PHRASE_COLLOCATIONS_SQL
from doorplate.session import create_small_dataframe
from tests.llm.support import (
    ascii_lower,
    run_reference_sql,
    collect_sorted,
    make_documents_df,
    sort_rows,
    make_records,
    make_edge_case_records,
    make_record,
)


@pytest.fixture(scope="module")
def records():
    rng = random.Random(0)
    fragments = [
        "New York",
        "new\tyork  city",
        "ice cream",
        "É",
        "é",
        "😀",
        "￦",
        "a\xa0b",
        *"abcdefgh",
        *".,;:!?\n\v\f\r",
    ]
    texts = [" ".join(rng.choices(fragments, k=rng.randrange(200))) for _ in range(150)]
    texts += [
        "ha " * 500,
        "exactly ten. " * 10 + "only nine. " * 9,
        "￦ tie! 😀 tie? " * 10 + "x y z. x y. " * 10,
    ]
    return [
        make_record(n, text, rng.choice(["en", "de", "und", None]))
        for n, text in enumerate(texts)
    ] + make_edge_case_records()


def reference_ngram_counts(records, max_words):
    counts = Counter()
    for row in records:
        for segment in re.split("[.,;:!?\n-\r]", ascii_lower(row["text"])):
            words = re.findall("[^ \t]+", segment)
            for length in range(1, max_words + 1):
                counts.update(
                    (row["lang"] or "und", ngram)
                    for ngram in zip(*(words[n:] for n in range(length)))
                )
    return counts


def reference_collocations(records, settings):
    counts = reference_ngram_counts(records, settings.max_words)
    result = []
    for lang in {lang for lang, _ in counts}:
        freqs = {
            ngram: count
            for (ngram_lang, ngram), count in counts.items()
            if ngram_lang == lang
        }
        candidates = {
            ngram: f" {' '.join(ngram)} "
            for ngram in freqs
            if len(ngram) > 1 and freqs[ngram] >= settings.min_count
        }
        scored = []
        for ngram, text in candidates.items():
            freq, containing_freqs = freqs[ngram], [
                freqs[other]
                for other, other_text in candidates.items()
                if text in other_text and text != other_text
            ]
            if not any(
                100 * count >= settings.fragment_percent * freq
                for count in containing_freqs
            ):
                score, k = min(
                    (10**6 * freq * freq // (freqs[ngram[:k]] * freqs[ngram[k:]]), k)
                    for k in range(1, len(ngram))
                )
                scored.append(
                    (
                        -score,
                        -freq,
                        text[1:-1].encode(),
                        freqs[ngram[:k]],
                        freqs[ngram[k:]],
                    )
                )
        total_words = sum(count for ngram, count in freqs.items() if len(ngram) == 1)
        for rank, (score, freq, phrase, *part_freqs) in enumerate(
            sorted(scored)[: settings.top], 1
        ):
            result.append(
                (lang, rank, phrase.decode(), -freq, *part_freqs, total_words, -score)
            )
    return sort_rows(result)


def test_collocations_match_brute_force_and_reference_sql(spark, records):
    actual = collect_sorted(
        collocations.mine_collocations(make_documents_df(spark, records))
    )
    assert len(actual) > 100 and actual == reference_collocations(
        records, CollocationSettings()
    )
    assert actual == run_reference_sql(PHRASE_COLLOCATIONS_SQL, records)


def test_ranks_longer_phrases_over_multiple_rounds(spark, records):
    settings = CollocationSettings(max_words=4, min_count=2, fragment_percent=70, top=5)
    actual_df = collocations.mine_collocations(
        make_documents_df(spark, records), settings
    )
    assert collect_sorted(actual_df) == reference_collocations(records, settings)


@pytest.mark.parametrize("colliding", [False, True])
def test_multi_block_counts_are_exact_despite_fingerprint_collisions(
    spark, records, monkeypatch, colliding
):
    if colliding:
        # A base of 1 gives every permutation of the same words the same fingerprint.
        monkeypatch.setattr(phrase_counts, "_BASE", 1)
    counts = phrase_counts.count_phrases(
        make_documents_df(spark, records), min_count=4, block_bytes=2000
    )
    reference_counts = reference_ngram_counts(records, 3).items()
    expected = [
        (lang, " ".join(ngram), len(ngram), count)
        for (lang, ngram), count in reference_counts
        if count >= 4
    ]
    assert collect_sorted(counts.phrases.rows) == sort_rows(expected)


def test_ngram_fingerprint_is_position_independent():
    _, bigrams, trigrams = phrase_counts.rolling_fingerprints(
        np.array([7, 8, 9, 7, 8, 7], np.uint64), 3
    )
    assert bigrams[0] == bigrams[3] and len({*bigrams}) == 4 and len({*trigrams}) == 4


def test_scores_are_exact_when_products_exceed_64_bits(spark):
    freq = 10**14 + 1
    counts = [
        ("en", "x", 1, freq + 1),
        ("en", "y", 1, freq),
        ("en", "x y", 2, freq),
        ("en", "y y", 2, freq),
    ]
    phrases_df = create_small_dataframe(
        spark, counts, "lang string, phrase string, words int, count bigint"
    )
    scored_df = collocations.score_phrases(phrases_df)
    assert collect_sorted(scored_df, "phrase", "score") == [
        ("x y", 999_999),
        ("y y", 1_000_000),
    ]


@pytest.mark.parametrize("texts", [[], [None, "", "?!"], ["one"]])
def test_corpus_without_frequent_phrases_returns_no_rows(spark, texts):
    assert (
        collect_sorted(
            collocations.mine_collocations(
                make_documents_df(spark, make_records(texts))
            )
        )
        == []
    )


def test_counts_all_overlapping_ngrams_in_text_exceeding_block_size(spark):
    counts = phrase_counts.count_phrases(
        make_documents_df(spark, make_records(["Ha " * 1_000_000])), block_bytes=2000
    )
    assert collect_sorted(counts.phrases.rows, "words", "count") == [
        (1, 1_000_000),
        (2, 999_999),
        (3, 999_998),
    ]

import math
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from doorplate.llm import language_id, ppm
from tests.llm.support import (
    SYLLABLES,
    expected_document_rows,
    collect_sorted,
    make_documents_df,
    make_records,
    make_edge_case_records,
    generate_text,
    make_record,
)

NGRAM_ORDER = 3
TRAINING_TEXTS = {
    lang: [generate_text((lang, n), 40, lang) for n in range(30)]
    for lang in sorted(SYLLABLES)
}


def iter_contexts_and_bytes(text):
    data = b" " * NGRAM_ORDER + text.encode()
    for position in range(NGRAM_ORDER, len(data)):
        yield [
            data[position - length : position] for length in range(NGRAM_ORDER, -1, -1)
        ], data[position]


def reference_bits(training_texts, text):
    counts_by_context = defaultdict(Counter)
    for example in training_texts:
        for contexts, byte in iter_contexts_and_bytes(example):
            for context in contexts:
                counts_by_context[context][byte] += 1
    bits = 0.0
    for contexts, byte in iter_contexts_and_bytes(text):
        excluded = set()
        for byte_counts in filter(None, map(counts_by_context.get, contexts)):
            total = sum(
                count for symbol, count in byte_counts.items() if symbol not in excluded
            ) + len(byte_counts)
            bits -= math.log2(byte_counts.get(byte, len(byte_counts)) / total)
            excluded |= set(byte_counts)
            if byte in byte_counts:
                break
        else:
            bits += math.log2(256 - len(excluded))
    return bits


@pytest.fixture(scope="module")
def labelled(spark):
    records = [
        row
        for lang, texts in TRAINING_TEXTS.items()
        for row in make_records(texts + texts[:3], lang=lang)
    ]
    return make_documents_df(
        spark,
        [
            *records,
            make_record(1, "no label", lang=None),
            make_record(2, None, lang="xx"),
        ],
    )


@pytest.fixture(scope="module")
def model(labelled):
    return language_id.train_language_model(labelled, NGRAM_ORDER)


def test_code_lengths_match_bytewise_reference_coder(model, monkeypatch):
    texts = [
        "",
        "a",
        generate_text(0, 30, "de"),
        "th",
        "Qz 😀 漢字\x00",
        generate_text(1, 20, "fr"),
    ]
    expected = np.array(
        [
            [reference_bits(training_texts, text) for text in texts]
            for training_texts in TRAINING_TEXTS.values()
        ]
    )
    monkeypatch.setattr(ppm, "_CHUNK_BYTES", 7)
    assert model.languages == list(TRAINING_TEXTS)
    np.testing.assert_allclose(model.code_lengths(pa.array(texts)), expected, atol=1e-6)


@pytest.mark.parametrize("context", [b"the", b" th", b"zzt", b"zzz"])
def test_byte_probabilities_sum_to_one(model, context):
    ngrams = (int.from_bytes(context) << 8) + np.arange(256)
    assert [np.exp2(-tree.bits(ngrams)).sum() for tree in model.trees] == pytest.approx(
        [1, 1, 1]
    )


def test_identifies_language_of_unseen_texts_regardless_of_label(spark, model):
    expected_langs = [lang for lang in TRAINING_TEXTS for _ in range(40)]
    unseen_records = make_records(
        (
            generate_text(("unseen", n), 6, lang)
            for n, lang in enumerate(expected_langs)
        ),
        lang="xx",
    )
    predictions = collect_sorted(
        language_id.identify_languages(make_documents_df(spark, unseen_records), model)
    )
    assert all(
        lang == expected_langs[doc_id] and 0.9 < score <= 1
        for doc_id, lang, score in predictions
    )
    assert len(predictions) == 120


def test_texts_without_letters_or_in_an_unknown_script_are_rejected(spark, model):
    records = [*make_edge_case_records(), make_record(1, "Это совсем другой язык")]
    predictions = collect_sorted(
        language_id.identify_languages(make_documents_df(spark, records), model)
    )
    assert [row for row in predictions if row[1] == "und"] == [
        (doc_id, "und", 0.0) for doc_id in range(9001, 9005)
    ]
    english_records = [
        row for row in records if row["doc_id"] in (None, 9006, 9007, 9008)
    ]
    assert collect_sorted(
        language_id.filter_by_language(make_documents_df(spark, records), model)
    ) == expected_document_rows(english_records)


def test_code_length_ties_are_broken_alphabetically(spark):
    text = generate_text(0, 80)
    tied_model = language_id.train_language_model(
        make_documents_df(
            spark, [make_record(0, text, "zz"), make_record(1, text, "aa")]
        )
    )
    predictions_df = language_id.identify_languages(
        make_documents_df(spark, make_records([text])), tied_model
    )
    assert collect_sorted(predictions_df) == [(0, "aa", pytest.approx(0.5))]


def test_training_sample_is_bounded_and_covers_all_languages(labelled):
    small_model = language_id.train_language_model(
        labelled, NGRAM_ORDER, bytes_per_language=1000
    )
    assert [1000 <= tree.levels[0].totals[0] < 2000 for tree in small_model.trees] == [
        True
    ] * 3


def test_untrained_model_predicts_undetermined(spark, model):
    untrained_model = language_id.train_language_model(make_documents_df(spark, []))
    predictions_df = language_id.identify_languages(
        make_documents_df(spark, make_records(["the"])), untrained_model
    )
    assert collect_sorted(predictions_df) == [(0, "und", 0.0)]
    assert (
        collect_sorted(
            language_id.filter_by_language(make_documents_df(spark, []), model)
        )
        == []
    )

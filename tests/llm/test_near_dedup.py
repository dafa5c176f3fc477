import math

import pytest

from doorplate.llm import near_dedup
from doorplate.llm.near_dedup import HASHES_PER_BATCH, BITS_PER_HASH, MinHashSettings
from tests.llm.support import (
    expected_document_rows,
    ascii_lower,
    collect_sorted,
    make_documents_df,
    apply_random_edits,
    sort_rows,
    make_records,
    make_edge_case_records,
    generate_text,
    brute_force_component_roots,
    min_component_ids,
    split_words,
)


def shingles(text):
    words = split_words(ascii_lower(text))
    return {
        tuple(words[start : start + 5])
        for start in range(max(len(words) - 4, 1))
        if words
    }


def test_components_match_brute_force(spark):
    base = generate_text("base", 200)
    passage = generate_text("passage", 120)
    numbered_words = [f"w{n}" for n in range(300)]
    texts = [apply_random_edits(base, n, n % 7) for n in range(80, 0, -1)] + [
        base.upper(),
        base.replace(" ", "\n\t"),
    ]
    texts += [f"{passage} {generate_text(n, 8 + n % 40)}" for n in range(80)]
    texts += [
        " ".join(numbered_words[start : start + 150]) for start in range(0, 100, 10)
    ]
    texts += [" ".join(numbered_words[200 : 200 + length]) for length in (24, 21)] + [
        "a b",
        "A  b",
        "É b",
        "é b",
        "a b c",
    ]
    texts += [" ".join(numbered_words[250 : 250 + length]) for length in (23, 20)]
    records = make_records(texts) + make_edge_case_records()
    shingle_sets = [shingles(row["text"]) for row in records]
    ids = [row["doc_id"] for row in records]

    def is_linked(a, b):
        return shingle_sets[a] and 100 * len(
            shingle_sets[a] & shingle_sets[b]
        ) >= 85 * len(shingle_sets[a] | shingle_sets[b])

    components = min_component_ids(
        ids, brute_force_component_roots(len(ids), is_linked)
    )
    expected = [
        (
            doc_id,
            len(shingle_set),
            component,
            doc_id == component and doc_id is not None,
        )
        for doc_id, shingle_set, component in zip(ids, shingle_sets, components)
    ]
    assert collect_sorted(
        near_dedup.find_near_duplicates(make_documents_df(spark, records))
    ) == sort_rows(expected)


def test_keeps_one_unmodified_row_per_duplicate_group(spark):
    base = generate_text("base", 200)
    distinct_records = make_records([base, generate_text("other", 200)]) + [
        row for n, row in enumerate(make_edge_case_records()) if n != 7
    ]
    duplicates = (
        make_records([base, apply_random_edits(base, 0, 1)], 10)
        + distinct_records[:1]
        + make_edge_case_records()[7:8]
    )
    assert collect_sorted(
        near_dedup.drop_near_duplicates(
            make_documents_df(spark, duplicates + distinct_records)
        )
    ) == expected_document_rows(distinct_records)


def pruning_probability(similarity, settings):
    match_prob, survival_probs = similarity + (1 - similarity) / 2**BITS_PER_HASH, {
        0: 1.0
    }
    batch_pmf = [
        math.comb(HASHES_PER_BATCH, k)
        * match_prob**k
        * (1 - match_prob) ** (HASHES_PER_BATCH - k)
        for k in range(HASHES_PER_BATCH + 1)
    ]
    for required_matches in near_dedup.compute_required_matches(settings):
        totals = range(required_matches, max(survival_probs) + HASHES_PER_BATCH + 1)
        survival_probs = {
            total: sum(
                survival_probs.get(total - k, 0) * prob
                for k, prob in enumerate(batch_pmf)
            )
            for total in totals
        }
    return 1 - sum(survival_probs.values())


@pytest.mark.parametrize("miss_probability", [1e-2, 1e-6])
def test_pruning_respects_miss_probability_and_rejects_dissimilar_pairs(
    miss_probability,
):
    settings = MinHashSettings(miss_probability=miss_probability)
    assert pruning_probability(settings.threshold, settings) <= miss_probability
    assert pruning_probability(0.5, settings) > 0.99


def test_empty_input_returns_no_rows(spark):
    assert (
        collect_sorted(near_dedup.drop_near_duplicates(make_documents_df(spark, [])))
        == []
    )

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from doorplate.llm import line_dedup
from doorplate.llm.line_dedup import LineDedupSettings
from doorplate.llm.line_dedup_numpy import NumpyLineDedupSettings
from doorplate.session import create_small_dataframe, tuned
from tests.llm.support import (
    expected_document_rows,
    collect_sorted,
    make_documents_df,
    apply_random_edits,
    sort_rows,
    max_codegen_method_size,
    make_records,
    make_edge_case_records,
    generate_text,
    make_record,
    brute_force_component_roots,
    split_words,
)
from tests.support import get_plan_nodes

parametrize_implementations = pytest.mark.parametrize(
    "settings",
    [LineDedupSettings(), NumpyLineDedupSettings()],
    ids=["built_in", "numpy"],
)


@parametrize_implementations
def test_dedup_lines_matches_brute_force(spark, settings):
    rng, pool = random.Random(0), [
        "",
        " ",
        "Menu",
        "menu",
        "Menu ",
        "😀" * 30,
        "😀" * 31,
    ]
    for n in range(25):
        line = generate_text(n, 70, rng.choice(["en", "de", "fr"]))
        pool += [
            line,
            line + "!",
            apply_random_edits(line, n, 1),
            apply_random_edits(line, -n, 15),
            line.replace(" ", "漢"),
        ]
    texts = [rng.choices(pool, k=rng.randint(1, 6)) for _ in range(90)]
    positions = [
        (doc_id, n)
        for doc_id, lines in enumerate(texts)
        for n, line in enumerate(lines)
        if split_words(line)
    ]
    lines = [texts[doc_id][n].encode("utf-16-be") for doc_id, n in positions]
    shingle_sets = [
        {line[start : start + 16] for start in range(0, max(len(line) - 15, 1), 2)}
        for line in lines
    ]
    roots = brute_force_component_roots(
        len(shingle_sets),
        lambda a, b: 5 * len(shingle_sets[a] & shingle_sets[b])
        >= 4 * len(shingle_sets[a] | shingle_sets[b]),
    )
    duplicate_positions = {
        position for index, position in enumerate(positions) if roots[index] != index
    }
    expected = [
        (
            doc_id,
            "\n".join(
                line
                for n, line in enumerate(lines)
                if (doc_id, n) not in duplicate_positions
            ),
            [n for n in range(len(lines)) if (doc_id, n) in duplicate_positions],
        )
        for doc_id, lines in enumerate(texts)
    ]
    result_df = line_dedup.dedup_lines(
        make_documents_df(spark, make_records(map("\n".join, texts))[::-1]), settings
    )
    assert collect_sorted(result_df) == sort_rows(expected)


def test_preserves_edge_case_rows_and_drops_emptied_documents(spark):
    footer = generate_text("footer", 40)
    input_records = make_records(
        [f"one\n{footer}\n\none", f"{footer}.\ntwo\n", f"\n{footer}"]
    ) + [make_record(None, "two\nthree")]
    expected_records = make_records([f"one\n{footer}\n", "two\n"]) + [
        make_record(None, "three")
    ]
    result_df = line_dedup.drop_duplicate_lines(
        make_documents_df(spark, input_records + make_edge_case_records())
    )
    assert collect_sorted(result_df) == expected_document_rows(
        expected_records + make_edge_case_records()
    )


@parametrize_implementations
def test_recall_is_high_at_similarity_threshold(spark, settings):
    originals = [
        "".join(random.Random(n).choices("abcdefghijklmnopqrstuvwxyzé漢 ", k=107))
        for n in range(500)
    ]
    texts = [f"{line}\n{line[:87]}" for line in originals]
    texts += [f"{line[::-1]}\n{line[::-1][:86]}" for line in originals]
    result_df = line_dedup.dedup_lines(
        make_documents_df(spark, make_records(texts)), settings
    )
    removed = dict(collect_sorted(result_df, "doc_id", "removed_lines"))
    assert sum(removed[n] == [1] for n in range(500)) >= 485 and not any(
        removed[n] for n in range(500, 1000)
    )


def test_recall_at_threshold_holds_across_line_lengths(spark):
    lengths = [12, 17, 22, 37, 107, 507]
    letters = "abcdefghijklmnopqrstuvwxyzé漢"
    lines = [
        "".join(random.Random(f"{size} {n}").choices(letters, k=size))
        for size in lengths
        for n in range(1000)
    ]
    texts = [f"{line}\n{line[: 7 + (len(line) - 7) * 4 // 5]}" for line in lines]
    result_df = line_dedup.dedup_lines(
        make_documents_df(spark, make_records(texts))
    ).filter("removed_lines = array(1)")
    matches_by_length = Counter(
        lengths[doc_id // 1000] for (doc_id,) in collect_sorted(result_df, "doc_id")
    )
    assert all(
        matches_by_length[length] >= 970 for length in lengths
    ), matches_by_length


def test_removes_duplicate_lines_at_any_position_in_long_document(spark):
    duplicate_positions = [1, 63, 64, 127, 128, 199]
    lines = [
        generate_text(0 if n in duplicate_positions else n, 12) for n in range(200)
    ]
    expected_text = "\n".join(
        line for n, line in enumerate(lines) if n not in duplicate_positions
    )
    assert collect_sorted(
        line_dedup.dedup_lines(
            make_documents_df(spark, make_records(["\n".join(lines)]))
        )
    ) == [(0, expected_text, duplicate_positions)]


def test_empty_input_returns_no_rows(spark):
    assert (
        collect_sorted(line_dedup.drop_duplicate_lines(make_documents_df(spark, [])))
        == []
    )


def test_joins_only_documents_with_candidate_duplicate_lines(spark, monkeypatch):
    join_row_counts = []
    original_lookup = line_dedup.lookup

    def lookup_spy(df, lookup_df, keys, *args):
        if "row" in df.columns:
            join_row_counts.append(df.count())
        return original_lookup(df, lookup_df, keys, *args)

    monkeypatch.setattr(line_dedup, "lookup", lookup_spy)
    monkeypatch.setattr("doorplate.llm.corpus.BROADCAST_ROWS", 0)
    texts = [generate_text(n, 30) for n in range(50)]
    result_df = line_dedup.dedup_lines(
        make_documents_df(spark, make_records([*texts, f"{texts[0]}!\nrest"]))
    )
    assert collect_sorted(result_df) == sort_rows(
        [*((n, text, []) for n, text in enumerate(texts)), (50, "rest", [0])]
    )
    assert join_row_counts == [1]


@pytest.mark.parametrize("shingle_chars", [3, 8])
def test_pair_shingling_matches_per_line_shingling_without_lambdas(
    spark, shingle_chars
):
    lines = [
        "".join(random.Random(size).choices("abcé漢😀", k=size))
        for size in range(1, 110)
    ]
    input_rows = [(n // 2, n, line, lines[-n]) for n, line in enumerate(lines)]
    pairs_df = create_small_dataframe(
        spark, input_rows, "a bigint, b bigint, text_a string, text_b string"
    )
    shingling = LineDedupSettings(shingle_chars=shingle_chars).shingling()
    expected_df = pairs_df.select(
        "a", "b", *(shingling.shingles(F.col(f"text_{side}")) for side in "ab")
    )
    result_df = shingling.of_pairs(pairs_df)
    assert not any("lambda" in text for _, text in get_plan_nodes(result_df))
    assert sorted(map(tuple, result_df.collect())) == sorted(
        map(tuple, expected_df.collect())
    )


def test_line_removal_plan_has_no_sort(spark):
    result_df = line_dedup.dedup_lines(
        make_documents_df(spark, make_records(["one\ntwo", "two\nthree"]))
    )
    with tuned(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert "Sort" not in dict(get_plan_nodes(result_df))
        assert collect_sorted(result_df) == sort_rows(
            [(0, "one\ntwo", []), (1, "three", [0])]
        )


def make_hashed_lines_df(spark, lines):
    return create_small_dataframe(
        spark, [(line,) for line in lines], "line string"
    ).withColumn("node", F.xxhash64("line"))


@parametrize_implementations
def test_repeated_line_is_assigned_to_lsh_buckets_once(spark, monkeypatch, settings):
    membership_counts = []
    original_similar_components = line_dedup.similar_components

    def similar_components_spy(memberships_df, *args):
        membership_counts.append(memberships_df.count())
        return original_similar_components(memberships_df, *args)

    monkeypatch.setattr(line_dedup, "similar_components", similar_components_spy)
    result_df = line_dedup.dedup_lines(
        make_documents_df(spark, make_records(["one\ntwo\none"] * 20)), settings
    )
    assert collect_sorted(result_df) == sort_rows(
        [(0, "one\ntwo", [2]), *((n, "", [0, 1, 2]) for n in range(1, 20))]
    )
    assert membership_counts == [2 * settings.bands]


@pytest.mark.parametrize(
    "settings",
    [LineDedupSettings(), LineDedupSettings(shingle_chars=3, bands=11, rows=3)],
)
def test_lsh_bands_match_reference_minhash_across_line_lengths(spark, settings):
    lines = [
        "".join(random.Random(size).choices("abcdefgé漢", k=size))
        for size in range(1, 150)
    ] + ["😀" * 70]
    shingles = settings.shingling().shingles(F.col("line"))
    n_hashes = settings.bands * settings.rows
    hash_exprs = [
        f"shiftleft({'h' if n < 32 else 'xxhash64(h, 1)'}, {n % 32})"
        for n in range(n_hashes)
    ]
    minhashes = [
        F.expr(f"array_min(transform(hashes, h -> {hash_expr}))")
        for hash_expr in hash_exprs
    ]
    bands = F.array(
        *(
            F.xxhash64(F.lit(band), *minhashes[band :: settings.bands])
            for band in range(settings.bands)
        )
    )
    expected_df = (
        make_hashed_lines_df(spark, lines)
        .withColumn("hashes", shingles)
        .select("node", bands, F.lit(2))
    )
    result_df = settings.with_bands(make_hashed_lines_df(spark, 2 * lines))
    assert sorted(map(tuple, result_df.collect())) == sorted(
        map(tuple, expected_df.collect())
    )


def test_signature_codegen_stays_within_jit_method_size_limit(spark):
    assert (
        max_codegen_method_size(
            LineDedupSettings().with_bands(make_hashed_lines_df(spark, ["one", "two"]))
        )
        <= 8000
    )

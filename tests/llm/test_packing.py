import random
from collections import Counter, defaultdict
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from doorplate.llm import packing, tokenizing
from doorplate.llm.corpus import get_tokenizer_path
from doorplate.llm.packing_plan import plan_layouts
from doorplate.llm.queries import PACKING_VOCABULARY
from tests.llm.support import (
    collect_sorted,
    make_documents_df,
    sort_rows,
    make_records,
    make_edge_case_records,
    generate_text,
)


def reference_bin_loads(lengths, capacity):
    large_lengths = sorted(
        (length for length in lengths if 3 * length > capacity), reverse=True
    )
    loads = []
    while large_lengths:
        load = large_lengths.pop(0)
        if paired_length := next(
            (length for length in large_lengths if load + length <= capacity), 0
        ):
            large_lengths.remove(paired_length)
        loads.append(load + paired_length)
    for length in sorted(
        (length for length in lengths if 3 * length <= capacity), reverse=True
    ):
        if best_fit_load := max(
            (load for load in loads if load + length <= capacity), default=0
        ):
            loads.remove(best_fit_load)
        loads.append(best_fit_load + length)
    return Counter(loads)


def test_histogram_plan_matches_reference_bin_packing():
    for seed in range(300):
        rng = random.Random(seed)
        capacity = rng.choice([1, 6, 30, 100])
        lengths = rng.choices(
            rng.choices(range(1, capacity + 1), k=rng.randint(1, 30)),
            k=rng.randint(0, 90),
        )
        loads, packed_counts = Counter(), Counter()
        for layout in plan_layouts(Counter(lengths), capacity):
            loads[
                sum(length * count for length, count in layout.contents)
            ] += layout.sequences
            for length, count in layout.contents:
                packed_counts[length] += count * layout.sequences
        assert packed_counts == Counter(lengths) and loads == reference_bin_loads(
            lengths, capacity
        )


def test_plan_size_is_bounded_regardless_of_piece_count():
    histogram = {
        length: random.Random(length).randrange(1, 10**10) for length in range(1, 4097)
    }
    assert len(plan_layouts(histogram, 4096)) <= 3 * 4096


@pytest.mark.parametrize(
    ("vocabulary", "by_words"),
    [(PACKING_VOCABULARY, True), ("byte_bpe_50k.json", False)],
)
def test_word_caching_tokenizer_matches_full_text_tokenization(
    vocabulary, by_words, monkeypatch
):
    fragments = [
        *"aBÉéßΣςİЖ漢ǅªʰ'.,!?;:-12 \n\t\xa0\x1c\x85\u0301\u030c 😀J",
        "'s",
        "'LL",
        "The",
        "<|endoftext|>",
    ]
    texts = [
        "".join(random.Random(seed).choices(fragments, k=seed % 25))
        for seed in range(3000)
    ]
    texts += [f"A{char} {char}{char}. {char}b" for char in map(chr, range(0x600))]
    reference_tokenizer = Tokenizer.from_file(get_tokenizer_path(vocabulary))
    tokenizer = tokenizing.WordCachingTokenizer(
        Path(get_tokenizer_path(vocabulary)).read_text()
    )
    monkeypatch.setattr(tokenizing, "_REMEMBERED_BYTES", 100_000)
    batches = (
        tokenizer.encode(pa.array(texts)[start : start + 500])
        for start in range(0, len(texts), 500)
    )
    actual = [
        np.frombuffer(ids, "<u4").tolist()
        for batch in batches
        for ids in batch.to_pylist()
    ]
    assert tokenizer.by_words == by_words
    assert actual == [
        reference_tokenizer.encode(text, add_special_tokens=False).ids for text in texts
    ]


def test_packs_each_token_once_without_gaps(spark):
    path = get_tokenizer_path(PACKING_VOCABULARY)
    capacity = 64
    records = (
        make_records(
            [*(generate_text(n, n % 40) for n in range(200)), "a " * 63, "a " * 64]
        )
        + make_edge_case_records()
    )
    reference_tokenizer = Tokenizer.from_file(path)
    expected = []
    for row in records:
        ids = np.array(
            [
                *reference_tokenizer.encode(
                    row["text"] or "", add_special_tokens=False
                ).ids,
                1,
            ],
            "<u4",
        )
        for piece_index, piece_tokens in enumerate(
            np.split(ids, range(capacity, len(ids), capacity))
        ):
            expected.append(
                (
                    row["doc_id"],
                    piece_index,
                    piece_index * capacity,
                    len(piece_tokens),
                    piece_tokens.tobytes(),
                )
            )

    packed_df = packing.pack_documents(
        make_documents_df(spark, records), path, capacity
    )
    pieces = collect_sorted(packed_df)
    sequences = defaultdict(list)
    assert sort_rows(piece[:5] for piece in pieces) == sort_rows(expected)
    for doc_id, _, _, length, ids, sequence_id, offset in sorted(
        pieces, key=lambda piece: piece[-1]
    ):
        sequences[sequence_id].append((ids, doc_id, offset, length))
    expected_sequences, loads = [], Counter()
    for sequence_id, contents in sequences.items():
        ids, doc_ids, offsets, lengths = map(list, zip(*contents))
        assert offsets == [0, *accumulate(lengths[:-1])]
        expected_sequences.append((sequence_id, b"".join(ids), doc_ids, offsets))
        loads[sum(lengths)] += 1
    assert loads == reference_bin_loads([piece[3] for piece in pieces], capacity)
    assert collect_sorted(packing.assemble_sequences(packed_df)) == sort_rows(
        expected_sequences
    )


def test_rejects_piece_exceeding_capacity(spark):
    with pytest.raises(ValueError, match="1 to 8 tokens"):
        packing.place_pieces(
            spark.sql("SELECT 1L AS doc_id, 0 AS piece, 9L AS length"), 8
        )


def test_empty_input_returns_no_rows(spark):
    assert (
        collect_sorted(
            packing.pack_documents(
                make_documents_df(spark, []), get_tokenizer_path(PACKING_VOCABULARY)
            )
        )
        == []
    )

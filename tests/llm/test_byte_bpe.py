import base64
from pathlib import Path

import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from doorplate.llm import byte_bpe
from doorplate.llm.corpus import get_tokenizer_path
from doorplate.llm.queries import BYTE_VOCABULARY
from tests.llm.support import (
    collect_sorted,
    make_documents_df,
    sort_rows,
    make_edge_case_records,
)


@pytest.fixture(scope="module")
def rank_path():
    return get_tokenizer_path(BYTE_VOCABULARY)


@pytest.fixture(scope="module")
def library(rank_path):
    entries = map(bytes.split, Path(rank_path).read_bytes().splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in entries}
    return tiktoken.Encoding(
        "whole",
        pat_str=byte_bpe.SPLIT_PATTERN,
        mergeable_ranks=ranks,
        special_tokens={},
    )


@pytest.fixture(scope="module")
def eager_cutter(rank_path):
    return byte_bpe.Codec(Path(rank_path).read_bytes(), segment_chars=2)


@settings(max_examples=500, deadline=None, database=None, derandomize=True)
@given(text=st.text("ab'sltre12 \n\t\r\xa0\x1c\x85.,!_é\u0301漢。²😀", max_size=40))
def test_splitting_at_safe_boundaries_preserves_tokens(library, eager_cutter, text):
    assert eager_cutter.encode(text).tolist() == library.encode_ordinary(text)


def test_long_run_without_boundaries_round_trips(library, eager_cutter):
    text = " " * 1_100_000 + "end"
    assert library.decode(eager_cutter.encode(text).tolist()) == text


@pytest.mark.parametrize("size", [50, 35_000, 200_000])
@pytest.mark.parametrize(
    "filler", ["-a", "\u0558", "7", "!", " ", "\n ", "\xa0\u3000", " \x1c"]
)
def test_token_ids_match_tiktoken_across_lengths_and_new_unicode_letters(
    library, eager_cutter, filler, size
):
    for text in (
        f"\u0558's{filler * size}",
        f"{filler * size}\u0558's{filler * 2000}x",
    ):
        assert eager_cutter.encode(text).tolist() == library.encode_ordinary(text)


@pytest.mark.parametrize("filler", ["\u0558", "7", "\x1c", "\u2003"])
def test_encodes_long_runs_of_any_character_class(library, eager_cutter, filler):
    text = f"a{filler * 1_100_000}b"
    assert library.decode(eager_cutter.encode(text).tolist()) == text


def test_edge_case_rows_match_tiktoken_and_decode_to_original_bytes(
    spark, library, rank_path
):
    texts = [(row["doc_id"], row["text"] or "") for row in make_edge_case_records()]
    expected = sort_rows(
        (doc_id, library.encode_ordinary(text), text.encode()) for doc_id, text in texts
    )
    assert (
        collect_sorted(
            byte_bpe.round_trip(
                make_documents_df(spark, make_edge_case_records()), rank_path
            )
        )
        == expected
    )
    encoded_df = byte_bpe.encode_documents(
        make_documents_df(spark, make_edge_case_records()), rank_path, segment_chars=50
    )
    assert collect_sorted(
        byte_bpe.decode_documents(encoded_df, rank_path)
    ) == sort_rows(row[::2] for row in expected)


def test_token_ids_ending_mid_character_decode_to_raw_bytes(spark, library, rank_path):
    token_id = library.encode_single_token(b"\xf0")
    encoded_df = spark.createDataFrame(
        [(1, [token_id, None]), (2, None), (3, [])], "doc_id bigint, ids array<int>"
    )
    assert collect_sorted(byte_bpe.decode_documents(encoded_df, rank_path)) == [
        (1, b"\xf0"),
        (2, b""),
        (3, b""),
    ]


def test_empty_input_returns_no_rows(spark, rank_path):
    assert (
        collect_sorted(byte_bpe.round_trip(make_documents_df(spark, []), rank_path))
        == []
    )

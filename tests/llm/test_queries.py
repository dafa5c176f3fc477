"""Tests for the full-table queries and the pipeline on a small corpus. All secrets and addresses are synthetic."""

import hashlib
import zlib
from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter

import corpus_pipeline
from doorplate.llm import queries
from doorplate.llm.corpus import stored
from tests.llm.support import (
    SCHEMA,
    SYLLABLES,
    expected_document_rows,
    collect_sorted,
    make_documents_df,
    make_records,
    make_edge_case_records,
    generate_text,
    make_record,
)
from tests.support import get_plan_nodes

HEX = "0123456789abcdef" * 2
FOOTER = generate_text("footer", 30)
ARTICLE = generate_text("article", 120)


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory):
    records = [
        make_record(n, generate_text(n, 80, lang), lang)
        for n, lang in enumerate(list(SYLLABLES) * 12)
    ]
    injected_texts = [
        f"{ARTICLE}\n{FOOTER}",
        f"{generate_text('second', 60)}\n{FOOTER}.",
        f"{ARTICLE}\n{FOOTER}",
        f"{ARTICLE} {FOOTER}".replace(" ", "\t"),
        f"token={HEX} user=jo@example.org {generate_text('leak', 60)}",
    ]
    corpus_dir = tmp_path_factory.mktemp("corpus")
    table = pa.Table.from_pylist(
        records + make_records(injected_texts, 100) + make_edge_case_records()[:4],
        SCHEMA,
    )
    pq.write_table(table, corpus_dir / "documents.parquet")
    return str(corpus_dir)


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


def collect_by_id(df):
    return {row["doc_id"]: list(row.items())[1:] for row in df.toArrow().to_pylist()}


def test_line_deduplication_uses_no_python_udfs(spark, data_dir, monkeypatch):
    plan_nodes = []
    original_write = DataFrameWriter.parquet

    def capture_plan_and_write(writer, *args, **kwargs):
        plan_nodes.extend(get_plan_nodes(writer._df))
        return original_write(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", capture_plan_and_write)
    deduplicated_df = queries.deduplicated_lines(spark, data_dir)
    assert plan_nodes and not [
        name
        for name, _ in plan_nodes + get_plan_nodes(deduplicated_df)
        if "Python" in name or "Arrow" in name
    ]
    assert dict(collect_by_id(deduplicated_df)[101])["removed_lines"] == [1]


def test_findings_are_reported_as_counts_digests_and_spans(spark, data_dir):
    secrets = collect_by_id(queries.secret_scans(spark, data_dir))
    pii = collect_by_id(queries.personal_data(spark, data_dir))
    base_spans = "assign:0:38,hex:6:38"
    counts = [("n_assign", 1), ("n_access", 0), ("n_hex", 1)]
    assert secrets[104] == [
        *counts,
        ("base_sha256", sha256(base_spans)),
        ("spans", f"{base_spans},account:39:58"),
    ]
    counts = [("n_email", 1), ("n_ip", 0), ("n_card", 0), ("n_phone", 0)]
    assert pii[104] == [
        *counts,
        ("base_sha256", sha256("email:44:58")),
        ("spans", "email:44:58"),
    ]
    assert (
        secrets[9001][-2:]
        == pii[9001][-2:]
        == [("base_sha256", sha256("")), ("spans", "")]
    )


def test_bpe_round_trip_is_reported_as_digests(spark, data_dir):
    actual = collect_by_id(queries.byte_bpe_round_trip(spark, data_dir))
    assert actual[9001] == [
        ("n_tokens", 0),
        ("ids_sha256", sha256("")),
        ("decoded_sha256", sha256("")),
    ]
    assert actual[0][-1] == ("decoded_sha256", sha256(generate_text(0, 80)))


def test_held_out_labels_do_not_leak_into_predictions(spark, data_dir, tmp_path):
    records = pq.read_table(f"{data_dir}/documents.parquet").to_pylist()[:36]
    held_out_mask = [
        zlib.crc32(str(row["doc_id"]).encode()) % 4 == 2 for row in records
    ]
    mislabelled = [
        row | {"lang": "xx"} if is_held_out else row
        for row, is_held_out in zip(records, held_out_mask)
    ]
    pq.write_table(
        pa.Table.from_pylist(mislabelled, SCHEMA), tmp_path / "documents.parquet"
    )
    actual = sorted(
        collect_sorted(
            queries.language_predictions(spark, str(tmp_path)),
            "doc_id",
            "held_out",
            "lang_pred",
        )
    )
    assert any(held_out_mask) and actual == [
        (row["doc_id"], is_held_out, row["lang"])
        for row, is_held_out in zip(records, held_out_mask)
    ]


def test_each_pipeline_stage_consumes_previous_output(spark, data_dir, monkeypatch):
    stage_outputs = []

    def store_and_capture(df):
        stage_outputs.append(stored(df))
        return stage_outputs[-1]

    monkeypatch.setattr(corpus_pipeline, "stored", store_and_capture)
    packed_df = corpus_pipeline.run(spark, data_dir)
    assert all(df.columns == SCHEMA.names for df in stage_outputs[:-1])
    identified, line_deduped, doc_deduped, redacted = (
        dict(collect_sorted(df, "doc_id", "text")) for df in stage_outputs[:-1]
    )
    assert set(identified) == {*range(36), *range(100, 105)}
    assert line_deduped == {n: text for n, text in identified.items() if n != 102} | {
        101: generate_text("second", 60)
    }
    assert doc_deduped == {n: text for n, text in line_deduped.items() if n != 103}
    assert redacted == doc_deduped | {
        104: f"[REDACTED] [REDACTED] {generate_text('leak', 60)}"
    }
    assert sorted(collect_sorted(packed_df, "doc_id", "piece")) == [
        (n, 0) for n in sorted(redacted)
    ]


def run_pipeline_stages(spark, data_dir, records):
    docs_df = make_documents_df(spark, records)
    for _, stage in corpus_pipeline.STAGES:
        yield collect_sorted(docs_df := stored(stage(spark, docs_df, data_dir)))


def test_stages_handle_nulls_long_texts_duplicates_and_column_collisions(
    spark, data_dir
):
    (
        *without_letters,
        null_id_row,
        _,
        long_row,
        duplicate_row,
        _,
        shared_id_row,
        other_shared_id_row,
    ) = make_edge_case_records()
    with_letters = [
        null_id_row,
        long_row,
        duplicate_row,
        shared_id_row,
        other_shared_id_row,
    ]
    identified, line_deduped, doc_deduped, redacted, packed = run_pipeline_stages(
        spark, data_dir, [*without_letters, *with_letters, duplicate_row]
    )
    assert identified == line_deduped == expected_document_rows(
        [*with_letters, duplicate_row]
    ) and doc_deduped == redacted == expected_document_rows(with_letters)
    chunk_counts = Counter(doc_id for doc_id, *_ in packed)
    assert chunk_counts.pop(long_row["doc_id"]) > 4 and chunk_counts == {
        None: 1,
        duplicate_row["doc_id"]: 1,
        shared_id_row["doc_id"]: 2,
    }


def test_empty_input_stays_empty_through_all_stages(spark, data_dir):
    assert list(run_pipeline_stages(spark, data_dir, [])) == [[]] * 5

"""Entry points that run each corpus operator with production settings on a full table in the data directory."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from doorplate.llm import (
    backoff,
    byte_bpe,
    collocations,
    embedding_dedup,
    filter_audit,
    language_id,
    line_dedup,
    near_dedup,
    neighbours,
    packing,
    pii,
    quality,
    secret_scan,
)
from doorplate.llm.corpus import (
    read_documents,
    read_embeddings,
    read_labels,
    get_tokenizer_path,
)

PACKING_VOCABULARY = "word_bpe_49k.json"
BYTE_VOCABULARY = "byte_bpe_multi_50k.tiktoken"


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text statistics and whether it passes the thresholds for its language and source."""
    evaluated = quality.evaluate_document_quality(read_documents(spark, data_dir))
    return evaluated.select(
        "doc_id", *quality.COUNT_COLUMNS, "base_failed", "kept", "failed_signals"
    )


def similar_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's degree and connected component in the graph of pairs with cosine similarity >= 0.95."""
    return embedding_dedup.find_similar_vectors(read_embeddings(spark, data_dir))


def best_fit_packing(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack document chunks into 4,096-token sequences and return the placement of each chunk."""
    return build_packing_manifest(read_documents(spark, data_dir), tokenizer_dir)


def build_packing_manifest(
    docs: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return the placement of each chunk of ``docs``, with its token ids replaced by a checksum."""
    chunks = packing.chunk_documents(
        docs, get_tokenizer_path(PACKING_VOCABULARY, tokenizer_dir)
    )
    return packing.place_pieces(
        chunks.withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    )


def backoff_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's score and perplexity under leave-one-out trigram counts."""
    return backoff.score_documents(read_documents(spark, data_dir))


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines that are exact or near duplicates of an earlier line in the corpus from each document's text."""
    return line_dedup.dedup_lines(read_documents(spark, data_dir))


def byte_bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count and the SHA-256 digests of its token ids and decoded bytes."""
    round_tripped = byte_bpe.round_trip(
        read_documents(spark, data_dir),
        get_tokenizer_path(BYTE_VOCABULARY, tokenizer_dir),
    )
    return round_tripped.select(
        "doc_id",
        F.size("ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language. A quarter of the documents are ``held_out`` of training to measure accuracy."""
    predictions = language_id.identify_languages(
        read_documents(spark, data_dir), train_corpus_language_model(spark, data_dir)
    )
    return predictions.select(
        "doc_id", _is_held_out().alias("held_out"), "lang_pred", "score"
    )


def train_corpus_language_model(
    spark: SparkSession, data_dir: str
) -> language_id.LanguageModel:
    """Train a language identification model on the documents' language labels, excluding the held-out set."""
    return language_id.train_language_model(
        read_documents(spark, data_dir).filter(~_is_held_out())
    )


def _is_held_out() -> Column:
    return (F.crc32(F.col("doc_id").cast("string")) % 4).eqNullSafe(2)


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-kind counts and a digest of each document's unobfuscated PII, plus the spans of all findings."""
    findings = pii.find_personal_data(read_documents(spark, data_dir))
    return _build_span_report(findings, pii.PII_KINDS, lambda span: ~span["disguised"])


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's cluster of exact and near duplicates, at similarity >= 0.85 over five-word shingles."""
    return near_dedup.find_near_duplicates(read_documents(spark, data_dir))


def secret_scans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-kind counts and a digest of each document's strong findings, plus the spans of all findings."""
    findings = secret_scan.find_secrets(read_documents(spark, data_dir))
    kinds = [detector.kind for detector in secret_scan.DETECTORS if detector.strong]
    return _build_span_report(findings, kinds, lambda span: span["strong"])


def phrase_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 2,000 two- and three-word collocations per language by association strength."""
    return collocations.mine_collocations(read_documents(spark, data_dir))


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search for the 20 nearest neighbours by inner product of each vector whose id is a multiple of 20."""
    vectors = read_embeddings(spark, data_dir)
    return neighbours.find_nearest_neighbours(
        vectors, vectors.filter(F.col("vec_id") % 20 == 0)
    )


def filter_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report, per language, what each of the five filters removes at each step of all 120 filter orderings."""
    return filter_audit.audit_filters(
        read_documents(spark, data_dir), read_labels(spark, data_dir)
    )


def _build_span_report(
    findings: DataFrame, kinds: Sequence[str], is_base: Callable[[Column], Column]
) -> DataFrame:
    def format_spans(spans_col: str) -> Column:
        return F.expr(
            f"array_join(transform({spans_col}, span -> concat_ws(':', span.kind, span.start, span.end)), ',')"
        )

    counts = [
        F.expr(f"bigint(size(filter(base, span -> span.kind = '{kind}'))) AS n_{kind}")
        for kind in kinds
    ]
    return findings.withColumn("base", F.filter("spans", is_base)).select(
        "doc_id",
        *counts,
        F.sha2(format_spans("base"), 256).alias("base_sha256"),
        format_spans("spans").alias("spans"),
    )

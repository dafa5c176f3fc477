"""Pipeline that turns raw documents into packed training sequences.

Each stage takes the session, the previous stage's output, and the input table directory. Its result is written to
shared storage before the next stage reads it, so losing an executor only requires recomputing part of one stage.
All stages except the last preserve their input columns, regardless of column names. Every stage processes texts of any
length without truncation, and returns an empty DataFrame for empty input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from doorplate.llm import language_id, line_dedup, near_dedup, queries, secret_scan
from doorplate.llm.corpus import read_documents, stored


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain no letters or are not confidently identified as one of the corpus languages.

    Null and empty texts are dropped. Nulls in other columns are ignored, and duplicate rows are all kept or all dropped.
    """
    return language_id.filter_by_language(
        docs, queries.train_corpus_language_model(spark, sf_dir)
    )


def remove_duplicate_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first line in each group of near-duplicate lines, and drop documents left with no words.

    Null ids sort last. Input rows with no words pass through unchanged. Duplicate rows are treated as one document and
    are all kept.
    """
    return line_dedup.drop_duplicate_lines(docs)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document in each group of near-duplicates.

    Null ids sort last, and duplicate rows are reduced to one. Rows with no words never match other rows.
    """
    return near_dedup.drop_near_duplicates(docs)


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask secrets and their associated identifiers and endpoints. No rows are dropped.

    Null texts remain null, and duplicate rows are masked identically.
    """
    return secret_scan.redact_secrets(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack document tokens into 4,096-token sequences, returning one row per document chunk.

    A null or empty text contributes only its end-of-document token. Duplicate rows are packed once per occurrence.
    """
    return queries.build_packing_manifest(docs)


STAGES = [
    ("language_id", keep_known_languages),
    ("line_dedup", remove_duplicate_lines),
    ("near_dedup", remove_near_duplicates),
    ("secret_scans", redact_secrets),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table."""
    docs = read_documents(spark, sf_dir)
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir))
    return docs

"""Compression-based language identification: predict the language whose PPM model encodes a text in the fewest bits.

Training counts byte n-grams with Spark and builds one immutable context tree per language. Prediction uses only the
text and requires no shuffle. Each input row produces one output row. Texts that are null or contain no letters are
labelled ``und`` with score 0, as are all texts if the model is empty. Ties are broken alphabetically by language. Other
columns are ignored and cannot cause name collisions. Texts are never truncated, and empty input produces empty output.
"""

from __future__ import annotations

from collections.abc import Collection, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from doorplate.llm.batches import (
    lengths_to_offsets,
    release_freed_memory,
    slice_text_batches,
)
from doorplate.llm.corpus import doc_id, stored, row_struct, text_or_empty
from doorplate.llm.ppm import ContextTree, iter_gram_chunks
from doorplate.operators.joins import lookup

UNDETERMINED = "und"

# Code lengths are summed as integer multiples of this many bits so that totals do not depend on how rows are batched.
_QUANTIZATION_STEP = 2.0**-28

_SLICE_BYTES = 1 << 20


class LanguageModel:
    """One immutable context tree per language, built from a table of ``lang``, ``gram`` and ``count``."""

    def __init__(self, counts: pa.Table, order: int):
        self.order = order
        self.languages = sorted(pc.unique(counts["lang"]).to_pylist())
        language_tables = (
            counts.filter(pc.equal(counts["lang"], language))
            for language in self.languages
        )
        self.trees = [
            ContextTree(table["gram"].to_numpy(), table["count"].to_numpy(), order)
            for table in language_tables
        ]

    def code_lengths(self, texts: pa.Array) -> np.ndarray:
        """Return the code length in bits of each text under each model, with shape (languages, texts)."""
        quantized_lengths = np.zeros((len(self.trees), len(texts)), np.int64)
        for grams, offsets in iter_gram_chunks(texts, self.order):
            encoded = pa.array(grams).dictionary_encode()
            distinct_grams = encoded.dictionary.to_numpy()
            gram_indices = encoded.indices.to_numpy().astype(np.intp)
            for row, tree in enumerate(self.trees):
                gram_costs = np.rint(
                    tree.bits(distinct_grams) / _QUANTIZATION_STEP
                ).astype(np.int64)
                quantized_lengths[row] += np.diff(
                    lengths_to_offsets(gram_costs[gram_indices])[offsets]
                )
        return quantized_lengths * _QUANTIZATION_STEP

    def predict(self, texts: pa.Array) -> pa.StructArray:
        """Return the most likely language of each text and its posterior probability.

        The posterior is normalized over all languages plus an unknown-language baseline of 8 bits per byte.
        """
        best_index = np.full(len(texts), -1)
        score = np.zeros(len(texts))
        if self.languages:
            bits = self.code_lengths(texts)
            candidate_bits = np.vstack([bits, 8.0 * pc.binary_length(texts).to_numpy()])
            posterior = np.exp2(
                -np.logaddexp2.reduce(bits.min(axis=0) - candidate_bits, axis=0)
            )
            has_letter = pc.match_substring_regex(texts, r"\pL").to_numpy(
                zero_copy_only=False
            )
            best_index = np.where(has_letter, bits.argmin(axis=0), -1)
            score = np.where(has_letter, posterior, 0.0)
        predictions = pa.array(
            np.array([*self.languages, UNDETERMINED], object)[best_index], pa.string()
        )
        return pa.StructArray.from_arrays(
            [predictions, pa.array(score)], ["lang_pred", "score"]
        )


def train_language_model(
    labelled_docs: DataFrame, order: int = 3, bytes_per_language: int = 4 << 20
) -> LanguageModel:
    """Train a model on ``text`` and ``lang``, skipping rows that lack either and counting duplicate texts once.

    Each language is trained on a random sample of whole texts, which stops growing once it reaches
    ``bytes_per_language``. The model has at most one entry per sampled byte, so its size is bounded regardless of the
    corpus size.
    """
    if not 0 <= order <= 6:
        raise ValueError("The order must be between 0 and 6.")

    def count_grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for language in pc.unique(batch["lang"]):
                for grams, _ in iter_gram_chunks(
                    batch["text"].filter(pc.equal(batch["lang"], language)), order
                ):
                    grams, counts = np.unique(grams, return_counts=True)
                    yield pa.record_batch(
                        {
                            "lang": pa.repeat(language, len(grams)),
                            "gram": grams,
                            "count": counts,
                        }
                    )

    sample = _sample_training_texts(labelled_docs, bytes_per_language)
    counts = sample.mapInArrow(count_grams, "lang string, gram bigint, count bigint")
    return LanguageModel(
        counts.groupBy("lang", "gram").agg(F.sum("count").alias("count")).toArrow(),
        order,
    )


def _sample_training_texts(labelled_docs: DataFrame, target_bytes: int) -> DataFrame:
    """Sample distinct texts per language by taking hash buckets in order until ``target_bytes`` is reached.

    Each bucket (``lot``) is about 2% larger than the previous one. There are at most 2,016 buckets per language, so the
    cutoff is computed from a small table without sorting the texts.
    """
    bucket = F.floor(32 * F.log2(F.shiftrightunsigned(F.xxhash64("text"), 1) + 1.0))
    texts = labelled_docs.select(F.col("lang").cast("string"), text_or_empty()).filter(
        "lang IS NOT NULL AND text <> ''"
    )
    texts = texts.withColumn("lot", bucket)
    sizes = texts.select(
        "lang", "lot", F.xxhash64("text"), F.octet_length("text").alias("size")
    ).distinct()
    preceding_window = (
        Window.partitionBy("lang")
        .orderBy("lot")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    cumulative_sizes = sizes.groupBy("lang", "lot").agg(
        F.zeroifnull(F.sum(F.sum("size")).over(preceding_window)).alias("taken")
    )
    cutoffs = stored(
        cumulative_sizes.filter(F.col("taken") < target_bytes)
        .groupBy("lang")
        .agg(F.max("lot").alias("last_lot"))
    )
    return (
        lookup(texts, cutoffs, ["lang"], "left_semi", "lot <= last_lot")
        .select("lang", "text")
        .distinct()
    )


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return ``doc_id``, ``lang_pred`` and ``score`` (the posterior probability of the prediction) for each row."""
    return docs.select(doc_id(), _prediction_column(docs.sparkSession, model)).select(
        "doc_id", "prediction.*"
    )


def filter_by_language(
    docs: DataFrame,
    model: LanguageModel,
    min_score: float = 0.5,
    languages: Collection[str] | None = None,
) -> DataFrame:
    """Return the rows predicted to be in one of ``languages`` with a score of at least ``min_score``.

    Rows are returned unchanged. ``languages`` defaults to all languages in the model.
    """
    allowed_languages = list(model.languages if languages is None else languages)
    is_accepted = F.col("prediction.lang_pred").isin(allowed_languages) & (
        F.col("prediction.score") >= min_score
    )
    return (
        docs.select(row_struct(), _prediction_column(docs.sparkSession, model))
        .filter(is_accepted)
        .select("row.*")
    )


def _prediction_column(spark: SparkSession, model: LanguageModel) -> Column:
    broadcast_model = spark.sparkContext.broadcast(cloudpickle.dumps(model))

    def predict(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        release_freed_memory()
        local_model = cloudpickle.loads(broadcast_model.value)
        for texts in batches:
            slices = slice_text_batches(
                [pa.record_batch({"text": texts})], _SLICE_BYTES
            )
            yield pa.concat_arrays(
                [local_model.predict(batch["text"]) for batch in slices]
            )
        release_freed_memory()

    return F.arrow_udf(predict, "struct<lang_pred: string, score: double>")(
        text_or_empty()
    ).alias("prediction")

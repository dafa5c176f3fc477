"""Mine the most strongly associated phrases (collocations) in each language.

A phrase that occurs ``a`` times is split into two parts that occur ``l`` and ``r`` times. Each split is scored by its
symmetric conditional probability, a^2 / (l * r), in integer millionths. A phrase takes the score of its weakest split,
the earliest on a tie. Phrases that mostly occur as a fragment of a longer phrase are dropped. All arithmetic is exact.

Score ties are broken by count and then by UTF-8 byte order. Empty input and languages with no frequent phrase produce
no rows. See ``phrase_counts`` for tokenization and the handling of nulls, long texts, duplicate rows and other
columns.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from doorplate.llm.phrase_counts import count_phrases
from doorplate.operators.joins import lookup

SCALE = 1_000_000

# Each top-k round reduces the row count by roughly this factor.
_REDUCTION_FACTOR = 16


@dataclass(frozen=True)
class CollocationSettings:
    """Settings for collocation mining.

    A phrase is a fragment if a longer frequent phrase containing it has at least ``fragment_percent`` of its count.
    """

    max_words: int = 3
    min_count: int = 10
    fragment_percent: int = 50
    top: int = 2000


def mine_collocations(
    docs: DataFrame, settings: CollocationSettings = CollocationSettings()
) -> DataFrame:
    """Return the ``top`` scored phrases per language, with a 1-based ``rank`` and the language's word count ``n``."""
    counts = count_phrases(docs, settings.max_words, settings.min_count)
    order_by = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    ranked = _top_k_per_language(
        score_phrases(counts.phrases.rows, settings),
        order_by,
        settings.top,
        counts.phrases.size,
    )
    return lookup(ranked, counts.totals, ["lang"]).select(
        "lang", "rank", "phrase", "a", "l", "r", "n", "score"
    )


def score_phrases(
    phrases: DataFrame, settings: CollocationSettings = CollocationSettings()
) -> DataFrame:
    """Compute ``a``, ``l``, ``r`` and ``score`` per ``lang`` and multi-word ``phrase``, excluding fragments.

    A subphrase occurs at least as often as its phrase, so the frequent phrases include every count needed.
    """
    max_words = settings.max_words
    candidates = phrases.filter("words > 1").withColumnRenamed("count", "a")

    splits = candidates.selectExpr("*", "explode(sequence(1, words - 1)) AS k")
    for side, count_expr in {"l": "k", "r": "k - words"}.items():
        part_counts = phrases.filter(F.col("words") < max_words).selectExpr(
            "lang", "phrase AS part", f"count AS {side}"
        )
        splits = splits.withColumn(
            "part", F.expr(f"substring_index(phrase, ' ', {count_expr})")
        )
        splits = lookup(splits, part_counts, ["lang", "part"], "inner")
    scored = splits.withColumn(
        "score", F.expr(f"a::decimal(19, 0) * a * {SCALE} DIV (l::decimal(19, 0) * r)")
    )
    min_score_aggs = (
        F.min_by(name, F.col("score") * max_words + F.col("k")).alias(name)
        for name in ("l", "r", "score")
    )
    phrase_scores = scored.groupBy("lang", "phrase").agg(
        F.max("a").alias("a"), *min_score_aggs
    )

    subphrases = (
        candidates.filter("words > 2")
        .selectExpr("*", "explode(sequence(2, words - 1)) AS length")
        .selectExpr("*", "explode(sequence(length, words)) AS last")
        .groupBy(
            "lang",
            F.expr(
                "substring_index(substring_index(phrase, ' ', last), ' ', -length) AS phrase"
            ),
        )
        .agg(F.max("a").alias("longer"))
    )
    is_not_fragment = (
        f"longer IS NULL OR 100 * longer < {settings.fragment_percent} * a"
    )
    return (
        phrase_scores.join(subphrases, ["lang", "phrase"], "left")
        .filter(is_not_fragment)
        .drop("longer")
    )


def _top_k_per_language(
    df: DataFrame, order_by: list[Column], k: int, max_rows: int
) -> DataFrame:
    """Return the top ``k`` rows per language, pruning in salted rounds so that no task ranks a whole large language."""

    def take_top_k(candidates: DataFrame, *salt_cols: Column) -> DataFrame:
        rank = F.row_number().over(
            Window.partitionBy("lang", *salt_cols).orderBy(*order_by)
        )
        return candidates.withColumn("rank", rank.cast("bigint")).filter(
            F.col("rank") <= k
        )

    while (num_buckets := max_rows // (_REDUCTION_FACTOR * max(k, 1))) > 1:
        df = take_top_k(df, F.pmod(F.xxhash64("phrase"), F.lit(num_buckets)))
        max_rows = num_buckets * k
    return take_top_k(df)

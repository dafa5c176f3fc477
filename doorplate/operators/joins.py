"""Skew-tolerant joins that stay balanced when one key holds a large share of the rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from doorplate.functions.text import all_of
from doorplate.session import materialize

SIFTING_WORDS = 1 << 19


def lookup(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    where: str = "true",
    hashed: str | None = None,
) -> DataFrame:
    """Join ``rows`` to ``table`` on null-safe key equality and the SQL condition ``where``.

    Adaptive query execution splits a skewed partition only if both sides come directly from a shuffle. A table that
    was just aggregated by the same keys would skip its shuffle, and the whole hot key would land in one task.
    Using a hash of the keys as the leading join key forces a new shuffle on both sides, and lets the sort compare one
    number instead of several strings. Whether ``table`` is small enough to broadcast is left to Spark's
    own size check.

    ``hashed`` optionally names a column of ``rows`` that holds the xxhash64 of the keys. Rows already partitioned by it
    are not reshuffled.
    """
    right_key_names = {name: f"_their_{name}" for name in keys}
    key_conditions = [
        f"{name} <=> {right_name}" for name, right_name in right_key_names.items()
    ]
    key_hash = F.xxhash64(*keys)
    right = table.withColumn("_their_hash", key_hash).withColumnsRenamed(
        right_key_names
    )
    condition = F.expr(all_of(["_hash = _their_hash", *key_conditions, where]))
    left = rows.withColumn("_hash", F.col(hashed) if hashed else key_hash)
    return left.join(right, condition, how).drop(
        "_hash", "_their_hash", *right_key_names.values()
    )


def fingerprint(columns: Sequence[str], aliases: Sequence[str]) -> list[str]:
    """Return SQL for two differently seeded 64-bit hashes of non-null columns, named by the two ``aliases``.

    The probability of any collision among 10^14 such fingerprints is below 10^-10.
    """
    return [
        f"xxhash64({seed}, {', '.join(columns)}) AS {alias}"
        for seed, alias in enumerate(aliases)
    ]


def join_on_fingerprint(
    left: DataFrame,
    right: DataFrame,
    fingerprint_columns: Sequence[str],
    how: str = "inner",
    where: str = "true",
) -> DataFrame:
    """Join on a two-column fingerprint, tolerating skew like ``lookup``.

    Only the high half is a join key: a single number allows radix sort and forces a shuffle on both sides.
    """
    high, low = fingerprint_columns
    renamed_right = right.withColumnsRenamed({high: "_high", low: "_low"})
    return left.join(
        renamed_right, F.expr(f"{high} = _high AND {low} ^ _low = 0 AND ({where})"), how
    ).drop("_high", "_low")


def split_by_bloom_filter(
    rows: DataFrame, other: DataFrame, hashed: str
) -> tuple[DataFrame, DataFrame]:
    """Split ``rows``, without shuffling them, into those whose 64-bit ``hashed`` may occur in ``other`` and the rest.

    The hashes in ``other`` populate a broadcast Bloom filter of at most ``SIFTING_WORDS`` words. Beyond roughly ten
    million hashes the filter saturates and the false positive rate climbs.
    """
    word_index = F.expr(f"shiftright({hashed}, 12) & {SIFTING_WORDS - 1}")
    bit_mask = f"(shiftleft(1L, int({hashed} & 63)) | shiftleft(1L, int(shiftright({hashed}, 6) & 63)))"
    bloom_filter = other.groupBy(word_index.alias("_word")).agg(
        F.expr(f"bit_or({bit_mask}) AS _bits")
    )
    joined = rows.withColumn("_word", word_index).join(
        F.broadcast(bloom_filter), "_word", "left"
    )
    might_contain = F.expr(f"coalesce(_bits, 0L) & {bit_mask} = {bit_mask}")
    return joined.filter(might_contain).select(*rows.columns), joined.filter(
        ~might_contain
    ).select(*rows.columns)


def bloom_prefilter(
    rows: DataFrame, other: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return all rows whose keys occur in ``other``, plus a few false positives, without shuffling ``rows``.

    Use this as a filter ahead of a selective join.
    """
    return _bloom_split_by_keys(rows, other, keys)[0]


def bloom_anti_join(
    rows: DataFrame, other: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Anti join that scans ``rows`` twice and shuffles only those that pass a Bloom filter built from ``other``."""
    possible_matches, non_matches = _bloom_split_by_keys(rows, other, keys)
    return non_matches.unionByName(
        possible_matches.join(other, list(keys), "left_anti")
    )


def selective_semi_join(rows: DataFrame, target_keys: DataFrame) -> DataFrame:
    """Return the result of ``semi_join`` on the columns of ``target_keys``, for tables that are cheap to rescan.

    Only the keys are shuffled, eagerly, to find the Bloom filter's few false positives. Nearly all rows then avoid a
    shuffle.
    """
    keys = target_keys.columns
    possible_matches = bloom_prefilter(rows, target_keys, keys)
    flagged_keys = possible_matches.selectExpr(*keys, "false AS _wanted").union(
        target_keys.selectExpr(*keys, "true")
    )
    false_positive_keys = materialize(
        flagged_keys.groupBy(*keys)
        .agg(F.max("_wanted").alias("_wanted"))
        .filter("NOT _wanted")
        .select(*keys)
    )
    if false_positive_keys.isEmpty():
        return possible_matches
    unconfirmed_matches, confirmed_matches = _bloom_split_by_keys(
        possible_matches, false_positive_keys, keys
    )
    return confirmed_matches.unionByName(
        lookup(unconfirmed_matches, false_positive_keys, keys, "left_anti")
    )


def _bloom_split_by_keys(
    rows: DataFrame, other: DataFrame, keys: Sequence[str]
) -> list[DataFrame]:
    key_hash = F.xxhash64(*keys).alias("_sought")
    return [
        part.drop("_sought")
        for part in split_by_bloom_filter(
            rows.select("*", key_hash), other.select(key_hash), "_sought"
        )
    ]


def semi_join(rows: DataFrame, other: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows whose keys occur in ``other``, tolerating heavily duplicated keys on either side."""
    return lookup(rows, other.select(*keys).distinct(), keys, "left_semi")


def semi_join_on_postcode(rows: DataFrame, other: DataFrame) -> DataFrame:
    return semi_join(rows, other, ["postcode"])

"""Exact quantiles per group, for groups of any size.

Spark's built-in ``percentile`` collects a whole group in one task. Here only groups up to a fixed size are collected.
In larger groups each target rank is found by iterative histogram refinement: count the values per bin, keep the bins
that contain a target rank, and split those again until each has a single distinct value. Only counts are shuffled.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from doorplate.operators.joins import lookup
from doorplate.session import materialize, materialize_sized

MAX_COLLECTED_VALUES = 100_000
HISTOGRAM_BINS = 4096


def exact_quantiles(
    df: DataFrame,
    group_by: Sequence[str],
    value_column: str,
    probabilities: Mapping[str, float],
    collect_limit: int = MAX_COLLECTED_VALUES,
) -> DataFrame:
    """Compute quantiles for each group that has a non-null value, with one column per named probability.

    The quantile for probability p is interpolated at position (n - 1) * p. Values must be finite. ``df`` is scanned
    several times, so it should be materialized or cheap to compute.
    """
    values = df.select(
        *group_by, F.col(value_column).cast("double").alias("_value")
    ).filter("_value IS NOT NULL")
    large_groups = (
        values.groupBy(*group_by)
        .agg(
            F.count("*").alias("_size"),
            F.min("_value").alias("_low"),
            F.max("_value").alias("_high"),
        )
        .filter(F.col("_size") > collect_limit)
    )
    if large_groups.isEmpty():
        return _quantiles_by_sorting(values, group_by, probabilities)
    large_groups = materialize_sized(large_groups)
    small_group_values = lookup(values, large_groups, group_by, "left_anti")
    return _quantiles_by_sorting(
        small_group_values, group_by, probabilities
    ).unionByName(
        _quantiles_by_histogram_refinement(
            values, large_groups, group_by, probabilities
        )
    )


def _interpolate_quantile(
    value_at: Callable[[Column], Column], size: Column, probability: float
) -> Column:
    position = (size - 1) * probability
    lower = value_at(F.floor(position))
    upper = value_at(F.ceil(position))
    weight = position - F.floor(position)
    return F.when(lower == upper, lower).otherwise(
        lower * (1 - weight) + upper * weight
    )


def _quantiles_by_sorting(
    values: DataFrame, group_by: Sequence[str], probabilities: Mapping[str, float]
) -> DataFrame:
    def value_at(rank: Column) -> Column:
        return F.get("_sorted", rank.cast("int"))

    return (
        values.groupBy(*group_by)
        .agg(F.sort_array(F.collect_list("_value")).alias("_sorted"))
        .select(
            *group_by,
            *(
                _interpolate_quantile(value_at, F.size("_sorted"), p).alias(name)
                for name, p in probabilities.items()
            ),
        )
    )


def _bracket_contains_rank(rank: Column) -> Column:
    """Check whether a bin, which has ``_below`` values below it and ``_held`` values in it, contains ``rank``."""
    return (F.col("_below") <= rank) & (rank < F.col("_below") + F.col("_held"))


def _quantiles_by_histogram_refinement(
    values: DataFrame,
    large_groups: DataFrame,
    group_by: Sequence[str],
    probabilities: Mapping[str, float],
) -> DataFrame:
    positions = [(F.col("_size") - 1) * p for p in probabilities.values()]
    contains_target_rank = reduce(
        lambda a, b: a | b,
        (
            _bracket_contains_rank(F.floor(pos)) | _bracket_contains_rank(F.ceil(pos))
            for pos in positions
        ),
    )
    preceding_bins = (
        Window.partitionBy(*group_by, "_below")
        .orderBy("_cell")
        .rowsBetween(Window.unboundedPreceding, -1)
    )

    resolved_bins: list[DataFrame] = []
    pending_bins = large_groups.withColumn("_below", F.lit(0).cast("bigint"))
    while not pending_bins.isEmpty():
        candidates = lookup(
            values, pending_bins, group_by, "inner", "_value BETWEEN _low AND _high"
        )
        if resolved_bins:
            candidates = materialize(candidates)
            values = candidates.select(*group_by, "_value")
        bins = materialize_sized(
            candidates.groupBy(
                *group_by,
                "_size",
                "_below",
                F.expr(f"width_bucket(_value, _low, _high, {HISTOGRAM_BINS}) AS _cell"),
            )
            .agg(
                F.count("*").alias("_held"),
                F.min("_value").alias("_low"),
                F.max("_value").alias("_high"),
            )
            .withColumn(
                "_below",
                F.col("_below") + F.zeroifnull(F.sum("_held").over(preceding_bins)),
            )
            .filter(contains_target_rank)
            .drop("_cell")
        )
        resolved_bins.append(bins.filter("_low = _high"))
        pending_bins = bins.filter("_low < _high")

    def value_at(rank: Column) -> Column:
        return F.max(F.when(_bracket_contains_rank(rank), F.col("_low")))

    return (
        reduce(DataFrame.unionByName, resolved_bins)
        .groupBy(*group_by, "_size")
        .agg(
            *(
                _interpolate_quantile(value_at, F.col("_size"), p).alias(name)
                for name, p in probabilities.items()
            )
        )
        .drop("_size")
    )

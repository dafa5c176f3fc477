"""Mergeable quantile sketches represented as DataFrames.

Implements DDSketch (Masson et al., 2019), a histogram with geometrically growing bucket widths. Its size depends on
the range of the values rather than the row count. Merging sums bucket counts, so the result is independent of
partitioning, and sketches from different batches or sources can be stored and merged later.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

RELATIVE_ERROR = 0.005
_BUCKET_GROWTH_FACTOR = (1 + RELATIVE_ERROR) / (1 - RELATIVE_ERROR)


def build_sketches(
    df: DataFrame, group_cols: Sequence[str], value_col: str
) -> DataFrame:
    """Build a sketch of the non-negative ``value_col`` per group as ``bucket`` and ``count`` rows, ignoring nulls."""
    bucket = F.when(
        F.col(value_col) > 0, F.ceil(F.ln(value_col) / math.log(_BUCKET_GROWTH_FACTOR))
    )
    return (
        df.filter(F.col(value_col).isNotNull())
        .groupBy(*group_cols, bucket.alias("bucket"))
        .count()
    )


def merge_sketches(sketches: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Merge sketches that have the same values in ``group_cols``."""
    return sketches.groupBy(*group_cols, "bucket").agg(F.sum("count").alias("count"))


def estimate_quantiles(
    sketches: DataFrame, group_cols: Sequence[str], probabilities: Mapping[str, float]
) -> DataFrame:
    """Return each group's ``count`` and one estimated quantile column per entry in ``probabilities``.

    A quantile is the smallest value with at least the given fraction of values at or below it.
    """
    group_window = Window.partitionBy(*group_cols)
    cdf = F.sum("count").over(
        group_window.orderBy(F.asc_nulls_first("bucket"))
    ) / F.sum("count").over(group_window)
    bucket_value = F.zeroifnull(
        F.pow(_BUCKET_GROWTH_FACTOR, "bucket") * (2 / (_BUCKET_GROWTH_FACTOR + 1))
    )
    estimates = [
        F.min(F.when(F.col("reached") >= p, bucket_value)).alias(name)
        for name, p in probabilities.items()
    ]
    return (
        sketches.withColumn("reached", cdf)
        .groupBy(*group_cols)
        .agg(F.sum("count").alias("count"), *estimates)
    )

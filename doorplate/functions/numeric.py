"""Numeric expressions with explicit edge-case handling for the quality filter and the reports."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F


def ratio(numerator: Column, denominator: Column) -> Column:
    """Divide two columns. x / 0 is infinity with the sign of x, so that it fails a bounds check; 0 / 0 is null."""
    quotient = F.when(denominator == 0, F.signum(numerator) * math.inf).otherwise(
        F.try_divide(numerator, denominator)
    )
    return F.nanvl(quotient, F.lit(None))


def is_finite(value: Column) -> Column:
    """Check whether a value is finite. Null gives null; NaN gives false because Spark orders it above infinity."""
    return F.abs(value) < math.inf


def pearson(x: str, y: str, min_rows: int = 2) -> Column:
    """Aggregate the Pearson correlation of two columns, which must be null in the same rows.

    The result is null if there are fewer than ``min_rows`` non-null rows or either column is constant.
    """
    is_defined = (
        (F.count(x) >= min_rows) & (F.min(x) < F.max(x)) & (F.min(y) < F.max(y))
    )
    return F.when(
        is_defined, F.try_divide(F.covar_pop(x, y), F.stddev_pop(x) * F.stddev_pop(y))
    )

"""Pair plot statistics for the four metrics, before and after the quality filter, computed without sampling.

Sales are not duplicated per panel. One wide aggregation provides all ranges and correlations, and a second counts sales
by their buckets across all metrics at once. Each panel is then a grouping set over those counts.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence
from itertools import combinations, combinations_with_replacement, product

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from doorplate.functions.numeric import is_finite
from doorplate.operators.pricing import QualityBounds
from doorplate.session import create_small_dataframe

METRICS = ("numberrooms", "floorper", "priceper", "tfarea")
STAGES = ("before", "after")

_METRIC_PAIRS = list(combinations_with_replacement(METRICS, 2))


def compute_correlations(
    metrics_df: DataFrame, bounds: QualityBounds = QualityBounds()
) -> DataFrame:
    """Compute Pearson's r per stage and metric pair, over rows where both are finite. Always returns twelve rows."""
    summary = _PooledMoments(metrics_df, bounds)
    panels = [(stage, a, b) for stage in STAGES for a, b in combinations(METRICS, 2)]
    rows = [
        (*panel, summary.count(*panel), summary.correlation(*panel)) for panel in panels
    ]
    schema = "stage string, metric_a string, metric_b string, n bigint, r double"
    return create_small_dataframe(metrics_df.sparkSession, rows, schema)


def compute_histograms(
    metrics_df: DataFrame,
    bounds: QualityBounds = QualityBounds(),
    num_buckets: int = 30,
) -> DataFrame:
    """Compute equal-width histograms of the finite values per stage and metric. Empty buckets are omitted.

    ``metrics_df`` is scanned twice, so materialize it first.
    """
    return _count_histogram_cells(
        metrics_df, bounds, num_buckets, zip(METRICS, METRICS)
    ).selectExpr(
        "stage",
        "metric_a AS metric",
        "bucket_a AS bucket",
        "low_a AS low",
        "high_a AS high",
        "records",
    )


def compute_pair_plot(
    metrics_df: DataFrame,
    bounds: QualityBounds = QualityBounds(),
    num_buckets: int = 30,
) -> DataFrame:
    """Compute the joint histogram and Pearson's ``r`` per stage and metric pair, including each metric with itself.

    Each pair uses the rows where both metrics are finite, and empty cells are omitted. ``metrics_df`` is scanned twice,
    so materialize it first.
    """
    return _count_histogram_cells(metrics_df, bounds, num_buckets, _METRIC_PAIRS)


def compute_moments(
    metrics_df: DataFrame, bounds: QualityBounds = QualityBounds()
) -> DataFrame:
    """Compute ``n``, ranges, means and covariances, grouped by ``passed`` and which metrics are finite (up to 32 rows)."""
    univariate_exprs = (
        f"{stat}({metric}) AS {stat}_{metric}"
        for metric in METRICS
        for stat in ("min", "max", "avg")
    )
    covariance_exprs = (
        f"covar_pop({a}, {b}) AS covar_{a}_{b}" for a, b in _METRIC_PAIRS
    )
    grouped = _select_finite_metrics(metrics_df, bounds).groupBy(
        "passed", *(F.isnull(name).alias(f"no_{name}") for name in METRICS)
    )
    return grouped.agg(
        F.count("*").alias("n"), *map(F.expr, [*univariate_exprs, *covariance_exprs])
    )


def _select_finite_metrics(metrics_df: DataFrame, bounds: QualityBounds) -> DataFrame:
    values = (
        F.when(is_finite(F.col(name)), F.col(name).cast("double")).alias(name)
        for name in METRICS
    )
    return metrics_df.select(bounds.passed().alias("passed"), *values)


class _PooledMoments:
    """Summary statistics for any panel, pooled from the matching rows of ``compute_moments``."""

    def __init__(self, metrics_df: DataFrame, bounds: QualityBounds):
        self._kinds = sorted(compute_moments(metrics_df, bounds).collect())

    def count(self, stage: str, a: str, b: str) -> int:
        return sum(group.n for group in self._of(stage, a, b))

    def range(self, stage: str, metric: str) -> tuple[float | None, float | None]:
        return _get_metric_range(self._of(stage, metric, metric), metric)

    def correlation(self, stage: str, a: str, b: str) -> float | None:
        """Return Pearson's r, or None if either metric is constant."""
        groups = self._of(stage, a, b)
        n = self.count(stage, a, b)
        if any(
            low == high
            for low, high in (
                _get_metric_range(groups, a),
                _get_metric_range(groups, b),
            )
        ):
            return None
        means = {
            metric: sum(group.n * group[f"avg_{metric}"] for group in groups) / n
            for metric in (a, b)
        }

        def compute_comoment(x: str, y: str) -> float:
            between_group_terms = [
                (group[f"avg_{x}"] - means[x]) * (group[f"avg_{y}"] - means[y])
                for group in groups
            ]
            return sum(
                group.n * (group[f"covar_{x}_{y}"] + term)
                for group, term in zip(groups, between_group_terms)
            )

        denominator = math.sqrt(compute_comoment(a, a)) * math.sqrt(
            compute_comoment(b, b)
        )
        return compute_comoment(a, b) / denominator if denominator else None

    def _of(self, stage: str, a: str, b: str) -> list[Row]:
        stage_groups = (
            group for group in self._kinds if group.passed or stage == "before"
        )
        return [
            group
            for group in stage_groups
            if not group[f"no_{a}"] and not group[f"no_{b}"]
        ]


def _get_metric_range(
    groups: Sequence[Row], metric: str
) -> tuple[float | None, float | None]:
    lows, highs = (
        [group[f"{stat}_{metric}"] for group in groups] for stat in ("min", "max")
    )
    return min(lows, default=None), max(highs, default=None)


def _double_literal(value: float | None) -> str:
    return "double(NULL)" if value is None else f"double('{value!r}')"


def _bucket(value: str, low: float | None, high: float | None, num_buckets: int) -> str:
    scaled = (
        "0"
        if low == high
        else f"({value} - {_double_literal(low)}) * {num_buckets} / {_double_literal(high - low)}"
    )
    return f"if({value} IS NULL, NULL, int(least(floor({scaled}), {num_buckets - 1})))"


def _count_histogram_cells(
    metrics_df: DataFrame,
    bounds: QualityBounds,
    num_buckets: int,
    pairs: Iterable[tuple[str, str]],
) -> DataFrame:
    """Count rows per non-empty histogram cell for each stage and pair. Only bucket indices and counts are shuffled."""
    summary = _PooledMoments(metrics_df, bounds)
    panels = [(stage, *pair) for stage, pair in product(STAGES, pairs)]
    axes = {
        f"{stage}_{metric}": f"if({predicate}, {_bucket(metric, *summary.range(stage, metric), num_buckets)}, NULL)"
        for stage, predicate in zip(STAGES, ("true", "passed"))
        for metric in METRICS
    }
    axes_by_panel = {
        (stage, a, b): sorted({f"{stage}_{a}", f"{stage}_{b}"})
        for stage, a, b in panels
    }
    counts = (
        _select_finite_metrics(metrics_df, bounds)
        .groupBy(*(F.expr(bucket).alias(axis) for axis, bucket in axes.items()))
        .count()
        .groupingSets(list(axes_by_panel.values()), *axes)
        .agg(F.grouping_id().alias("left_out"), F.sum("count").alias("records"))
    )

    def build_when_clause(stage: str, a: str, b: str) -> str:
        grouping_id = sum(
            1 << bit
            for bit, axis in enumerate(reversed(axes))
            if axis not in axes_by_panel[stage, a, b]
        )
        stats = map(
            _double_literal,
            [
                *summary.range(stage, a),
                *summary.range(stage, b),
                summary.correlation(stage, a, b),
            ],
        )
        values = [
            f"'{stage}'",
            f"'{a}'",
            f"'{b}'",
            f"{stage}_{a}",
            f"{stage}_{b}",
            "records",
            *stats,
        ]
        names = "stage metric_a metric_b bucket_a bucket_b records low_a high_a low_b high_b r".split()
        return f"WHEN {grouping_id} THEN struct({', '.join(map('{} AS {}'.format, values, names))})"

    cell_expr = (
        f"CASE left_out {' '.join(build_when_clause(*panel) for panel in panels)} END"
    )
    return counts.selectExpr(f"inline(array({cell_expr}))").filter(
        "bucket_a IS NOT NULL AND bucket_b IS NOT NULL"
    )

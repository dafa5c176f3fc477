"""Check the pair plot statistics against a pure Python reference implementation, and verify their query plans."""

import math
import random
import statistics
from collections import Counter
from itertools import combinations_with_replacement

import pytest

from doorplate.analytics import diagnostics
from doorplate.analytics.diagnostics import METRICS
from doorplate.operators.pricing import QualityBounds
from doorplate.session import materialize_sized, create_small_dataframe
from tests.support import assert_same_rows, get_plan_nodes, rows

SMALL_HOME_BOUNDS = QualityBounds(
    math.inf, -math.inf, 100, math.inf, -math.inf, math.inf
)


def make_metrics_df(spark, sales):
    return materialize_sized(
        create_small_dataframe(
            spark, sales, ", ".join(f"{name} double" for name in METRICS)
        )
    )


@pytest.fixture(scope="module")
def sales():
    rng = random.Random(0)

    def maybe_inject_null_or_inf(value):
        return rng.choice([value] * 12 + [None, math.inf, -math.inf])

    floor_areas = [rng.uniform(20, 200) for _ in range(2000)]
    return [
        tuple(
            map(
                maybe_inject_null_or_inf,
                (area // 25, rng.gauss(25, 5), 1e6 - area**1.5, area),
            )
        )
        for area in floor_areas
    ]


def reference_panels(sales, num_buckets):
    """Yield the labels, point count, correlation, ranges and non-empty cell counts for each stage and metric pair."""

    def get_bucket_index(value, limits):
        return min(
            int((value - limits[0]) * num_buckets / (limits[1] - limits[0])),
            num_buckets - 1,
        )

    sales_by_stage = {
        "before": sales,
        "after": [sale for sale in sales if sale[3] is None or sale[3] <= 100],
    }
    for stage, stage_sales in sales_by_stage.items():
        finite_rows = [
            [
                value if value is not None and math.isfinite(value) else None
                for value in sale
            ]
            for sale in stage_sales
        ]
        ranges = [
            (min(values), max(values))
            for values in (set(column) - {None} for column in zip(*finite_rows))
        ]
        for pair in combinations_with_replacement(range(4), 2):
            points = [
                point
                for sale in finite_rows
                if None not in (point := [sale[metric] for metric in pair])
            ]
            limits = [ranges[metric] for metric in pair]
            cell_counts = Counter(
                tuple(map(get_bucket_index, point, limits)) for point in points
            )
            labels = stage, *(METRICS[metric] for metric in pair)
            yield labels, len(points), statistics.correlation(*zip(*points)), sum(
                limits, ()
            ), cell_counts


def test_pair_plot_histograms_and_correlations_match_reference(spark, sales):
    metrics_df = make_metrics_df(spark, sales)
    panels = list(reference_panels(sales, 7))
    expected_plot = [
        (*labels, *cell, n, *limits, r)
        for labels, _, r, limits, cell_counts in panels
        for cell, n in cell_counts.items()
    ]
    assert_same_rows(
        diagnostics.compute_pair_plot(metrics_df, SMALL_HOME_BOUNDS, 7), expected_plot
    )
    expected_histograms = [
        (stage, a, bucket, low, high, n)
        for stage, a, b, bucket, _, n, low, high, *_ in expected_plot
        if a == b
    ]
    assert_same_rows(
        diagnostics.compute_histograms(metrics_df, SMALL_HOME_BOUNDS, 7),
        expected_histograms,
    )
    expected_correlations = [
        (*labels, n, r) for labels, n, r, _, _ in panels if labels[1] != labels[2]
    ]
    assert_same_rows(
        diagnostics.compute_correlations(metrics_df, SMALL_HOME_BOUNDS),
        expected_correlations,
    )


def test_correlation_is_null_when_a_metric_is_constant_over_non_null_pairs(spark):
    constant_rows = [
        (0.1, 1.0, None, 50.0),
        (0.1, 2.0, None, 500.0),
        (0.1, 4.0, None, 50.0),
    ]
    metrics_df = make_metrics_df(spark, [*constant_rows, (9.0, None, None, None)])
    correlations_df = diagnostics.compute_correlations(
        metrics_df, SMALL_HOME_BOUNDS
    ).filter("stage = 'before' AND metric_a = 'numberrooms'")
    assert rows(correlations_df, "metric_b", "n", "r") == [
        ("floorper", 3, None),
        ("priceper", 0, None),
        ("tfarea", 3, None),
    ]


def test_empty_input_returns_null_correlations_and_empty_pair_plot(spark):
    metrics_df = make_metrics_df(spark, [])
    assert (
        rows(diagnostics.compute_correlations(metrics_df), "n", "r") == [(0, None)] * 12
    )
    assert rows(diagnostics.compute_pair_plot(metrics_df)) == []


def test_moments_use_a_single_scan_without_generate_or_expand(spark, sales):
    node_names = [
        name
        for name, _ in get_plan_nodes(
            diagnostics.compute_moments(make_metrics_df(spark, sales))
        )
    ]
    assert node_names.count("Scan") == node_names.count("Exchange") == 1 and not {
        "Generate",
        "Expand",
    } & set(node_names)


def test_pair_plot_aggregates_before_exploding_rows_and_avoids_joins(spark, sales):
    nodes = get_plan_nodes(diagnostics.compute_pair_plot(make_metrics_df(spark, sales)))
    first_nodes = [node for node in nodes if node[0] != "Project"][:3]
    assert [name for name, _ in first_nodes] == ["Scan", "HashAggregate", "Exchange"]
    assert "Keys [8]" in first_nodes[1][1] and not any(
        "Join" in name for name, _ in nodes
    )

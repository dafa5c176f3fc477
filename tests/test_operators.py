"""Check the generic operators against brute-force results, with low thresholds to exercise the large-data paths."""

import itertools
import random
import string

import numpy as np
import pytest
from pyspark.sql import functions as F

from doorplate.operators.components import find_component_roots
from doorplate.operators.joins import lookup
from doorplate.operators.ordering import (
    with_sequential_id,
    with_running_totals,
    uniform_sample,
)
from doorplate.operators.quantiles import exact_quantiles
from doorplate.session import create_small_dataframe, tuned
from tests.support import assert_same_rows, rows


@pytest.fixture
def many_slices(spark):
    with tuned(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        yield


def test_lookup_matches_null_keys_and_applies_join_condition(spark):
    left_df = create_small_dataframe(
        spark, [(None, 1), ("", 2), ("a", 3), ("a", 9)], "k string, x int"
    )
    right_df = create_small_dataframe(spark, [(None, 5), ("a", 5)], "k string, y int")
    assert rows(lookup(left_df, right_df, ["k"], where="x < y")) == [
        ("", 2, None),
        ("a", 3, 5),
        ("a", 9, None),
        (None, 1, 5),
    ]


def test_sequential_ids_are_contiguous_across_partitions_with_a_hot_key(
    spark, many_slices
):
    records = [("hot" if n % 2 else f"k{n % 97}", n) for n in range(3000)]
    result = with_sequential_id(
        create_small_dataframe(spark, records, "k string, n int"), ["k", "n"], "id"
    )
    assert rows(result) == [
        (*record, row_number)
        for row_number, record in enumerate(sorted(records), start=1)
    ]
    assert (
        rows(
            with_sequential_id(
                create_small_dataframe(spark, [], "k string"), ["k"], "id"
            )
        )
        == []
    )


def test_running_totals_accumulate_across_partitions(spark, many_slices):
    records = [(None if n % 3 else f"g{n % 10}", n, n % 7) for n in range(900)]
    result = with_running_totals(
        create_small_dataframe(spark, records, "g string, n int, w int"),
        ["g"],
        F.desc("n"),
        ["w"],
    )
    expected = [
        (g, n, w, sum(v for h, m, v in records if h == g and m >= n))
        for g, n, w in records
    ]
    assert_same_rows(result, expected)


def test_sample_has_exact_size_and_is_uniform_and_independent_of_partitioning(spark):
    population = spark.range(40_000)
    sample = rows(uniform_sample(population, "id", 10_000))
    assert len(set(sample)) == len(sample) == 10_000
    assert abs(sum(row_id < 20_000 for (row_id,) in sample) - 5000) < 150
    assert sample == rows(uniform_sample(population.repartition(5), "id", 10_000))
    assert uniform_sample(population, "id", 1).count() == 1
    assert uniform_sample(population, "id", 40_000).count() == 40_000


@pytest.mark.parametrize("gather_limit", [0, 100, 100_000])
def test_quantiles_are_exact_for_small_and_large_groups(spark, gather_limit):
    rng = np.random.default_rng(1)
    groups = {
        None: rng.lognormal(8, 1, 20_000),
        "outlier": np.append(rng.normal(0, 1e-6, 3000), [1e12, -1e9]),
        "tied": rng.integers(0, 3, 1000).astype(float),
        "constant": np.full(500, 7.25),
        "two": np.array([1.0, 2.0]),
        "one": np.array([-3.0]),
    }
    records = [
        (name, float(value)) for name, values in groups.items() for value in values
    ]
    df = create_small_dataframe(
        spark, [*records, ("one", None), ("only null", None)], "g string, v double"
    )
    probabilities = {"least": 0.0, "p25": 0.25, "p50": 0.5, "p99": 0.99, "most": 1.0}
    expected = [
        (name, *map(float, np.quantile(values, list(probabilities.values()))))
        for name, values in groups.items()
    ]
    assert_same_rows(
        exact_quantiles(df, ["g"], "v", probabilities, gather_limit), expected
    )


def levenshtein(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, start=1):
        previous, row = row, [i]
        for j, y in enumerate(b):
            row.append(min(previous[j] + (x != y), previous[j + 1] + 1, row[-1] + 1))
    return row[-1]


def test_connected_components_handle_long_chains_stars_and_cycles(spark):
    chain = random.Random(4).sample(range(100, 400), 300)
    edges = [
        *itertools.pairwise(chain),
        *((99, leaf) for leaf in range(10, 99)),
        (1, 2),
        (2, 3),
        (3, 1),
        (5, 5),
    ]
    expected = [
        (2, 1),
        (3, 1),
        *((n, 10) for n in range(11, 100)),
        *((n, 100) for n in range(101, 400)),
    ]
    assert (
        rows(
            find_component_roots(
                create_small_dataframe(spark, edges, "a bigint, b bigint")
            )
        )
        == expected
    )

"""Check analytics that have no SQL equivalent against brute-force results or their error bounds."""

import collections
import itertools
import math

import numpy as np
import pytest

from doorplate.analytics.comparables import value_by_comparables
from doorplate.analytics.dwellings import find_repeat_sales, compute_repeat_sales_index
from doorplate.definitions import build_job_sql
from doorplate.plans import market, preparation, prices
from doorplate.sources.tables import read_table
from tests.support import (
    assert_same_rows,
    midnight_at_offset,
    rows,
    run_sql,
    make_sale,
    make_sales_df,
)


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_repeat_sales_index_matches_regression_on_individual_pairs(spark, data_dir):
    columns = ("county", "previous_date", "dateoftransfer", "price_ratio")
    observations = [
        (county, buy_date.year, sell_date.year, math.log(ratio))
        for county, buy_date, sell_date, ratio in rows(
            run_sql(data_dir, build_job_sql("repeat_sale_pairs")), *columns
        )
        if buy_date.year != sell_date.year
    ]
    expected = []
    for county, group in itertools.groupby(observations, key=lambda row: row[0]):
        pairs = [row[1:] for row in group]
        connected_years = {min(pairs)[0]}
        for _ in range(40):
            connected_years |= {
                year
                for pair in pairs
                if connected_years & set(pair[:2])
                for year in pair[:2]
            }
        years, pairs = sorted(connected_years), [
            pair for pair in pairs if pair[0] in connected_years
        ]
        design_matrix = np.array(
            [
                [(year == sell_year) - (year == buy_year) for year in years]
                for buy_year, sell_year, _ in pairs
            ]
        )
        log_levels = [
            0.0,
            *np.linalg.lstsq(
                design_matrix[:, 1:], [log_ratio for _, _, log_ratio in pairs]
            )[0],
        ]
        pair_counts = np.abs(design_matrix).sum(axis=0)
        expected += [
            (county, year, 100 * math.exp(log_level), int(n))
            for year, log_level, n in zip(years, log_levels, pair_counts)
        ]
    assert_same_rows(market.repeat_sales_index(spark, data_dir), expected)


def test_repeat_sales_index_excludes_disconnected_years(spark):
    history = [
        ("1", 0, 100),
        ("1", 730, 200),
        ("2", 365, 100),
        ("2", 730, 400),
        ("3", 1100, 5),
        ("3", 1460, 6),
    ]
    sales = [
        make_sale(
            f"{paon}/{sale_day}",
            paon=paon,
            date_of_transfer=midnight_at_offset(sale_day),
            price=price,
        )
        for paon, sale_day, price in history
    ]
    index_df = compute_repeat_sales_index(
        find_repeat_sales(make_sales_df(spark, sales))
    )
    assert_same_rows(
        index_df,
        [
            ("MIDSHIRE", 2020, 100.0, 1),
            ("MIDSHIRE", 2021, 50.0, 1),
            ("MIDSHIRE", 2022, 200.0, 2),
        ],
    )


def test_comparables_are_independent_of_slice_size(spark, awkward_dir):
    postcodes_df = read_table(spark, awkward_dir, "postcode_directory")
    valuations_df = value_by_comparables(
        prices.priced_sales(spark, awkward_dir), postcodes_df, slice_rows=3
    )
    assert_same_rows(
        valuations_df, run_sql(awkward_dir, build_job_sql("comparable_sales"))
    )


def test_approx_quantiles_are_within_rank_error(spark, data_dir):
    groups = collections.defaultdict(list)
    priced_sales = run_sql(data_dir, build_job_sql("priced_sales"))
    for year, property_type, value in rows(
        priced_sales, "sale_year", "propertytype", "priceper"
    ):
        if value is not None:
            groups[year, property_type].append(value)
            groups[year, "Overall"].append(value)
    actual = rows(market.approx_price_quantiles(spark, data_dir))
    assert [row[:3] for row in actual] == sorted(
        (*group, len(values)) for group, values in groups.items()
    )
    for year, property_type, n, *estimates in actual:
        assert estimates == sorted(estimates)
        for p, estimate in zip((0.01, 0.1, 0.5, 0.9, 0.99), estimates):
            values = np.array(groups[year, property_type])
            assert estimate in values
            assert (values < estimate).sum() <= (p + 0.005) * n + 1
            assert (values <= estimate).sum() >= (p - 0.005) * n - 1


def test_approx_distinct_addresses_are_within_tolerance(spark, data_dir):
    columns = ("county", "sale_year", "postcode", "paon", "saon", "street")
    sales = rows(run_sql(data_dir, build_job_sql("clean_sales")), *columns)
    addresses_by_county = collections.defaultdict(set)
    expected = []
    for (county, year), group in itertools.groupby(sales, key=lambda row: row[:2]):
        addresses = [row[2:] for row in group]
        addresses_by_county[county].update(addresses)
        expected.append(
            (
                county,
                year,
                len(addresses),
                len(set(addresses)),
                len(addresses_by_county[county]),
            )
        )
    actual = rows(preparation.approx_distinct_addresses(spark, data_dir))
    assert [row[:3] for row in actual] == [row[:3] for row in expected]
    assert all(
        actual_row[3:] == pytest.approx(expected_row[3:], rel=0.05, abs=2)
        for actual_row, expected_row in zip(actual, expected)
    )


def test_all_heavy_hitter_postcodes_are_reported(spark, data_dir):
    expected = []
    for side, table in (("certificate", "certificates"), ("sale", "price_paid")):
        counts = rows(
            run_sql(
                data_dir,
                f"SELECT coalesce(postcode, '') AS p, count(*) AS n FROM {table} GROUP BY p",
            )
        )
        total = sum(count for _, count in counts)
        expected += [
            (side, postcode, count, total)
            for postcode, count in counts
            if count >= 0.0003 * total
        ]
    assert rows(preparation.approx_heavy_postcodes(spark, data_dir)) == expected


def test_diagnostic_sample_is_drawn_from_unfiltered_population(spark, awkward_dir):
    population_df = prices.diagnostic_sample(spark, awkward_dir)
    assert_same_rows(
        population_df,
        run_sql(awkward_dir, build_job_sql("measured_sales")).select(
            population_df.columns
        ),
    )
    sample_rows = rows(prices.diagnostic_sample(spark, awkward_dir, size=50))
    assert len(set(sample_rows)) == 50 and set(sample_rows) < set(rows(population_df))

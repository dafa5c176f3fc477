"""Housing market and dwelling-level analytics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from doorplate.analytics import dwellings, market
from doorplate.analytics.comparables import value_by_comparables
from doorplate.plans.linkage import match_user_rules
from doorplate.plans.preparation import clean_certificates, clean_sales
from doorplate.plans.prices import priced_sales
from doorplate.sources.tables import read_table


def area_price_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate yearly unit prices at district, county and national level."""
    return market.summarise_areas(priced_sales(spark, data_dir))


def small_area_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the small areas in the postcode directory by median unit price for each year."""
    return market.rank_small_areas(
        priced_sales(spark, data_dir), read_table(spark, data_dir, "postcode_directory")
    )


def monthly_price_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a gap-free monthly series per county, with a rolling 12-month median and its year-over-year change."""
    return market.compute_monthly_series(priced_sales(spark, data_dir))


def energy_rating_premium(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare unit prices by energy rating among sales with the same district, year and property type."""
    return market.compute_rating_premium(
        priced_sales(spark, data_dir), read_table(spark, data_dir, "certificates")
    )


def district_lead_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify districts that lead or lag national growth in unit prices."""
    return market.compute_lead_lag(priced_sales(spark, data_dir))


def approx_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate unit-price quantiles by year and property type, for dashboards and tuning quality bounds."""
    return market.compute_approx_quantiles(priced_sales(spark, data_dir))


def comparable_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each sale's value from the unit prices of sales within 250 metres in the preceding year."""
    return value_by_comparables(
        priced_sales(spark, data_dir), read_table(spark, data_dir, "postcode_directory")
    )


def repeat_sale_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pair each sale with the previous sale of the same address."""
    return dwellings.find_repeat_sales(clean_sales(spark, data_dir))


def repeat_sales_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a yearly constant-quality price index per county from repeat sales."""
    return dwellings.compute_repeat_sales_index(repeat_sale_pairs(spark, data_dir))


def floor_area_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find dwellings whose floor area changes between inspections, where certificate selection matters most."""
    return dwellings.floor_area_changes(clean_certificates(spark, data_dir))


def dwelling_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign dwelling IDs to sales and certificates using the connected components of user-defined rule matches."""
    return dwellings.cluster_dwellings(match_user_rules(spark, data_dir))

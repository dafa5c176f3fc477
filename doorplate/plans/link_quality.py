"""Evaluate record linkage quality and the matching rules."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from doorplate.analytics import link_reports, rule_sets
from doorplate.operators import cascade, first_tier
from doorplate.operators.joins import semi_join_on_postcode, semi_join
from doorplate.plans.linkage import edits, match_user_rules, load_user_rules
from doorplate.plans.preparation import (
    load_cleaned_tables,
    load_cleaned_tables_low_shuffle,
)
from doorplate.session import materialize_all
from doorplate.sources.tables import read_table


def match_rate_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of sales matched to a certificate by the full cascade, by year and property type."""
    sales, certificates = load_cleaned_tables_low_shuffle(spark, data_dir)
    sales = sales.select(
        "transaction_uid", *cascade.SALE_ADDRESS, "dateoftransfer", "sale_year"
    )
    sales, certificates = materialize_all(sales, certificates, sized=True)
    matches = cascade.match(
        sales, certificates, edits=edits(spark, data_dir), stored=True
    )
    sales = sales.select(
        "transaction_uid", "postcode", "propertytype", "dateoftransfer", "sale_year"
    )
    return link_reports.match_rate(
        semi_join_on_postcode(sales, certificates), matches.choices(sales, certificates)
    )


def rule_yield(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the contribution of each of the 251 rules to the full cascade."""
    return link_reports.compute_rule_yield(
        cascade.match(
            *load_cleaned_tables_low_shuffle(spark, data_dir),
            edits=edits(spark, data_dir),
        )
    )


def evaluate_cascade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute cumulative precision and recall by tier against manually reviewed searches, to help pick a cutoff tier."""
    sales, certificates = load_cleaned_tables_low_shuffle(spark, data_dir)
    reviewed_searches = read_table(spark, data_dir, "reviewed_searches")
    reviewed_sales = semi_join(sales, reviewed_searches, ["transaction_uid"])
    return rule_sets.accuracy_by_tier(
        cascade.match(reviewed_sales, certificates, edits=edits(spark, data_dir)),
        reviewed_searches,
    )


def link_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return first-tier links with the attributes and date differences used to select a certificate."""
    return first_tier.describe_links(*load_cleaned_tables(spark, data_dir))


def link_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count sales with zero, one or multiple first-tier links, by year and property type."""
    return link_reports.compute_link_cardinality(*load_cleaned_tables(spark, data_dir))


def linkage_bias(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the prices of linked and unlinked sales per year to check for selection bias."""
    return link_reports.compute_price_bias(*load_cleaned_tables(spark, data_dir))


def alternative_choice_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how often alternative selection policies pick a different certificate, and the effect on floor area."""
    return link_reports.compare_choice_policies(*load_cleaned_tables(spark, data_dir))


def rule_ablation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the matches lost or changed by removing each user-defined rule in turn."""
    return rule_sets.ablation(match_user_rules(spark, data_dir))


def greedy_rule_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Greedily select a short sequence of user-defined rules, each linking the most remaining sales."""
    return rule_sets.greedy_order(match_user_rules(spark, data_dir))


def rule_precision_on_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the precision and recall of each user-defined rule against manually reviewed pairs."""
    reviewed_pairs = read_table(spark, data_dir, "reviewed_pairs")
    return rule_sets.precision(
        *load_cleaned_tables(spark, data_dir),
        reviewed_pairs,
        load_user_rules(spark, data_dir),
    )

"""Link sales to certificates using the full cascade, individual stages, single rules or user-defined rules."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from doorplate.analytics import link_reports
from doorplate.analytics.near_misses import find_closest_certificates
from doorplate.operators import cascade, first_tier
from doorplate.operators.cascade import Edits
from doorplate.operators.joins import semi_join_on_postcode, lookup
from doorplate.operators.rule_keys import match_pairs_by_rule
from doorplate.plans.preparation import (
    load_cleaned_tables,
    load_cleaned_tables_low_shuffle,
)
from doorplate.rules import book
from doorplate.rules.model import Rule, filter_rules_by_number
from doorplate.rules.table import read_rules
from doorplate.session import run_concurrently, materialize, materialize_all
from doorplate.sources.store import Store
from doorplate.sources.tables import read_table


def edits(
    spark: SparkSession,
    data_dir: str,
    dictionary: bool = True,
    corrections: bool = True,
) -> Edits:
    return Edits.load(
        read_table(spark, data_dir, "address_dictionary") if dictionary else None,
        read_table(spark, data_dir, "address_corrections") if corrections else None,
    )


def load_user_rules(spark: SparkSession, data_dir: str) -> list[Rule]:
    return read_rules(read_table(spark, data_dir, "match_rules"))


def match_user_rules(spark: SparkSession, data_dir: str) -> cascade.Matches:
    """Return all matches of the user-defined rules, across all tiers."""
    return cascade.match(
        *load_cleaned_tables_low_shuffle(spark, data_dir),
        load_user_rules(spark, data_dir),
        all_tiers=True,
    )


def link_stored_tables(
    store: Store, address_edits: Edits, rules: Sequence[Rule] = book.STANDARD_RULES
) -> DataFrame:
    """Link the stored ``sales`` and ``certificates`` tables and overwrite ``links``. Can be rerun independently."""
    links = cascade.link(
        store.read("sales"),
        store.read("certificates"),
        rules,
        address_edits,
        stored=True,
    )
    return store.write(
        "links", links.withColumn("rule_no", F.col("rule_no").cast("int"))
    )


def link_sales_to_certificates(
    spark: SparkSession, data_dir: str, workspace: str | None = None
) -> DataFrame:
    """Write the cleaned inputs, link them using all 251 rules with dictionary and corrections, and write the links."""
    store = Store(spark, workspace)
    address_edits = edits(spark, data_dir)
    sales, certificates = load_cleaned_tables_low_shuffle(spark, data_dir)
    store.write_all({"sales": sales, "certificates": certificates})
    return link_stored_tables(store, address_edits)


def link_first_tier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link using the three basic rules that produce most matches."""
    return first_tier.link(*load_cleaned_tables(spark, data_dir))


def _link_stage(
    spark: SparkSession,
    data_dir: str,
    earlier: Sequence[Rule],
    stage: Sequence[Rule],
    address_edits: Edits = Edits(),
) -> DataFrame:
    """Return the links added by a stage. Only sales routed to that stage need to run through the ``earlier`` rules."""
    sales, certificates = load_cleaned_tables_low_shuffle(spark, data_dir)
    routed_sales = cascade.with_routing_columns(sales).filter(stage[0].route)
    links = cascade.link(routed_sales, certificates, [*earlier, *stage], address_edits)
    return links.filter(F.col("tier") >= stage[0].tier).withColumn(
        "rule_no", F.col("rule_no").cast("int")
    )


def link_general(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the links from the general stage, which tries separator and punctuation variants for all sales."""
    return _link_stage(spark, data_dir, (), book.GENERAL_RULES)


def link_without_unit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the links added by locality variants for sales without a unit."""
    return _link_stage(spark, data_dir, book.GENERAL_RULES, book.WITHOUT_UNIT_RULES)


def link_houses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the links added by the house rules, which match on name or number and use the spelling dictionary."""
    dictionary_edits = edits(spark, data_dir, corrections=False)
    return _link_stage(
        spark,
        data_dir,
        book.GENERAL_RULES + book.WITHOUT_UNIT_RULES,
        book.HOUSE_RULES,
        dictionary_edits,
    )


def link_flats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the links added by the flat rules for units recorded in the house-number field."""
    dictionary_edits = edits(spark, data_dir, corrections=False)
    return _link_stage(
        spark,
        data_dir,
        book.GENERAL_RULES + book.WITHOUT_UNIT_RULES,
        book.FLAT_RULES,
        dictionary_edits,
    )


def link_units(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the links added by the unit rules. Address corrections take effect partway through the stage."""
    return _link_stage(
        spark,
        data_dir,
        book.GENERAL_RULES,
        book.UNIT_RULES,
        edits(spark, data_dir, dictionary=False),
    )


def link_by_rule_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the cascade with the user-defined rules from the ``match_rules`` table."""
    links = cascade.link(
        *load_cleaned_tables_low_shuffle(spark, data_dir),
        load_user_rules(spark, data_dir),
    )
    return links.withColumnRenamed("rule_no", "rule_id")


def route_unmatched_sales(
    spark: SparkSession, data_dir: str, workspace: str | None = None
) -> DataFrame:
    """Write sales with no first-tier match and their candidate certificates, both partitioned by route."""
    store = Store(spark, workspace)
    sales, certificates = load_cleaned_tables(spark, data_dir)
    certificates = materialize(certificates)
    routed_sales = store.write(
        "routed_sales", link_reports.routes(sales, certificates), partition_by=["route"]
    )
    routed_certificates = lookup(
        certificates,
        routed_sales.select("postcode", "route").distinct(),
        ["postcode"],
        "inner",
    )
    store.write("routed_certificates", routed_certificates, partition_by=["route"])
    return routed_sales


def unmatched_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sales left unmatched by the full cascade, with the reason, for manual review."""
    matches = cascade.match(
        *load_cleaned_tables_low_shuffle(spark, data_dir), edits=edits(spark, data_dir)
    )
    return link_reports.with_unmatched_reason(matches.unmatched(), matches.certificates)


def _match_standard_rule_pairs(
    sales: DataFrame, certificates: DataFrame, *numbers: int
) -> DataFrame:
    return match_pairs_by_rule(
        cascade.with_routing_columns(sales),
        certificates,
        filter_rules_by_number(book.STANDARD_RULES, *numbers),
    )


def link_with_type_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pairs whose join keys match after dropping a designator, accepted only for the expected property type."""
    return _match_standard_rule_pairs(
        *load_cleaned_tables(spark, data_dir), 67, 140
    ).select("transaction_uid", "certificate_id", "rule_no", "accepted")


def link_with_shape_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match flats on relaxed join keys, marking pairs as rejected if two numbers were merged or a letter was dropped."""
    pairs = _match_standard_rule_pairs(*load_cleaned_tables(spark, data_dir), 113, 176)
    return pairs.select("transaction_uid", "certificate_id", "rule_no", "accepted")


def link_reordered_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link addresses whose name and number are swapped, or whose flat letter is appended to the house number."""
    pairs = _match_standard_rule_pairs(*load_cleaned_tables(spark, data_dir), 40, 195)
    return pairs.filter("accepted").select(
        "transaction_uid", "certificate_id", "rule_no"
    )


def link_whole_building(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link sales with a generic unit name to the whole building's certificate, where it is safe to do so."""
    reason = F.lit(list(book.WHOLE_BUILDING_CASES))[F.col("slot")].alias("reason")
    return (
        _match_standard_rule_pairs(*load_cleaned_tables(spark, data_dir), 133)
        .filter("accepted")
        .select("transaction_uid", "certificate_id", reason)
    )


def link_in_unambiguous_postcodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link flats ignoring the building name, in postcodes where all certificates have the same second address line."""
    sales, certificates = load_cleaned_tables(spark, data_dir)
    flagged_certificates = cascade.with_second_line_check(certificates, certificates)
    return (
        _match_standard_rule_pairs(sales, flagged_certificates, 231)
        .filter("accepted")
        .select("transaction_uid", "certificate_id", "postcode")
    )


def link_near_misses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fuzzy-match sales with no first-tier link to the closest certificate addresses within an edit distance of two."""
    sales, certificates = load_cleaned_tables(spark, data_dir)
    return find_closest_certificates(
        first_tier.unlinked(sales, certificates), certificates
    )


def link_regression_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Diff the linked pairs produced by the cascade with and without the dictionary and corrections.

    An address edit affects only its own postcode, so all other postcodes are filtered out before linking.
    """
    address_edits = edits(spark, data_dir)
    edited_postcodes = address_edits.dictionary.select("postcode").union(
        address_edits.corrections.select("postcode")
    )
    sales, certificates = materialize_all(
        *(
            semi_join_on_postcode(df, edited_postcodes)
            for df in load_cleaned_tables(spark, data_dir)
        )
    )
    link_tasks = (
        partial(cascade.link, sales, certificates, edits=edit_set, stored=True)
        for edit_set in (Edits(), address_edits)
    )
    return link_reports.diff_links(*run_concurrently(spark, *link_tasks), sales)

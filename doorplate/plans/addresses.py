"""Standardise and correct addresses, and audit the correction tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from doorplate.analytics.near_misses import find_misspelled_streets
from doorplate.operators import corrections, parsing
from doorplate.operators.corrections import (
    CERTIFICATE_TARGET_FIELDS,
    SALE_TARGET_FIELDS,
)
from doorplate.plans.preparation import (
    clean_certificates,
    clean_sales,
    load_cleaned_tables,
)
from doorplate.rules.book import FIRST_CORRECTED_RULE
from doorplate.sources.tables import read_table


def sale_match_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the main match keys for every sale."""
    return parsing.build_sale_keys(clean_sales(spark, data_dir))


def parse_sale_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split sale addresses into building name, number, first and last tokens, and unit number."""
    return parsing.extract_sale_address_parts(clean_sales(spark, data_dir))


def parse_certificate_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardise certificate addresses into unit codes, numbers and match keys."""
    return parsing.extract_certificate_address_parts(
        clean_certificates(spark, data_dir)
    )


def unit_designator_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate variants of each sale's unit by swapping, dropping or adding designators such as FLAT."""
    return parsing.generate_designator_variants(clean_sales(spark, data_dir))


def load_address_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the spelling dictionary, trimming its entries and validating every pattern."""
    return corrections.load_dictionary(
        read_table(spark, data_dir, "address_dictionary")
    )


def _read_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    return corrections.load_corrections(
        read_table(spark, data_dir, "address_corrections")
    )


def apply_address_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the spelling dictionary to the first address line of certificates in the postcodes it covers."""
    dictionary = load_address_dictionary(spark, data_dir)
    corrected = corrections.apply_spelling_dictionary(
        clean_certificates(spark, data_dir), dictionary, "respelled"
    )
    return (
        corrected.filter("entries IS NOT NULL")
        .selectExpr(
            "certificate_id",
            "postcode",
            "respelled",
            "respelled <> add1 AS changed",
            "entries",
        )
        .withColumnRenamed("respelled", "add1")
    )


def apply_address_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every certificate's address with the corrections in effect at the first unit rule applied."""
    certificates = clean_certificates(spark, data_dir).select(
        "certificate_id", "postcode", *CERTIFICATE_TARGET_FIELDS
    )
    return corrections.apply_corrections(
        certificates,
        _read_corrections(spark, data_dir),
        CERTIFICATE_TARGET_FIELDS,
        FIRST_CORRECTED_RULE,
    )


def corrected_address_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the version history of sale and certificate addresses as corrections take effect in the rule cascade."""
    sales, certificates = load_cleaned_tables(spark, data_dir)
    corrections_df = _read_corrections(spark, data_dir)
    sale_history = corrections.build_field_history(
        sales, corrections_df, SALE_TARGET_FIELDS, "transaction_uid"
    )
    certificate_history = corrections.build_field_history(
        certificates, corrections_df, CERTIFICATE_TARGET_FIELDS, "certificate_id"
    )
    return sale_history.selectExpr("'sale' AS side", "*").unionByName(
        certificate_history.selectExpr("'certificate' AS side", "*")
    )


def correction_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the records that each correction changes, and flag unused corrections."""
    sales, certificates = load_cleaned_tables(spark, data_dir)
    corrections_df = _read_corrections(spark, data_dir)
    counts = corrections.count_correction_usage(
        sales, corrections_df, SALE_TARGET_FIELDS
    ).unionByName(
        corrections.count_correction_usage(
            certificates, corrections_df, CERTIFICATE_TARGET_FIELDS
        )
    )
    status = "CASE WHEN in_scope = 0 THEN 'no_records' WHEN changed = 0 THEN 'no_effect' ELSE 'used' END AS status"
    return (
        corrections_df.select("correction_id")
        .join(counts, "correction_id", "left")
        .fillna(0)
        .selectExpr("*", status)
    )


def suggest_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest dictionary entries for recurring street spellings that fuzzy-match one street in the postcode's sales."""
    dictionary = corrections.trim_dictionary(
        read_table(spark, data_dir, "address_dictionary")
    )
    return find_misspelled_streets(*load_cleaned_tables(spark, data_dir), dictionary)

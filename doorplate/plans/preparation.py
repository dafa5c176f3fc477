"""Clean, assign IDs to and profile the raw sales and certificates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from doorplate.analytics import profiles
from doorplate.operators import cleaning
from doorplate.operators.cleaning import (
    CERTIFICATE_COLUMN_RENAMES,
    SALE_CONTENT_COLUMNS,
    SaleScope,
)
from doorplate.operators.ordering import with_sequential_id
from doorplate.sources.tables import read_table


def clean_sales(
    spark: SparkSession, data_dir: str, scope: SaleScope = SaleScope()
) -> DataFrame:
    """Return deduplicated in-scope sales, conformed to the linkage schema."""
    return cleaning.clean_sales(read_table(spark, data_dir, "price_paid"), scope)


def clean_certificates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return deduplicated certificates with standardised address text."""
    return cleaning.clean_certificates(read_table(spark, data_dir, "certificates"))


def load_cleaned_tables(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return clean_sales(spark, data_dir), clean_certificates(spark, data_dir)


def load_cleaned_tables_low_shuffle(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Like ``load_cleaned_tables``, but with more scans and far less shuffle. For jobs that evaluate the result once."""
    return (
        cleaning.clean_sales(
            read_table(spark, data_dir, "price_paid"), merge=cleaning.merge_rare_copies
        ),
        cleaning.clean_certificates(
            read_table(spark, data_dir, "certificates"), cleaning.merge_rare_copies
        ),
    )


def duplicate_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map every repeated registration of a sale to the one that is kept."""
    duplicates = cleaning.find_duplicates(
        read_table(spark, data_dir, "price_paid"),
        SALE_CONTENT_COLUMNS,
        "transaction_uid",
    )
    return duplicates.filter("transaction_uid <> first_id").selectExpr(
        "transaction_uid", "first_id AS kept_uid", "copies"
    )


def certificate_case_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find certificates that differ only in case, padding or brackets, which cause one-to-many links."""
    duplicates = cleaning.find_duplicates(
        clean_certificates(spark, data_dir),
        [*CERTIFICATE_COLUMN_RENAMES.values()],
        "certificate_id",
    )
    return duplicates.selectExpr(
        "certificate_id", "first_id", "copies AS variants", "postcode"
    )


def number_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign deterministic, sequential sale IDs ordered by postcode, with nulls last."""
    in_scope_sales = SaleScope().apply(read_table(spark, data_dir, "price_paid"))
    sales = cleaning.merge_copies(
        in_scope_sales, SALE_CONTENT_COLUMNS, "transaction_uid"
    ).select("transaction_uid", "postcode")
    return with_sequential_id(
        sales, [F.asc_nulls_last("postcode"), "transaction_uid"], "transactionid"
    ).fillna({"postcode": ""})


def number_certificates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign deterministic, sequential certificate IDs ordered by lodgement date and floor area."""
    certificates = clean_certificates(spark, data_dir).select(
        "certificate_id", "lodgementdate", "tfarea"
    )
    sort_keys = [
        F.asc_nulls_last("lodgementdate"),
        F.asc_nulls_last("tfarea"),
        "certificate_id",
    ]
    return with_sequential_id(certificates, sort_keys, "id")


def common_postcodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the postcodes present in both sales and certificates. Only these can produce links."""
    sales, certificates = load_cleaned_tables(spark, data_dir)
    return (
        sales.select("postcode")
        .distinct()
        .intersect(certificates.select("postcode").distinct())
    )


def postcode_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each postcode: sale and certificate counts, and whether its second address line is unambiguous."""
    return profiles.postcode_blocks(*load_cleaned_tables(spark, data_dir))


def sales_attrition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile input with output by reporting, per year, the step at which raw sales are dropped."""
    return profiles.compute_attrition(
        read_table(spark, data_dir, "price_paid"), clean_certificates(spark, data_dir)
    )


def address_shape_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the records that satisfy each type of rule guard, to show where more rules could help."""
    return profiles.count_address_shapes(*load_cleaned_tables(spark, data_dir))


def approx_heavy_postcodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect skewed postcodes in the raw inputs, such as catch-all codes, blanks and tower blocks."""
    return profiles.find_skewed_postcodes(
        *(
            read_table(spark, data_dir, table_name)
            for table_name in ("price_paid", "certificates")
        )
    )


def approx_distinct_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct addresses sold per county, both yearly and cumulatively."""
    return profiles.estimate_distinct_addresses(clean_sales(spark, data_dir))

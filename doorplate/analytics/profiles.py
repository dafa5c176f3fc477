"""Data profiling of the inputs before linkage, and row attrition through the pipeline."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from doorplate.functions import addresses
from doorplate.functions.text import contains_literal, literal
from doorplate.operators import first_tier, pricing
from doorplate.operators.cleaning import SALE_CONTENT_COLUMNS, SaleScope, conform_sales
from doorplate.operators.joins import lookup
from doorplate.operators.pricing import QualityBounds
from doorplate.session import materialize, materialize_all

SALE_SHAPES = {
    "any": "true",
    "no_unit": addresses.NO_UNIT,
    "no_street": addresses.NO_STREET,
    "comma": addresses.TWO_PART_PAON,
    "hyphen": contains_literal("paon", "-"),
    "numbered": addresses.starts_with_digit("paon"),
    "flat": addresses.SAON_HAS_FLAT,
    "apartment": addresses.SAON_HAS_APARTMENT,
    "bare_unit": addresses.starts_with_digit("saon"),
}
CERTIFICATE_SHAPES = {
    "any": "true",
    "range": addresses.has_number_range("add"),
    "comma": contains_literal("add1", ","),
    "numbered": addresses.starts_with_digit("add2"),
    "flat_letter": addresses.ends_in_flat_letter("add1"),
}


def postcode_blocks(sales: DataFrame, certificates: DataFrame) -> DataFrame:
    """Profile each postcode in either input: row counts, which inputs contain it, and distinct ``add2`` values."""
    sale_counts = sales.groupBy("postcode").agg(F.count("*").alias("sale_count"))
    certificate_counts = certificates.groupBy("postcode").agg(
        F.count("*").alias("certificate_count"),
        F.count_distinct("add2").alias("distinct_add2"),
    )
    blocks = sale_counts.join(certificate_counts, "postcode", "full").fillna(0)
    return blocks.selectExpr(
        "postcode",
        "sale_count",
        "certificate_count",
        "try_multiply(sale_count, certificate_count) AS possible_pairs",
        """CASE WHEN certificate_count = 0 THEN 'sales_only' WHEN sale_count = 0 THEN 'certificates_only'
                ELSE 'both' END AS presence""",
        "distinct_add2",
        "distinct_add2 = 1 AS unambiguous",
    )


def count_address_shapes(sales: DataFrame, certificates: DataFrame) -> DataFrame:
    """Count the records that match each address shape, by input side and property type."""

    def count_shapes(df: DataFrame, side: str, shapes: Mapping[str, str]) -> DataFrame:
        map_entries = ", ".join(
            f"{literal(shape)}, count_if({condition})"
            for shape, condition in shapes.items()
        )
        return (
            df.groupBy("propertytype")
            .agg(F.expr(f"map({map_entries}) AS counts"))
            .selectExpr(
                f"'{side}' AS side",
                "propertytype",
                "explode(counts) AS (shape, records)",
            )
            .filter("records > 0")
        )

    return count_shapes(sales, "sale", SALE_SHAPES).unionByName(
        count_shapes(certificates, "certificate", CERTIFICATE_SHAPES)
    )


def compute_attrition(
    raw_sales: DataFrame,
    certificates: DataFrame,
    scope: SaleScope = SaleScope(),
    bounds: QualityBounds = QualityBounds(),
) -> DataFrame:
    """Count, per year, the raw rows dropped at each step of first-tier pricing and the rows kept."""
    exclusion_reason = F.coalesce(
        *(F.when(~passed, name) for name, passed in scope.tests().items())
    )
    deduped = raw_sales.groupBy(*SALE_CONTENT_COLUMNS).agg(
        F.min("transaction_uid").alias("transaction_uid"), F.count("*").alias("copies")
    )
    sales, certificates = materialize_all(
        conform_sales(deduped.withColumn("excluded", exclusion_reason)), certificates
    )

    choices = pricing.with_ratios(
        first_tier.choose(sales.filter("excluded IS NULL"), certificates)
    )
    outcome = (
        F.when(F.isnull("certificate_id"), "no_choice")
        .when(bounds.passed(), "kept")
        .otherwise("quality")
    )
    postcodes = (
        certificates.select("postcode")
        .distinct()
        .withColumn("if_unlinked", F.lit("unlinked"))
    )
    return (
        lookup(sales, postcodes, ["postcode"])
        .join(
            choices.select("transaction_uid", outcome.alias("ending")),
            "transaction_uid",
            "left",
        )
        .selectExpr(
            "sale_year",
            "stack(2, coalesce(excluded, ending, if_unlinked, 'postcode'), 1L, 'duplicate', copies - 1) AS (fate, n)",
        )
        .filter("n > 0")
        .groupBy("sale_year", "fate")
        .agg(F.sum("n").alias("records"))
    )


def find_skewed_postcodes(
    raw_sales: DataFrame, raw_certificates: DataFrame, min_share: float = 0.0003
) -> DataFrame:
    """Return the postcodes that account for at least ``min_share`` of either input's raw rows.

    Partial aggregation reduces each task to one row per postcode, so exact counts cost no more than a sketch.
    """
    postcodes = raw_sales.selectExpr("'sale' AS side", "postcode").unionByName(
        raw_certificates.selectExpr("'certificate' AS side", "postcode")
    )
    counts = materialize(
        postcodes.fillna("")
        .groupBy("side", "postcode")
        .agg(F.count("*").alias("records"))
    )
    side_totals = counts.groupBy("side").agg(F.sum("records").alias("total_records"))
    return counts.join(F.broadcast(side_totals), "side").filter(
        F.col("records") >= min_share * F.col("total_records")
    )


def estimate_distinct_addresses(
    sales: DataFrame, precision_bits: int = 14
) -> DataFrame:
    """Estimate yearly and cumulative distinct addresses sold per county, using mergeable HyperLogLog sketches."""
    address_hash = F.xxhash64("postcode", "paon", "saon", "street")
    yearly_sketches = sales.groupBy("county", "sale_year").agg(
        F.count("*").alias("sale_count"),
        F.hll_sketch_agg(address_hash, precision_bits).alias("sketch"),
    )
    cumulative_sketch = F.hll_union_agg("sketch").over(
        Window.partitionBy("county").orderBy("sale_year")
    )
    return yearly_sketches.select(
        "county",
        "sale_year",
        "sale_count",
        F.hll_sketch_estimate("sketch").alias("addresses"),
        F.hll_sketch_estimate(cumulative_sketch).alias("addresses_to_date"),
    )

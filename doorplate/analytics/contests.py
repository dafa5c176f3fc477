"""Detect certificates linked to homes with different address numbers, at most one of which can be correct."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from doorplate.operators.joins import lookup, bloom_prefilter
from doorplate.session import materialize_sized

ADDRESS_NUMBERS_EXPR = (
    "array_join(regexp_extract_all(saon || ' ' || paon, '[0-9]+', 0), ' ')"
)

_CLAIM_KEYS = ["certificate_id", "address_numbers"]


def find_contested_links(links: DataFrame, sales: DataFrame) -> DataFrame:
    """Return the links of certificates with multiple ``claims`` (distinct ``address_numbers`` among their sales).

    A claim's ``standing`` is ``leading`` if it is the only claim in the certificate's lowest tier, ``tied`` if it shares
    that tier, and ``outranked`` otherwise. Claims are ranked by aggregation rather than pairwise comparison, so this
    scales to any number of claims per certificate.
    """
    address_numbers = sales.selectExpr(
        "transaction_uid", f"{ADDRESS_NUMBERS_EXPR} AS address_numbers"
    )
    links_with_numbers = materialize_sized(
        lookup(links, address_numbers, ["transaction_uid"], "inner")
    )
    contested_certificates = materialize_sized(
        _aggregate_claims(links_with_numbers)
        .groupBy("certificate_id", "own_tier")
        .count()
        .groupBy("certificate_id")
        .agg(
            F.sum("count").alias("claims"),
            F.min("own_tier").alias("lowest_tier"),
            F.min_by("count", "own_tier").alias("leaders"),
        )
        .filter("claims > 1")
    )
    links_with_numbers = bloom_prefilter(
        links_with_numbers, contested_certificates, ["certificate_id"]
    )
    standings = lookup(
        _aggregate_claims(links_with_numbers),
        contested_certificates,
        ["certificate_id"],
        "inner",
    ).selectExpr(
        *_CLAIM_KEYS,
        "claims",
        "CASE WHEN own_tier > lowest_tier THEN 'outranked' WHEN leaders > 1 THEN 'tied' ELSE 'leading' END AS standing",
    )
    return lookup(links_with_numbers, standings, _CLAIM_KEYS, "inner")


def _aggregate_claims(links_with_numbers: DataFrame) -> DataFrame:
    return links_with_numbers.groupBy(*_CLAIM_KEYS).agg(F.min("tier").alias("own_tier"))

"""Fuzzy-match addresses that the exact rules miss by one or two typos, for review and for new dictionary entries."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from doorplate.functions.addresses import ADDRESS_KEY, PUNCTUATION
from doorplate.functions.text import extract_match, joined, without
from doorplate.operators.joins import lookup
from doorplate.operators.similarity import near_texts
from doorplate.session import materialize, materialize_all

# Extracts the street name from a first address line such as "12A, HIGH STREET".
_STREET_SPELLING_EXPR = extract_match("add1", "(?s)^[0-9]+[A-Z]?,? ++(.*)", 1)


def find_closest_certificates(sales: DataFrame, certificates: DataFrame) -> DataFrame:
    """Find each sale's closest certificates with the same postcode and digits, within an edit distance of two."""
    blocking_keys = ["postcode", "digits"]

    def build_match_keys(
        records: DataFrame, id_column: str, text_expr: str
    ) -> DataFrame:
        texts = records.filter("postcode <> ''").selectExpr(
            id_column, "postcode", f"{text_expr} AS text"
        )
        return texts.withColumn("digits", F.regexp_replace("text", "[^0-9]+", ""))

    sale_texts, certificate_texts = materialize_all(
        build_match_keys(
            sales,
            "transaction_uid",
            without(joined("saon", "paon", "street"), PUNCTUATION),
        ),
        build_match_keys(certificates, "certificate_id", ADDRESS_KEY),
    )
    fuzzy_matches = materialize(
        near_texts(
            sale_texts.filter("text <> ''"),
            certificate_texts.filter("text <> ''"),
            blocking_keys,
        )
    )
    min_distances = fuzzy_matches.groupBy(*blocking_keys, "left_text").agg(
        F.min("distance").alias("distance")
    )
    closest_matches = lookup(
        fuzzy_matches, min_distances, min_distances.columns, "left_semi"
    )
    sale_matches = lookup(
        sale_texts.withColumnRenamed("text", "left_text"),
        closest_matches,
        [*blocking_keys, "left_text"],
        "inner",
    )
    pairs = lookup(
        sale_matches,
        certificate_texts.withColumnRenamed("text", "right_text"),
        [*blocking_keys, "right_text"],
        "inner",
    )
    return pairs.select("transaction_uid", "certificate_id", "distance")


def find_misspelled_streets(
    sales: DataFrame,
    certificates: DataFrame,
    dictionary: DataFrame,
    min_certificates: int = 2,
) -> DataFrame:
    """Find recurring street spellings on a postcode's certificates that fuzzy-match exactly one street in its sales."""
    streets = sales.filter("postcode <> '' AND street <> ''").selectExpr(
        "postcode", "street AS text"
    )
    spellings = materialize(
        certificates.filter("postcode <> ''")
        .groupBy("postcode", F.expr(f"{_STREET_SPELLING_EXPR} AS text"))
        .agg(F.count("*").alias("certificate_count"))
        .filter(F.col("certificate_count") >= min_certificates)
    ).filter("text IS NOT NULL")
    unambiguous_matches = (
        near_texts(spellings, streets, ["postcode"])
        .groupBy("postcode", F.col("left_text").alias("text"))
        .agg(
            F.count("*").alias("streets"),
            F.min("right_text").alias("street"),
            F.min("distance").alias("distance"),
        )
        .filter("streets = 1 AND distance > 0")
    )
    dictionary_postcodes = (
        dictionary.select("postcode").distinct().withColumn("listed", F.lit(True))
    )
    return lookup(
        unambiguous_matches.join(spellings, ["postcode", "text"]),
        dictionary_postcodes,
        ["postcode"],
    ).selectExpr(
        "postcode",
        "text AS spelling",
        "street",
        "distance",
        "certificate_count",
        "listed IS NOT NULL AS postcode_listed",
    )

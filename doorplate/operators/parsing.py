"""Address standardisation transforms that expose the keys, parts and variants used by the rules for inspection."""

from __future__ import annotations

from pyspark.sql import DataFrame

from doorplate.functions.addresses import (
    ADDRESS_KEY,
    HAS_UNIT,
    PAON_HEAD,
    PAON_LAST,
    PAON_TAIL,
    TWO_PART_PAON,
    UNIT_TOKEN,
    starts_with_digit,
    strip_zero_padding,
)
from doorplate.functions.text import first_number, first_token, literal, replace_literal
from doorplate.rules.book import (
    STRIPPED_LOCALITY,
    STRIPPED_PAON,
    STRIPPED_SAON,
    STRIPPED_STREET,
    COMMA,
)
from doorplate.rules.model import build_key

# Unit designator rewrites: replace or drop a designator, or prefix one to a bare number.
DESIGNATOR_SWAPS = {
    "flat_to_apartment": ("FLAT ", "APARTMENT "),
    "apartment_to_flat": ("APARTMENT ", "FLAT "),
    "apartment_to_unit": ("APARTMENT ", "UNIT "),
    "loft_to_flat": ("LOFT ", "FLAT "),
    "drop_flat": ("FLAT ", ""),
    "drop_apartment": ("APARTMENT ", ""),
    "drop_unit": ("UNIT ", ""),
}
DESIGNATOR_PREFIXES = {
    "add_flat": "FLAT ",
    "add_apartment": "APARTMENT ",
    "add_unit": "UNIT ",
}


def build_sale_keys(sales: DataFrame) -> DataFrame:
    return sales.selectExpr(
        "transaction_uid",
        "postcode",
        f"{build_key('saon', 'paon', COMMA, 'street').sql} AS plain_key",
        f"{build_key('saon', COMMA, 'paon', 'street').sql} AS unit_key",
        f"{build_key(STRIPPED_SAON, STRIPPED_PAON, COMMA, STRIPPED_STREET).sql} AS street_key",
        f"{build_key(STRIPPED_SAON, STRIPPED_PAON, COMMA, STRIPPED_LOCALITY).sql} AS locality_key",
        f"{build_key(STRIPPED_SAON, STRIPPED_PAON, STRIPPED_STREET, drop=',').sql} AS compact_key",
        f"if({TWO_PART_PAON}, {build_key(PAON_TAIL, COMMA, PAON_HEAD).sql}, NULL) AS swapped_key",
    )


def extract_sale_address_parts(sales: DataFrame) -> DataFrame:
    return sales.selectExpr(
        "transaction_uid",
        f"{PAON_HEAD} AS paon_head",
        f"{PAON_TAIL} AS paon_tail",
        f"{first_token('paon')} AS first_token",
        f"{PAON_LAST} AS last_token",
        f"{first_number('paon')} AS house_number",
        f"{first_number('saon')} AS unit_number",
    )


def extract_certificate_address_parts(certificates: DataFrame) -> DataFrame:
    lines_key = build_key("add1", COMMA, "add2", drop="'./")
    return certificates.selectExpr(
        "certificate_id",
        "postcode",
        f"{strip_zero_padding('add1')} AS unpadded",
        f"{UNIT_TOKEN} AS unit_token",
        f"{first_number('add1')} AS first_number",
        f"{ADDRESS_KEY} AS full_key",
        f"{lines_key.sql} AS lines_key",
    )


def generate_designator_variants(sales: DataFrame) -> DataFrame:
    """For each sale with a unit, return one row per designator rewrite that changes its ``saon``."""
    variants = {
        name: replace_literal("saon", old, new)
        for name, (old, new) in DESIGNATOR_SWAPS.items()
    }
    for name, prefix in DESIGNATOR_PREFIXES.items():
        variants[name] = (
            f"if({starts_with_digit('saon')}, {literal(prefix)} || saon, saon)"
        )
    stack_args = ", ".join(
        f"{literal(name)}, {variant}" for name, variant in variants.items()
    )
    return (
        sales.filter(HAS_UNIT)
        .selectExpr(
            "transaction_uid",
            "saon",
            f"stack({len(variants)}, {stack_args}) AS (edit, variant)",
        )
        .filter("variant <> saon")
        .drop("saon")
    )

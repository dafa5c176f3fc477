"""Spark SQL expressions over the cleaned address columns, shared by rules, parsers and reports.

A sale has ``saon`` (the unit), ``paon`` (house number, building name or both), ``street`` and ``locality``.
A certificate has the address lines ``add1`` to ``add3`` and the separately entered full address ``add``.
"""

from __future__ import annotations

from doorplate.functions.text import (
    DIGIT,
    SPACE,
    substring_after,
    before,
    equals,
    first_token,
    contains_literal,
    last_token,
    matches_regex,
    negate,
    replace_literal,
    without,
)

PUNCTUATION = "-'./, "

# Components of a paon such as "FERN LODGE, 12".
PAON_HEAD = before("paon", ",")
PAON_TAIL = substring_after("paon", ",")
PAON_LAST = last_token("paon")

# The unit identifier in a first address line such as "FLAT 2, FERN LODGE".
UNIT_TOKEN = without(first_token(replace_literal("add1", "FLAT ", "")), ",")

# Key that identifies a dwelling among the certificates in a postcode.
ADDRESS_KEY = without("add", PUNCTUATION)

# Predicates on sales.
NO_UNIT = equals("saon", "")
HAS_UNIT = negate(NO_UNIT)
NO_STREET = equals("street", "")
SALE_IS_FLAT = equals("propertytype", "F")
SALE_IS_HOUSE = negate(SALE_IS_FLAT)
TWO_PART_PAON = contains_literal("paon", ",")
SAON_HAS_FLAT = contains_literal("saon", "FLAT ")
SAON_HAS_APARTMENT = contains_literal("saon", "APARTMENT ")

# Predicates on certificates.
CERTIFICATE_IS_FLAT = "propertytype IN ('Flat', 'Maisonette')"
CERTIFICATE_IS_HOUSE = negate(CERTIFICATE_IS_FLAT)


def starts_with_digit(text: str) -> str:
    """Return a predicate that is true if the text starts with a digit."""
    return matches_regex(text, f"^{DIGIT}")


def has_digit(text: str) -> str:
    return matches_regex(text, DIGIT)


def has_number_range(text: str) -> str:
    """Return a predicate that is true if the text contains a number range such as ``5-9``."""
    return matches_regex(text, f"{DIGIT}-{DIGIT}")


def ends_in_flat_letter(text: str) -> str:
    return matches_regex(text, rf"FLAT{SPACE}[A-Z]\z")


def strip_zero_padding(text: str, prefix_letters: str = "GHIJ") -> str:
    """Remove the zero padding from unit codes that start with one of ``prefix_letters``: ``G01`` becomes ``G1``."""
    return f"regexp_replace({text}, '([{prefix_letters}])0([1-9])', '$1$2')"

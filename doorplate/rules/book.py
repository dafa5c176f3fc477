"""The standard rule set for England and Wales: 251 exact-match rules in 233 tiers and five stages.

Every sale goes through the general stage. Sales without a unit are then routed to the locality variants, followed
by the house or flat rules; sales with a unit are routed to the unit rules instead::

    general -+- no unit -- without_unit -+- houses
             |                           +- flats
             +- unit ----- units

Each entry defines a rule's number, tier, sale join key, certificate join key and any guard conditions. Numbers,
order and keys must stay stable: published links reference their rule, and any change reassigns sales to different
certificates. This also applies to rules that look redundant, as they can produce new matches once an address
correction takes effect.

The cascade takes its rules as an argument, so this rule set can be filtered, extended or replaced.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import replace

from doorplate.functions.addresses import (
    SAON_HAS_APARTMENT,
    SAON_HAS_FLAT,
    CERTIFICATE_IS_FLAT,
    CERTIFICATE_IS_HOUSE,
    NO_STREET,
    NO_UNIT,
    PAON_HEAD,
    PAON_LAST,
    PAON_TAIL,
    SALE_IS_FLAT,
    SALE_IS_HOUSE,
    TWO_PART_PAON,
    ends_in_flat_letter,
    has_digit,
    has_number_range,
    starts_with_digit,
    strip_zero_padding,
)
from doorplate.functions.text import (
    DIGIT,
    NON_DIGIT,
    SPACE,
    substring_after,
    all_of,
    before,
    equals,
    first_number,
    first_token,
    contains_literal,
    joined,
    literal,
    matches_regex,
    negate,
    replace_literal,
    trim_whitespace,
)
from doorplate.rules.model import (
    HAS_UNIFORM_SECOND_LINE,
    REGISTERED_WITH_UNIT,
    RESPELLED_ADD1,
    Field,
    Key,
    Rule,
    Text,
    build_key,
)

SAON = "saon"
PAON = "paon"
STREET = "street"
LOCALITY = "locality"
ADD = "add"
ADD1 = "add1"
ADD2 = "add2"
ADD3 = "add3"
COMMA = Text(",")
FLAT = Text("FLAT")
APARTMENT = Text("APARTMENT")

# Sale fields for the start or end of a key, with whitespace (including tabs and no-break spaces) trimmed on that side.
OPENING_SAON = trim_whitespace("LEADING", SAON)
CLOSING_STREET = trim_whitespace("TRAILING", STREET)

# Sale fields stripped of the punctuation that certificates often omit.
STRIPPED_SAON = Field(SAON, "/")
STRIPPED_PAON = Field(PAON, "'.")
STRIPPED_STREET = Field(STREET, "'")
STRIPPED_LOCALITY = Field(LOCALITY, "'.")

ADD1_HEAD = before(ADD1, ",")
ADD1_TAIL = substring_after(ADD1, ",")
ADD2_HEAD = before(ADD2, ",")
ADD2_TAIL = substring_after(ADD2, ",")

# SAON variants with the unit designator replaced or removed.
SAON_AS_APARTMENT = replace_literal(SAON, "FLAT ", "APARTMENT ")
SAON_AS_FLAT = replace_literal(SAON, "APARTMENT ", "FLAT ")
FLAT_NO = replace_literal(SAON, "FLAT ", "")
APARTMENT_NO = replace_literal(SAON, "APARTMENT ", "")
STRIPPED_SAON_AS_FLAT = Field(SAON_AS_FLAT, "/")
STRIPPED_FLAT_NO = Field(FLAT_NO, "/")
STRIPPED_APARTMENT_NO = Field(APARTMENT_NO, "/")

UNIT_WORDS_PATTERN = f"FLAT{SPACE}|FLOOR"
IS_NAMED_BUILDING = negate(starts_with_digit(PAON))
HAS_STANDALONE_LETTER = matches_regex(ADD1, f"{SPACE}{NON_DIGIT}({SPACE}|,|>)")

# Exclude address patterns that would collide under a relaxed key: "1, 23" with "123", and "12A" with "12".
NO_NUMBER_PAIR = negate(matches_regex(ADD, f"{DIGIT},{SPACE}{DIGIT}"))
NO_LETTERED_NUMBER = negate(matches_regex(ADD1, f"{DIGIT}[A-T]"))

# Conditions under which a unit name is generic enough to match the certificate for the whole building.
WHOLE_BUILDING_CASES = {
    "flat": {"sale": [equals(SAON, "FLAT")]},
    "apartment": {
        "sale": [equals(SAON, "APARTMENT")],
        "certificate": [CERTIFICATE_IS_FLAT],
    },
    "house": {
        "sale": [
            SALE_IS_HOUSE,
            negate(matches_regex(SAON, f"{DIGIT}|FLOOR|UPPER|BASEMENT|LOWER|FLAT")),
        ],
        "certificate": [CERTIFICATE_IS_HOUSE],
    },
}


def _is_name_only(expr: str) -> str:
    return negate(matches_regex(expr, f"{UNIT_WORDS_PATTERN}|{DIGIT}"))


def _rule(
    number: int,
    tier: int,
    sale_key: Key,
    certificate_key: Key,
    sale: Iterable[str] = (),
    certificate: Iterable[str] = (),
) -> Rule:
    return Rule(
        number, tier, sale_key, certificate_key, tuple(sale), tuple(certificate)
    )


def _build_stage(route_conditions: list[str], *rules: Rule) -> tuple[Rule, ...]:
    """Return copies of the rules restricted to sales that satisfy all routing conditions."""
    return tuple(replace(rule, route=all_of(route_conditions)) for rule in rules)


# All sales: separator and punctuation variants.
GENERAL_RULES = _build_stage(
    [],
    _rule(
        1,
        1,
        build_key(
            OPENING_SAON, COMMA, trim_whitespace("TRAILING", joined(PAON, STREET))
        ),
        build_key(ADD),
    ),
    _rule(
        2,
        1,
        build_key(OPENING_SAON, COMMA, PAON, COMMA, CLOSING_STREET),
        build_key(ADD),
    ),
    _rule(
        3,
        1,
        build_key(trim_whitespace("BOTH", joined(SAON, PAON)), COMMA, CLOSING_STREET),
        build_key(ADD),
    ),
    _rule(
        4,
        2,
        build_key(STRIPPED_SAON, COMMA, STRIPPED_PAON, STRIPPED_STREET),
        build_key(ADD, drop="'./"),
    ),
    _rule(
        5,
        2,
        build_key(STRIPPED_SAON, COMMA, STRIPPED_PAON, COMMA, STRIPPED_STREET),
        build_key(ADD, drop="'./"),
    ),
    _rule(
        6,
        2,
        build_key(STRIPPED_SAON, STRIPPED_PAON, COMMA, STRIPPED_STREET),
        build_key(ADD, drop="'./"),
    ),
    _rule(7, 3, build_key(SAON, PAON, COMMA, LOCALITY), build_key(ADD)),
    _rule(
        8,
        4,
        build_key(STRIPPED_SAON, STRIPPED_PAON, COMMA, STRIPPED_LOCALITY),
        build_key(ADD, drop="'./"),
    ),
    _rule(
        9,
        5,
        build_key(STRIPPED_SAON, STRIPPED_PAON, COMMA, STRIPPED_LOCALITY),
        build_key(ADD, drop="-'./"),
    ),
    _rule(10, 6, build_key(SAON, COMMA, PAON, STREET), build_key(ADD1, COMMA, ADD2)),
    _rule(
        11, 7, build_key(SAON, COMMA, PAON, COMMA, STREET), build_key(ADD1, COMMA, ADD2)
    ),
    _rule(12, 8, build_key(SAON, PAON, COMMA, STREET), build_key(ADD1, COMMA, ADD2)),
    _rule(
        13,
        9,
        build_key(STRIPPED_SAON, COMMA, STRIPPED_PAON, STRIPPED_STREET),
        build_key(ADD1, COMMA, ADD2, drop="'./"),
    ),
    _rule(
        14,
        10,
        build_key(STRIPPED_SAON, COMMA, STRIPPED_PAON, COMMA, STRIPPED_STREET),
        build_key(ADD1, COMMA, ADD2, drop="'./"),
    ),
    _rule(
        15,
        11,
        build_key(STRIPPED_SAON, STRIPPED_PAON, COMMA, STRIPPED_STREET),
        build_key(ADD1, COMMA, ADD2, drop="'./"),
    ),
    _rule(16, 12, build_key(SAON, PAON, STREET), build_key(ADD1, COMMA, ADD2)),
    _rule(
        17,
        13,
        build_key(STRIPPED_SAON, STRIPPED_PAON, STRIPPED_STREET),
        build_key(ADD1, ADD2, drop="'./,"),
    ),
    _rule(
        18,
        14,
        build_key(SAON, COMMA, PAON, COMMA, STREET, COMMA, LOCALITY),
        build_key(ADD),
    ),
    _rule(
        19,
        15,
        build_key(
            STRIPPED_SAON,
            COMMA,
            STRIPPED_PAON,
            COMMA,
            STRIPPED_STREET,
            COMMA,
            STRIPPED_LOCALITY,
        ),
        build_key(ADD, drop="'./"),
    ),
    _rule(
        20,
        16,
        build_key(SAON, COMMA, PAON, COMMA, STREET, COMMA, LOCALITY),
        build_key(ADD1, COMMA, ADD2),
    ),
    _rule(21, 17, build_key(SAON, PAON, STREET), build_key(ADD)),
    _rule(
        22,
        18,
        build_key(STRIPPED_SAON, STRIPPED_PAON, STRIPPED_STREET),
        build_key(ADD, drop="'./"),
    ),
    _rule(23, 19, build_key(SAON, PAON, COMMA, LOCALITY), build_key(ADD1, COMMA, ADD2)),
    _rule(
        24,
        20,
        build_key(STRIPPED_SAON, STRIPPED_PAON, COMMA, STRIPPED_LOCALITY),
        build_key(ADD1, COMMA, ADD2, drop="'./"),
    ),
    _rule(25, 21, build_key(SAON, PAON), build_key(ADD)),
    _rule(26, 22, build_key(SAON, PAON, STREET, drop=","), build_key(ADD, drop=",")),
    _rule(
        27,
        23,
        build_key(STRIPPED_SAON, STRIPPED_PAON, STRIPPED_STREET, drop=","),
        build_key(ADD, drop="'./,"),
    ),
)

# Sales without a unit: locality variants.
WITHOUT_UNIT_RULES = _build_stage(
    [negate(REGISTERED_WITH_UNIT)],
    _rule(28, 24, build_key(PAON, COMMA, STREET, COMMA, LOCALITY), build_key(ADD)),
    _rule(
        29,
        25,
        build_key(STRIPPED_PAON, COMMA, STRIPPED_STREET, COMMA, STRIPPED_LOCALITY),
        build_key(ADD, drop="'./"),
    ),
    _rule(
        30,
        26,
        build_key(PAON, COMMA, STREET, COMMA, LOCALITY),
        build_key(ADD1, COMMA, ADD2),
    ),
    _rule(
        31,
        27,
        build_key(STRIPPED_PAON, COMMA, STRIPPED_STREET, COMMA, STRIPPED_LOCALITY),
        build_key(ADD1, COMMA, ADD2, drop="'./"),
    ),
    _rule(32, 28, build_key(PAON, STREET, COMMA, LOCALITY), build_key(ADD)),
    _rule(
        33,
        29,
        build_key(STRIPPED_PAON, STRIPPED_STREET, COMMA, STRIPPED_LOCALITY),
        build_key(ADD, drop="'./"),
    ),
    _rule(
        34, 30, build_key(PAON, STREET, COMMA, LOCALITY), build_key(ADD1, COMMA, ADD2)
    ),
    _rule(
        35,
        31,
        build_key(STRIPPED_PAON, STRIPPED_STREET, COMMA, STRIPPED_LOCALITY),
        build_key(ADD1, COMMA, ADD2, drop="'./"),
    ),
    _rule(
        36,
        32,
        build_key(PAON, STREET, LOCALITY, drop=","),
        build_key(ADD1, ADD2, drop=","),
    ),
    _rule(
        37, 33, build_key(PAON, STREET, LOCALITY, drop=","), build_key(ADD, drop=",")
    ),
    _rule(
        38,
        34,
        build_key(STRIPPED_PAON, COMMA, STRIPPED_STREET),
        build_key(ADD1, COMMA, ADD2, drop="-'./"),
    ),
    _rule(
        39,
        35,
        build_key(PAON, drop="-'."),
        build_key(ADD1, drop="-'./"),
        sale=[NO_STREET],
    ),
    _rule(
        40,
        36,
        build_key(PAON_TAIL, COMMA, PAON_HEAD),
        build_key(ADD1, drop="-'./"),
        sale=[TWO_PART_PAON],
    ),
)

# Houses without a unit: match by name or number.
HOUSE_RULES = _build_stage(
    [negate(REGISTERED_WITH_UNIT), SALE_IS_HOUSE],
    _rule(
        41,
        37,
        build_key(PAON_LAST, COMMA, STREET, COMMA, LOCALITY),
        build_key(ADD),
        sale=[TWO_PART_PAON],
    ),
    _rule(
        42,
        38,
        build_key(PAON_LAST, COMMA, STREET, COMMA, LOCALITY),
        build_key(ADD1, COMMA, ADD2),
        sale=[TWO_PART_PAON],
    ),
    _rule(
        43,
        39,
        build_key(PAON_LAST, COMMA, STRIPPED_STREET, COMMA, STRIPPED_LOCALITY),
        build_key(ADD, drop="-'./"),
        sale=[TWO_PART_PAON],
    ),
    _rule(
        44,
        40,
        build_key(PAON_LAST, STREET, LOCALITY, drop=","),
        build_key(ADD, drop=","),
        sale=[TWO_PART_PAON],
    ),
    _rule(
        45,
        41,
        build_key(PAON_HEAD, COMMA, STREET, COMMA, LOCALITY),
        build_key(ADD, drop="'./"),
        sale=[TWO_PART_PAON],
    ),
    _rule(
        46,
        42,
        build_key(PAON_HEAD, STREET, LOCALITY, drop=","),
        build_key(ADD, drop=","),
        sale=[TWO_PART_PAON],
    ),
    _rule(
        47,
        43,
        build_key(PAON_HEAD, STREET, LOCALITY, drop=","),
        build_key(ADD, drop="'./,"),
        sale=[TWO_PART_PAON],
    ),
    _rule(
        48,
        44,
        build_key(PAON_HEAD, STREET, LOCALITY, drop=","),
        build_key(ADD1, ADD2, drop="'./,"),
        sale=[TWO_PART_PAON],
    ),
    _rule(
        49,
        45,
        build_key(PAON_HEAD, COMMA, LOCALITY),
        build_key(ADD1, COMMA, ADD2, drop="'./"),
        sale=[TWO_PART_PAON],
    ),
    _rule(
        50,
        46,
        build_key(PAON_HEAD, STREET, drop=","),
        build_key(ADD1, ADD2, drop="'./,"),
        sale=[TWO_PART_PAON],
    ),
    _rule(
        51,
        47,
        build_key(PAON_HEAD, STREET, drop=","),
        build_key(ADD1, ADD3, drop="'./,"),
        sale=[TWO_PART_PAON],
    ),
    _rule(
        52,
        48,
        build_key(PAON_LAST, STREET, drop=","),
        build_key(ADD, drop="'./,"),
        sale=[TWO_PART_PAON],
    ),
    _rule(
        53,
        49,
        build_key(PAON_LAST, STREET, drop=","),
        build_key(ADD1, drop="'./,"),
        sale=[TWO_PART_PAON],
    ),
    _rule(
        54,
        50,
        build_key(PAON_TAIL, PAON_HEAD, STREET, LOCALITY, drop=","),
        build_key(ADD1, drop="-'./,"),
        sale=[TWO_PART_PAON],
    ),
    _rule(
        55,
        51,
        build_key(PAON_TAIL, PAON_HEAD, STREET, LOCALITY, drop=","),
        build_key(ADD1, ADD2, drop="-'./,"),
        sale=[TWO_PART_PAON],
    ),
    _rule(
        56,
        52,
        build_key(PAON_LAST, STREET, LOCALITY, drop=","),
        build_key(ADD2, ADD3, drop="'./,"),
        sale=[TWO_PART_PAON],
        certificate=[CERTIFICATE_IS_HOUSE],
    ),
    _rule(
        57,
        53,
        build_key(Text("THE "), PAON_HEAD, keep_spaces=True),
        build_key(ADD1, keep_spaces=True),
        sale=[TWO_PART_PAON],
        certificate=[CERTIFICATE_IS_HOUSE],
    ),
    _rule(
        58,
        54,
        build_key(PAON, STREET, LOCALITY, drop=","),
        build_key(ADD1, Field(ADD2, "-"), drop="'./,"),
    ),
    _rule(
        59,
        55,
        build_key(PAON, STREET, LOCALITY, drop=","),
        build_key(ADD1, ADD3, drop="'./,"),
    ),
    _rule(
        60,
        56,
        build_key(PAON, STREET, LOCALITY, drop=","),
        build_key(ADD1, ADD3, drop=","),
    ),
    _rule(61, 57, build_key(PAON, STREET, drop=","), build_key(ADD1, drop=",")),
    _rule(62, 58, build_key(PAON, keep_spaces=True), build_key(ADD1, keep_spaces=True)),
    _rule(
        63,
        59,
        build_key(PAON, STREET, LOCALITY, drop=","),
        build_key(ADD1_HEAD, Field(ADD1_TAIL, "-"), ADD2, drop=","),
        certificate=[contains_literal(ADD1, ","), contains_literal(ADD1_TAIL, "-")],
    ),
    _rule(
        64,
        60,
        build_key(PAON, STREET, drop=","),
        build_key(ADD1_HEAD, Field(ADD1_TAIL, "."), drop=","),
        certificate=[contains_literal(ADD1, ","), contains_literal(ADD1_TAIL, ".")],
    ),
    _rule(
        65,
        61,
        build_key(PAON, STREET, drop=","),
        build_key(before(ADD1, " "), ADD2, drop=","),
        sale=[negate(NO_STREET)],
        certificate=[
            negate(starts_with_digit(ADD2)),
            negate(HAS_STANDALONE_LETTER),
            CERTIFICATE_IS_HOUSE,
        ],
    ),
    _rule(
        66,
        62,
        build_key(PAON, Field(STREET, "-'."), drop=","),
        build_key(ADD1, drop="',"),
    ),
    _rule(
        67,
        63,
        build_key(PAON, STREET, drop=","),
        build_key(replace_literal(ADD, "UNIT ", ""), drop=","),
        certificate=[CERTIFICATE_IS_HOUSE],
    ),
    _rule(
        68,
        64,
        build_key(PAON, COMMA, STREET),
        build_key(ADD1_HEAD, COMMA, Field(ADD1_TAIL, "-."), drop="'"),
    ),
    _rule(
        69,
        65,
        build_key(PAON, COMMA, STREET),
        build_key(Field(replace_literal(ADD1, "NO ", ""), ","), COMMA, ADD2),
    ),
    _rule(70, 66, build_key(PAON, COMMA, STREET), build_key(RESPELLED_ADD1, drop=".")),
    _rule(71, 67, build_key(PAON, STREET), build_key(RESPELLED_ADD1, drop=".")),
    _rule(
        72,
        68,
        build_key(PAON, drop=","),
        build_key(replace_literal(RESPELLED_ADD1, "UNIT ", ""), drop=","),
        certificate=[CERTIFICATE_IS_HOUSE],
    ),
    _rule(
        73,
        69,
        build_key(PAON, STREET, drop=","),
        build_key(ADD, drop="-'./,"),
        sale=[NO_UNIT],
        certificate=[negate(has_number_range(ADD))],
    ),
)

# Flats whose unit is stored in the paon column.
FLAT_RULES = _build_stage(
    [negate(REGISTERED_WITH_UNIT), SALE_IS_FLAT],
    _rule(
        74,
        70,
        build_key(PAON_TAIL, COMMA, STREET, COMMA, LOCALITY),
        build_key(ADD),
        sale=[TWO_PART_PAON, negate(matches_regex(PAON_HEAD, UNIT_WORDS_PATTERN))],
    ),
    _rule(
        75,
        71,
        build_key(PAON_TAIL, COMMA, STREET, COMMA, LOCALITY),
        build_key(ADD1, COMMA, ADD2),
        sale=[TWO_PART_PAON, _is_name_only(PAON_HEAD)],
    ),
    _rule(
        76,
        72,
        build_key(PAON_LAST, COMMA, STRIPPED_STREET, COMMA, STRIPPED_LOCALITY),
        build_key(ADD, drop="-'./"),
        sale=[TWO_PART_PAON, _is_name_only(before(STRIPPED_PAON.sql, ","))],
    ),
    _rule(
        77,
        73,
        build_key(PAON_TAIL, STREET, LOCALITY, drop=","),
        build_key(ADD, drop=","),
        sale=[TWO_PART_PAON, _is_name_only(PAON_HEAD)],
        certificate=[CERTIFICATE_IS_FLAT],
    ),
    _rule(
        78,
        74,
        build_key(PAON_HEAD, COMMA, STREET, COMMA, LOCALITY),
        build_key(ADD, drop="'./"),
        sale=[TWO_PART_PAON],
        certificate=[CERTIFICATE_IS_FLAT],
    ),
    _rule(
        79,
        75,
        build_key(PAON_HEAD, STREET, LOCALITY, drop=","),
        build_key(ADD, drop=","),
        sale=[TWO_PART_PAON],
        certificate=[CERTIFICATE_IS_FLAT],
    ),
    _rule(
        80,
        76,
        build_key(PAON_HEAD, STREET, LOCALITY, drop=","),
        build_key(ADD, drop="'./,"),
        sale=[TWO_PART_PAON],
    ),
    _rule(
        81,
        77,
        build_key(PAON_HEAD, STREET, LOCALITY, drop=","),
        build_key(ADD1, ADD2, drop="'./,"),
        sale=[TWO_PART_PAON],
    ),
    _rule(
        82,
        78,
        build_key(PAON_HEAD, STREET, drop=","),
        build_key(ADD1, ADD3, drop="'./,"),
        sale=[TWO_PART_PAON],
        certificate=[CERTIFICATE_IS_FLAT],
    ),
    _rule(
        83,
        79,
        build_key(PAON_TAIL, PAON_HEAD, STREET, LOCALITY, drop=","),
        build_key(ADD, drop="-'./,"),
        sale=[TWO_PART_PAON],
    ),
    _rule(
        84,
        80,
        build_key(PAON_TAIL, PAON_HEAD, STREET, LOCALITY, drop=","),
        build_key(ADD1, ADD2, drop="-'./"),
        sale=[TWO_PART_PAON],
    ),
    _rule(85, 81, build_key(FLAT, PAON, COMMA, STREET), build_key(ADD)),
    _rule(86, 82, build_key(FLAT, PAON, COMMA, STREET), build_key(ADD1, COMMA, ADD2)),
    _rule(87, 83, build_key(APARTMENT, PAON, COMMA, STREET), build_key(ADD)),
    _rule(88, 84, build_key(FLAT, PAON, STREET), build_key(ADD)),
    _rule(89, 85, build_key(PAON, STREET, drop=","), build_key(ADD1, drop=",")),
    _rule(
        90,
        86,
        build_key(PAON, Field(STREET, "-'."), drop=","),
        build_key(ADD1, drop=","),
    ),
    _rule(
        91,
        87,
        build_key(PAON, Field(STREET, "-'."), drop=","),
        build_key(ADD1, drop=".,"),
    ),
    _rule(92, 88, build_key(PAON, COMMA, STREET), build_key(RESPELLED_ADD1, drop=".")),
    _rule(93, 89, build_key(PAON, STREET), build_key(RESPELLED_ADD1, drop=".")),
    _rule(
        94,
        90,
        build_key(PAON, keep_spaces=True),
        build_key(
            first_token(replace_literal(RESPELLED_ADD1, "FLAT ", "")),
            drop=",",
            keep_spaces=True,
        ),
        sale=[equals("postcode", "SE5 7QS")],
    ),
    _rule(
        95,
        91,
        build_key(PAON, drop=","),
        build_key(
            replace_literal(strip_zero_padding(RESPELLED_ADD1), "UNIT ", ""), drop=","
        ),
    ),
    _rule(96, 92, build_key(PAON_HEAD), build_key(strip_zero_padding(RESPELLED_ADD1))),
    _rule(
        97,
        93,
        build_key(FLAT, PAON, STREET),
        build_key(ADD1),
        sale=[starts_with_digit(PAON)],
    ),
    _rule(
        98,
        94,
        build_key(FLAT, PAON, Field(STREET, "'./")),
        build_key(ADD1, drop="'./"),
        sale=[starts_with_digit(PAON)],
    ),
    _rule(
        99,
        95,
        build_key(PAON, STREET, drop=","),
        build_key(before(ADD1, " "), ADD2, drop=","),
        certificate=[CERTIFICATE_IS_FLAT],
    ),
    _rule(
        100,
        96,
        build_key(APARTMENT, PAON, STREET),
        build_key(ADD1, ADD2),
        sale=[starts_with_digit(PAON)],
        certificate=[negate(starts_with_digit(ADD2))],
    ),
    _rule(
        101,
        97,
        build_key(APARTMENT, PAON, Field(STREET, "'./")),
        build_key(ADD1, ADD2, drop="'./,"),
        sale=[starts_with_digit(PAON)],
    ),
    _rule(102, 98, build_key(PAON, drop=","), build_key(ADD, drop="'./,")),
    _rule(103, 99, build_key(PAON, STREET, drop=","), build_key(FLAT, ADD, drop=",")),
    _rule(
        104,
        100,
        build_key(PAON, drop=","),
        build_key(ADD2_HEAD, ADD1, drop=","),
        certificate=[contains_literal(ADD2, ",")],
    ),
    _rule(
        105,
        101,
        build_key(PAON, STREET, drop=","),
        build_key(FLAT, ADD1, Field(ADD3, "'./"), drop=","),
    ),
    _rule(106, 102, build_key(PAON, STREET, drop=","), build_key(ADD1, ADD3, drop=",")),
    _rule(
        107,
        103,
        build_key(
            replace_literal(joined(PAON, literal(" "), STREET), "FLAT", "APARTMENT"),
            drop=",",
        ),
        build_key(ADD, drop="'./,"),
    ),
    _rule(
        108,
        104,
        build_key(FLAT, PAON, Field(STREET, "'./")),
        build_key(ADD1, drop="'./,"),
        sale=[starts_with_digit(PAON)],
    ),
    _rule(
        109,
        105,
        build_key(APARTMENT, PAON, STREET, drop=","),
        build_key(ADD1, ADD2, drop=","),
    ),
    _rule(110, 106, build_key(PAON, drop=","), build_key(ADD1, drop="'./,")),
    _rule(
        111,
        107,
        build_key(Text("FLAT,"), PAON, COMMA, Field(STREET, "'./")),
        build_key(ADD1, COMMA, ADD2, drop="'./"),
    ),
    _rule(
        112,
        108,
        build_key(FLAT, PAON, COMMA, Field(STREET, "'./")),
        build_key(ADD1, COMMA, ADD2, drop="'./"),
    ),
    _rule(
        113,
        109,
        build_key(FLAT, PAON, Field(STREET, "'./"), drop="-"),
        build_key(ADD, drop="-'./,"),
        sale=[starts_with_digit(PAON), negate(contains_literal(PAON, "-"))],
        certificate=[NO_NUMBER_PAIR],
    ),
    _rule(114, 110, build_key(PAON, COMMA, STREET), build_key(ADD1, drop="'./")),
    _rule(
        115,
        111,
        build_key(PAON, STREET),
        build_key(
            Field(before(ADD2, " "), ","),
            replace_literal(ADD1, "FLAT ", ""),
            substring_after(ADD2, " "),
        ),
        sale=[matches_regex(PAON, f"^{DIGIT}+[A-Z]")],
        certificate=[ends_in_flat_letter(ADD1)],
    ),
    _rule(116, 112, build_key(PAON, STREET), build_key(ADD, drop="-'./,")),
    _rule(117, 113, build_key(PAON, STREET), build_key(ADD1, drop="'./,")),
    _rule(
        118,
        114,
        build_key(APARTMENT, PAON, STREET, drop=","),
        build_key(ADD1, ADD3, drop=","),
    ),
    _rule(
        119,
        115,
        build_key(PAON, STREET, drop=","),
        build_key(before(ADD, ","), Field(substring_after(ADD, ","), "-'./"), drop=","),
        certificate=[contains_literal(ADD, ",")],
    ),
)

# Sales with a unit: designator variants. Local address corrections apply only to these rules.
UNIT_RULES = _build_stage(
    [REGISTERED_WITH_UNIT],
    _rule(120, 116, build_key(SAON, PAON, COMMA, STREET), build_key(ADD)),
    _rule(121, 117, build_key(SAON, PAON, COMMA, STREET), build_key(ADD1, COMMA, ADD2)),
    _rule(
        122,
        118,
        build_key(STRIPPED_SAON, COMMA, STRIPPED_PAON, STRIPPED_STREET),
        build_key(ADD, drop="'./"),
    ),
    _rule(
        123,
        119,
        build_key(SAON, COMMA, PAON_LAST, COMMA, STREET),
        build_key(ADD1, COMMA, ADD2, drop="'./"),
        sale=[TWO_PART_PAON],
    ),
    _rule(
        124,
        120,
        build_key(SAON, COMMA, PAON_TAIL, STRIPPED_STREET),
        build_key(ADD1, COMMA, ADD3, drop="'./"),
    ),
    _rule(
        125,
        121,
        build_key(STRIPPED_SAON, COMMA, STRIPPED_PAON, STRIPPED_STREET),
        build_key(ADD1, COMMA, ADD2, COMMA, before(ADD3, ","), drop="'./"),
        certificate=[contains_literal(ADD3, ",")],
    ),
    _rule(
        126,
        121,
        build_key(STRIPPED_SAON, COMMA, STRIPPED_PAON, STRIPPED_STREET),
        build_key(ADD, drop="-'./"),
    ),
    _rule(
        127,
        121,
        build_key(SAON, PAON_HEAD, STREET, drop=","),
        build_key(ADD1, ADD2, drop=","),
    ),
    _rule(
        128, 121, build_key(SAON, PAON_HEAD, STREET, drop=","), build_key(ADD, drop=",")
    ),
    _rule(
        129,
        121,
        build_key(SAON, PAON_TAIL, STRIPPED_STREET),
        build_key(ADD1_HEAD, ADD2),
    ),
    _rule(
        130,
        121,
        build_key(SAON, PAON, STREET, drop=","),
        build_key(ADD1, ADD3, drop=","),
    ),
    _rule(131, 121, build_key(SAON, PAON), build_key(ADD1), sale=[IS_NAMED_BUILDING]),
    _rule(
        132,
        121,
        build_key(STRIPPED_SAON, COMMA, STRIPPED_PAON),
        build_key(ADD, drop="-./"),
    ),
    *(
        _rule(
            133,
            121,
            build_key(STRIPPED_PAON, COMMA, STRIPPED_STREET),
            build_key(ADD, drop="-./"),
            **guards,
        )
        for guards in WHOLE_BUILDING_CASES.values()
    ),
    _rule(
        134,
        122,
        build_key(APARTMENT_NO, PAON_HEAD, COMMA, STREET),
        build_key(ADD, drop="-'./"),
        sale=[TWO_PART_PAON, SALE_IS_FLAT],
        certificate=[CERTIFICATE_IS_FLAT],
    ),
    _rule(
        135,
        123,
        build_key(STRIPPED_SAON, COMMA, STRIPPED_PAON),
        build_key(ADD1, COMMA, ADD2, drop="'./"),
    ),
    _rule(
        136,
        124,
        build_key(
            Text("FLAT "), SAON, Text(", "), PAON, Text(", "), STREET, keep_spaces=True
        ),
        build_key(ADD, keep_spaces=True),
        sale=[SALE_IS_FLAT, starts_with_digit(SAON)],
    ),
    _rule(
        137,
        125,
        build_key(
            FLAT, STRIPPED_SAON, COMMA, STRIPPED_PAON, COMMA, Field(STREET, "-'")
        ),
        build_key(ADD, drop="-'./"),
        sale=[SALE_IS_FLAT, starts_with_digit(SAON)],
    ),
    _rule(
        138,
        126,
        build_key(FLAT, SAON, PAON, STREET, drop=","),
        build_key(ADD, drop=","),
        sale=[SALE_IS_FLAT, starts_with_digit(SAON)],
    ),
    _rule(
        139,
        127,
        build_key(FLAT, SAON, PAON_TAIL, STREET, drop=","),
        build_key(ADD, drop=","),
        sale=[SALE_IS_FLAT, starts_with_digit(SAON), TWO_PART_PAON],
    ),
    _rule(
        140,
        128,
        build_key(FLAT_NO, PAON, STREET, drop=","),
        build_key(ADD, drop=","),
        sale=[SALE_IS_FLAT, SAON_HAS_FLAT, IS_NAMED_BUILDING],
        certificate=[CERTIFICATE_IS_FLAT],
    ),
    _rule(
        141,
        129,
        build_key(SAON_AS_APARTMENT, COMMA, PAON, STREET),
        build_key(ADD),
        sale=[SALE_IS_FLAT, SAON_HAS_FLAT],
    ),
    _rule(
        142,
        130,
        build_key(SAON_AS_APARTMENT, PAON, STREET, drop=","),
        build_key(ADD, drop=","),
        sale=[SALE_IS_FLAT, SAON_HAS_FLAT],
    ),
    _rule(
        143,
        131,
        build_key(APARTMENT, SAON, PAON, STREET, drop=","),
        build_key(ADD, drop=","),
        sale=[SALE_IS_FLAT, negate(starts_with_digit(SAON))],
    ),
    _rule(
        144,
        132,
        build_key(SAON_AS_APARTMENT, PAON, STREET, drop=","),
        build_key(ADD1, ADD2, drop=","),
        sale=[SALE_IS_FLAT, SAON_HAS_FLAT],
    ),
    _rule(
        145,
        133,
        build_key(APARTMENT, SAON, PAON, STREET, drop=","),
        build_key(ADD1, ADD2, drop=","),
        sale=[SALE_IS_FLAT, starts_with_digit(SAON)],
    ),
    _rule(
        146,
        134,
        build_key(Field(SAON_AS_APARTMENT, "/"), COMMA, STRIPPED_PAON, STRIPPED_STREET),
        build_key(ADD, drop="-./"),
    ),
    _rule(
        147,
        135,
        build_key(SAON_AS_APARTMENT, COMMA, STRIPPED_PAON),
        build_key(ADD1, COMMA, ADD2, drop="-./"),
    ),
    _rule(
        148,
        136,
        build_key(STRIPPED_FLAT_NO, COMMA, STRIPPED_PAON, STRIPPED_STREET),
        build_key(ADD, drop="-./"),
    ),
    _rule(
        149,
        137,
        build_key(APARTMENT, SAON, COMMA, PAON_TAIL, STRIPPED_STREET),
        build_key(ADD, drop="-./"),
        sale=[TWO_PART_PAON],
    ),
    _rule(
        150,
        138,
        build_key(FLAT, SAON, COMMA, STRIPPED_PAON, STRIPPED_STREET),
        build_key(ADD, drop="-./"),
        sale=[SALE_IS_FLAT],
    ),
    _rule(
        151,
        139,
        build_key(STRIPPED_FLAT_NO, STRIPPED_PAON, STRIPPED_STREET),
        build_key(ADD, drop="./"),
        sale=[IS_NAMED_BUILDING],
    ),
    _rule(
        152,
        140,
        build_key(STRIPPED_FLAT_NO, COMMA, STRIPPED_PAON, COMMA, STRIPPED_STREET),
        build_key(ADD1, COMMA, ADD2, drop="'./"),
    ),
    _rule(
        153,
        141,
        build_key(STRIPPED_FLAT_NO, STRIPPED_PAON, COMMA, STRIPPED_STREET),
        build_key(ADD1, COMMA, ADD2, drop="'./"),
        sale=[SALE_IS_FLAT],
        certificate=[CERTIFICATE_IS_FLAT],
    ),
    _rule(
        154,
        142,
        build_key(STRIPPED_SAON_AS_FLAT, STRIPPED_PAON, COMMA, STRIPPED_STREET),
        build_key(ADD, drop="'./"),
        sale=[SAON_HAS_APARTMENT, SALE_IS_FLAT],
    ),
    _rule(
        155,
        143,
        build_key(STRIPPED_SAON_AS_FLAT, STRIPPED_PAON, COMMA, STRIPPED_STREET),
        build_key(ADD1, COMMA, ADD2, drop="'./"),
        sale=[SAON_HAS_APARTMENT, SALE_IS_FLAT],
    ),
    _rule(
        156,
        144,
        build_key(STRIPPED_SAON_AS_FLAT, COMMA, STRIPPED_PAON, COMMA, STRIPPED_STREET),
        build_key(ADD, drop="'./"),
        sale=[SAON_HAS_APARTMENT, SALE_IS_FLAT],
    ),
    _rule(
        157,
        145,
        build_key(STRIPPED_SAON_AS_FLAT, COMMA, STRIPPED_PAON, COMMA, STRIPPED_STREET),
        build_key(ADD1, COMMA, ADD2, drop="'./"),
        sale=[SAON_HAS_APARTMENT, SALE_IS_FLAT],
    ),
    _rule(
        158,
        146,
        build_key(STRIPPED_SAON_AS_FLAT, STRIPPED_PAON, STRIPPED_STREET, drop=","),
        build_key(ADD, drop="'./,"),
        sale=[SAON_HAS_APARTMENT, SALE_IS_FLAT],
    ),
    _rule(
        159,
        147,
        build_key(STRIPPED_SAON_AS_FLAT, STRIPPED_PAON, STRIPPED_STREET),
        build_key(ADD1, ADD2, drop="'./,"),
        sale=[SAON_HAS_APARTMENT, SALE_IS_FLAT],
    ),
    _rule(
        160,
        148,
        build_key(APARTMENT_NO, PAON_HEAD, COMMA, STREET),
        build_key(ADD1, COMMA, ADD2, drop="'./"),
        sale=[SAON_HAS_APARTMENT, SALE_IS_FLAT, TWO_PART_PAON],
        certificate=[CERTIFICATE_IS_FLAT],
    ),
    _rule(
        161,
        148,
        build_key(STRIPPED_APARTMENT_NO, STRIPPED_PAON, STRIPPED_STREET),
        build_key(ADD, drop="'./"),
        sale=[SAON_HAS_APARTMENT, SALE_IS_FLAT],
    ),
    _rule(
        162,
        148,
        build_key(STRIPPED_APARTMENT_NO, STRIPPED_PAON, STRIPPED_STREET),
        build_key(ADD1, COMMA, ADD2, drop="'./"),
        sale=[SAON_HAS_APARTMENT, SALE_IS_FLAT],
    ),
    _rule(
        163,
        148,
        build_key(STRIPPED_APARTMENT_NO, STRIPPED_PAON, COMMA, STRIPPED_STREET),
        build_key(ADD, drop="'./"),
        sale=[SAON_HAS_APARTMENT, SALE_IS_FLAT, IS_NAMED_BUILDING],
    ),
    _rule(
        164,
        148,
        build_key(STRIPPED_APARTMENT_NO, STRIPPED_PAON, COMMA, STRIPPED_STREET),
        build_key(ADD1, COMMA, ADD2, drop="'./"),
        sale=[SAON_HAS_APARTMENT, SALE_IS_FLAT, IS_NAMED_BUILDING],
    ),
    _rule(
        165,
        148,
        build_key(STRIPPED_APARTMENT_NO, STRIPPED_PAON),
        build_key(ADD, drop="'./"),
        sale=[SAON_HAS_APARTMENT, SALE_IS_FLAT],
    ),
    _rule(
        166,
        149,
        build_key(SAON, COMMA, PAON_TAIL, STREET),
        build_key(ADD1, COMMA, ADD2, drop="'./"),
        sale=[SAON_HAS_APARTMENT, TWO_PART_PAON],
    ),
    _rule(
        167,
        150,
        build_key(STRIPPED_SAON_AS_FLAT, COMMA, PAON_TAIL, STREET),
        build_key(ADD1, COMMA, ADD2, drop="'./"),
        sale=[SAON_HAS_APARTMENT, TWO_PART_PAON],
    ),
    _rule(
        168,
        151,
        build_key(STRIPPED_APARTMENT_NO, COMMA, STRIPPED_PAON, STREET),
        build_key(ADD1, COMMA, ADD2, drop="'./"),
        sale=[SAON_HAS_APARTMENT],
        certificate=[CERTIFICATE_IS_FLAT],
    ),
    _rule(
        169,
        152,
        build_key(Field(SAON, "./"), COMMA, STRIPPED_PAON, STREET),
        build_key(ADD1, COMMA, ADD3, drop="'./"),
        sale=[SAON_HAS_APARTMENT],
    ),
    _rule(
        170,
        153,
        build_key(STRIPPED_APARTMENT_NO, COMMA, STRIPPED_PAON, STREET),
        build_key(ADD, drop="'./"),
        sale=[SAON_HAS_APARTMENT],
    ),
    _rule(
        171,
        154,
        build_key(PAON_TAIL, SAON, PAON_HEAD, STREET, drop=","),
        build_key(ADD, drop=","),
        sale=[SAON_HAS_APARTMENT, SALE_IS_FLAT, TWO_PART_PAON],
    ),
    _rule(
        172,
        155,
        build_key(
            SAON, COMMA, substring_after(STRIPPED_PAON.sql, ","), COMMA, STRIPPED_STREET
        ),
        build_key(ADD, drop="'./"),
        sale=[SAON_HAS_APARTMENT],
    ),
    _rule(
        173,
        156,
        build_key(
            STRIPPED_SAON_AS_FLAT,
            COMMA,
            substring_after(STRIPPED_PAON.sql, ","),
            COMMA,
            STRIPPED_STREET,
        ),
        build_key(ADD1, COMMA, ADD2, drop="'./"),
        sale=[SAON_HAS_APARTMENT],
    ),
    _rule(
        174,
        157,
        build_key(STRIPPED_APARTMENT_NO, COMMA, STRIPPED_PAON, COMMA, STRIPPED_STREET),
        build_key(ADD, drop="'./"),
        sale=[SAON_HAS_APARTMENT, SALE_IS_FLAT],
    ),
    _rule(
        175,
        158,
        build_key(STRIPPED_APARTMENT_NO, COMMA, STRIPPED_PAON, COMMA, STRIPPED_STREET),
        build_key(ADD1, COMMA, ADD2, drop="'./"),
        sale=[SAON_HAS_APARTMENT, SALE_IS_FLAT],
    ),
    _rule(
        176,
        159,
        build_key(STRIPPED_APARTMENT_NO, COMMA, STRIPPED_PAON, COMMA, STRIPPED_STREET),
        build_key(first_number(ADD1), COMMA, ADD2, drop="'./"),
        sale=[SAON_HAS_APARTMENT, SALE_IS_FLAT],
        certificate=[NO_LETTERED_NUMBER],
    ),
    _rule(
        177,
        160,
        build_key(
            Field(replace_literal(SAON, "APARTMENT ", "UNIT "), "/"),
            STRIPPED_PAON,
            COMMA,
            STRIPPED_STREET,
        ),
        build_key(ADD, drop="'./"),
        sale=[SAON_HAS_APARTMENT, SALE_IS_FLAT],
    ),
    _rule(
        178,
        161,
        build_key(STRIPPED_PAON, STRIPPED_APARTMENT_NO, STRIPPED_STREET),
        build_key(ADD1, drop="'./"),
        sale=[
            SAON_HAS_APARTMENT,
            SALE_IS_FLAT,
            matches_regex(SAON, f"APARTMENT{SPACE}[A-Z]"),
        ],
    ),
    _rule(
        179,
        162,
        build_key(STRIPPED_APARTMENT_NO, STRIPPED_PAON, COMMA, STRIPPED_STREET),
        build_key(ADD1, COMMA, ADD3, drop="'./"),
        sale=[SAON_HAS_APARTMENT, SALE_IS_FLAT],
        certificate=[CERTIFICATE_IS_FLAT],
    ),
    _rule(
        180,
        163,
        build_key(SAON, PAON_TAIL, PAON_HEAD, STREET, drop=","),
        build_key(ADD, drop="',"),
        sale=[SAON_HAS_APARTMENT, TWO_PART_PAON],
    ),
    _rule(
        181,
        164,
        build_key(STRIPPED_SAON_AS_FLAT, COMMA, STRIPPED_PAON, STRIPPED_STREET),
        build_key(ADD1, COMMA, ADD2, drop="'./"),
        sale=[SAON_HAS_APARTMENT, SALE_IS_FLAT],
    ),
    _rule(
        182,
        165,
        build_key(APARTMENT_NO, COMMA, STREET),
        build_key(ADD, drop="'./"),
        sale=[SAON_HAS_APARTMENT, SALE_IS_FLAT],
        certificate=[CERTIFICATE_IS_FLAT],
    ),
    _rule(
        183,
        166,
        build_key(SAON_AS_FLAT, COMMA, PAON, STREET),
        build_key(ADD),
        sale=[SAON_HAS_APARTMENT],
    ),
    _rule(
        184,
        167,
        build_key(APARTMENT_NO, PAON, COMMA, LOCALITY),
        build_key(ADD),
        sale=[SAON_HAS_APARTMENT, SALE_IS_FLAT],
        certificate=[CERTIFICATE_IS_FLAT],
    ),
    _rule(
        185,
        168,
        build_key(SAON_AS_FLAT, COMMA, PAON),
        build_key(ADD1, COMMA, ADD2),
        sale=[SAON_HAS_APARTMENT],
    ),
    _rule(
        186,
        169,
        build_key(SAON_AS_FLAT, PAON_HEAD, COMMA, STREET),
        build_key(ADD1, COMMA, ADD2),
        sale=[SAON_HAS_APARTMENT, SALE_IS_FLAT],
    ),
    _rule(
        187,
        170,
        build_key(APARTMENT_NO, PAON, COMMA, STREET),
        build_key(ADD1, COMMA, ADD2),
        sale=[SAON_HAS_APARTMENT, SALE_IS_HOUSE],
        certificate=[CERTIFICATE_IS_HOUSE],
    ),
    _rule(
        188,
        171,
        build_key(SAON_AS_FLAT, PAON),
        build_key(ADD1),
        sale=[SAON_HAS_APARTMENT, SALE_IS_FLAT],
    ),
    _rule(
        189,
        172,
        build_key(STRIPPED_SAON_AS_FLAT, STRIPPED_PAON, STRIPPED_STREET, drop=","),
        build_key(ADD1, ADD2, drop=","),
        sale=[SAON_HAS_APARTMENT, SALE_IS_FLAT],
    ),
    _rule(
        190,
        173,
        build_key(
            before(PAON, " "), SAON, substring_after(PAON, " "), STREET, drop=","
        ),
        build_key(ADD, drop=","),
        sale=[SAON_HAS_APARTMENT, SALE_IS_FLAT],
    ),
    _rule(
        191,
        174,
        build_key(APARTMENT_NO, COMMA, PAON_TAIL, COMMA, STREET),
        build_key(ADD1, COMMA, ADD2),
        sale=[SAON_HAS_APARTMENT, SALE_IS_FLAT, TWO_PART_PAON],
        certificate=[CERTIFICATE_IS_FLAT],
    ),
    _rule(
        192,
        175,
        build_key(APARTMENT_NO, PAON, COMMA, STREET),
        build_key(ADD1, COMMA, ADD2_TAIL),
        sale=[SAON_HAS_APARTMENT],
        certificate=[contains_literal(ADD2, ","), has_number_range(ADD2)],
    ),
    _rule(
        193,
        176,
        build_key(STRIPPED_SAON, STRIPPED_PAON, COMMA, STRIPPED_STREET),
        build_key(ADD1_HEAD, ADD2),
    ),
    _rule(
        194,
        177,
        build_key(FLAT, SAON, PAON, STREET, drop=","),
        build_key(
            FLAT, before(replace_literal(ADD1, "FLAT ", ""), " "), ADD2, drop=","
        ),
        sale=[
            SALE_IS_FLAT,
            starts_with_digit(SAON),
            negate(contains_literal(PAON, ",")),
        ],
        certificate=[contains_literal(ADD1, "FLAT "), CERTIFICATE_IS_FLAT],
    ),
    _rule(
        195,
        178,
        build_key(PAON, FLAT_NO, STREET, drop=","),
        build_key(ADD, drop=","),
        sale=[ends_in_flat_letter(SAON), starts_with_digit(PAON)],
        certificate=[CERTIFICATE_IS_FLAT],
    ),
    _rule(
        196,
        179,
        build_key(SAON, COMMA, PAON, COMMA, STREET),
        build_key(ADD1, COMMA, substring_after(ADD2, " "), COMMA, ADD3),
        certificate=[CERTIFICATE_IS_FLAT],
    ),
    _rule(
        197, 180, build_key(SAON, COMMA, STREET), build_key(ADD), sale=[SALE_IS_HOUSE]
    ),
    _rule(198, 181, build_key(SAON, COMMA, STREET, COMMA, LOCALITY), build_key(ADD)),
    _rule(
        199,
        182,
        build_key(Text("UNIT"), SAON, PAON, COMMA, STREET),
        build_key(ADD),
        sale=[starts_with_digit(SAON)],
    ),
    _rule(
        200,
        183,
        build_key(FLAT, SAON, PAON, COMMA, STREET),
        build_key(Field(ADD1, "/"), COMMA, ADD2),
        sale=[SALE_IS_FLAT],
    ),
    _rule(
        201,
        184,
        build_key(FLAT, SAON, PAON),
        build_key(ADD1),
        sale=[SALE_IS_FLAT, starts_with_digit(SAON)],
        certificate=[CERTIFICATE_IS_FLAT],
    ),
    _rule(
        202,
        185,
        build_key(SAON, PAON),
        build_key(FLAT, ADD),
        sale=[SALE_IS_FLAT],
        certificate=[CERTIFICATE_IS_FLAT],
    ),
    _rule(
        203,
        186,
        build_key(SAON, PAON),
        build_key(FLAT, ADD1),
        sale=[SALE_IS_FLAT],
        certificate=[CERTIFICATE_IS_FLAT],
    ),
    _rule(
        204,
        187,
        build_key(SAON, PAON, STREET),
        build_key(FLAT, ADD),
        sale=[SALE_IS_FLAT, equals(SAON, "FLAT")],
        certificate=[CERTIFICATE_IS_FLAT],
    ),
    _rule(
        205,
        188,
        build_key(SAON_AS_APARTMENT, COMMA, PAON_TAIL, STREET),
        build_key(ADD),
        sale=[SALE_IS_FLAT, TWO_PART_PAON],
    ),
    _rule(
        206,
        189,
        build_key(SAON_AS_APARTMENT, COMMA, PAON_TAIL, STREET),
        build_key(ADD1, COMMA, ADD2),
        sale=[SALE_IS_FLAT, TWO_PART_PAON],
    ),
    _rule(
        207,
        190,
        build_key(replace_literal(SAON, "LOFT ", "FLAT "), PAON, COMMA, STREET),
        build_key(ADD),
        sale=[matches_regex(SAON, f"LOFT{SPACE}")],
    ),
    _rule(
        208,
        191,
        build_key(SAON, PAON, COMMA, STREET),
        build_key(FLAT, ADD),
        sale=[SALE_IS_FLAT, IS_NAMED_BUILDING],
        certificate=[CERTIFICATE_IS_FLAT],
    ),
    _rule(
        209,
        192,
        build_key(PAON, COMMA, LOCALITY),
        build_key(ADD1, COMMA, ADD2),
        sale=[starts_with_digit(PAON), NO_STREET],
    ),
    _rule(
        210,
        193,
        build_key(SAON, COMMA, PAON, COMMA, STREET),
        build_key(replace_literal(ADD, "APARTMENT ", "")),
        sale=[SALE_IS_FLAT],
    ),
    _rule(
        211,
        194,
        build_key(SAON, PAON_HEAD, STREET, drop=","),
        build_key(FLAT, ADD, drop=","),
        sale=[SALE_IS_FLAT, IS_NAMED_BUILDING],
        certificate=[CERTIFICATE_IS_FLAT],
    ),
    _rule(
        212,
        195,
        build_key(SAON, PAON, drop=","),
        build_key(FLAT, ADD, drop=","),
        sale=[SALE_IS_FLAT],
    ),
    _rule(
        213,
        196,
        build_key(SAON, PAON, STREET, drop=","),
        build_key(APARTMENT, before(ADD1, " "), ADD2, drop=","),
        sale=[SALE_IS_FLAT, SAON_HAS_APARTMENT],
        certificate=[CERTIFICATE_IS_FLAT],
    ),
    _rule(
        214,
        197,
        build_key(SAON, Field(PAON, ","), STREET),
        build_key(ADD1, COMMA, ADD2),
        sale=[SALE_IS_FLAT],
    ),
    _rule(
        215,
        198,
        build_key(SAON, PAON_HEAD, STREET, drop=","),
        build_key(ADD1, ADD2_TAIL, drop=","),
        sale=[SALE_IS_FLAT, IS_NAMED_BUILDING, has_number_range(PAON_TAIL)],
    ),
    _rule(
        216,
        198,
        build_key(SAON, PAON_HEAD, STREET, drop=","),
        build_key(ADD1, ADD2_TAIL, drop=","),
        sale=[SALE_IS_FLAT, IS_NAMED_BUILDING],
        certificate=[has_number_range(ADD2_HEAD)],
    ),
    _rule(
        217,
        199,
        build_key(FLAT, SAON, PAON, STREET, drop=","),
        build_key(ADD1, ADD2, drop=".,"),
        sale=[SALE_IS_FLAT],
    ),
    _rule(
        218,
        200,
        build_key(FLAT, SAON, PAON, STREET, drop=","),
        build_key(ADD1, ADD2, drop="'./,"),
        sale=[SALE_IS_FLAT],
    ),
    _rule(
        219,
        201,
        build_key(SAON, STREET, drop=","),
        build_key(ADD1, drop=","),
        sale=[SALE_IS_FLAT],
        certificate=[CERTIFICATE_IS_FLAT],
    ),
    _rule(
        220,
        202,
        build_key(SAON, COMMA, PAON, COMMA, STREET),
        build_key(
            FLAT,
            Field(before(replace_literal(ADD1, "FLAT ", ""), " "), ","),
            COMMA,
            ADD2,
        ),
        sale=[SALE_IS_FLAT, contains_literal(PAON, " - "), starts_with_digit(PAON)],
        certificate=[
            contains_literal(ADD, "-"),
            contains_literal(ADD1, "FLAT "),
            CERTIFICATE_IS_FLAT,
        ],
    ),
    _rule(
        221,
        203,
        build_key(SAON, COMMA, PAON_TAIL, COMMA, STREET),
        build_key(ADD),
        sale=[SALE_IS_FLAT, contains_literal(PAON, " - "), TWO_PART_PAON],
        certificate=[contains_literal(ADD, "-")],
    ),
    _rule(
        222,
        204,
        build_key(SAON, STREET, drop=","),
        build_key(ADD1, ADD2_TAIL, drop=","),
        sale=[SALE_IS_FLAT],
        certificate=[starts_with_digit(ADD), CERTIFICATE_IS_FLAT],
    ),
    _rule(
        223,
        205,
        build_key(FLAT, SAON, PAON_HEAD, STREET, drop=","),
        build_key(ADD, drop=","),
        sale=[SALE_IS_FLAT, starts_with_digit(SAON), TWO_PART_PAON],
        certificate=[CERTIFICATE_IS_FLAT],
    ),
    _rule(
        224,
        206,
        build_key(FLAT_NO, PAON, STREET),
        build_key(ADD1, COMMA, ADD2),
        sale=[SALE_IS_FLAT, SAON_HAS_FLAT],
        certificate=[CERTIFICATE_IS_FLAT],
    ),
    _rule(
        225,
        207,
        build_key(SAON, PAON_HEAD, COMMA, STREET),
        build_key(ADD1, COMMA, ADD2_TAIL),
        sale=[SALE_IS_FLAT, TWO_PART_PAON, contains_literal(PAON, "-")],
    ),
    _rule(
        226,
        208,
        build_key(FLAT, SAON, COMMA, PAON),
        build_key(ADD),
        sale=[SALE_IS_FLAT, starts_with_digit(SAON)],
    ),
    _rule(
        227,
        209,
        build_key(SAON, Text(", "), PAON, keep_spaces=True),
        build_key(ADD1, keep_spaces=True),
    ),
    _rule(
        228,
        210,
        build_key(SAON, STREET),
        build_key(ADD, drop="'./"),
        sale=[SALE_IS_FLAT],
    ),
    _rule(
        229,
        211,
        build_key(FLAT, SAON, COMMA, PAON),
        build_key(ADD1, COMMA, ADD2),
        sale=[SALE_IS_FLAT],
    ),
    _rule(
        230,
        212,
        build_key(FLAT, SAON, COMMA, PAON, COMMA, STREET),
        build_key(ADD1, COMMA, ADD2_TAIL),
        sale=[SALE_IS_FLAT],
    ),
    _rule(
        231,
        213,
        build_key(SAON, COMMA, STREET),
        build_key(ADD1, COMMA, substring_after(ADD2, " ")),
        sale=[
            SALE_IS_FLAT,
            IS_NAMED_BUILDING,
            negate(contains_literal(PAON, ",")),
            negate(has_digit(PAON)),
        ],
        certificate=[HAS_UNIFORM_SECOND_LINE],
    ),
    _rule(232, 214, build_key(PAON, SAON, COMMA, STREET), build_key(ADD)),
    _rule(
        233,
        215,
        build_key(SAON, COMMA, PAON_HEAD),
        build_key(ADD1, COMMA, ADD2),
        sale=[SALE_IS_FLAT, contains_literal(PAON, "-"), TWO_PART_PAON],
    ),
    _rule(
        234,
        216,
        build_key(SAON_AS_APARTMENT, COMMA, PAON),
        build_key(ADD1, COMMA, ADD2),
        sale=[SALE_IS_FLAT],
    ),
    _rule(
        235,
        217,
        build_key(PAON, COMMA, SAON, COMMA, STREET),
        build_key(ADD1, COMMA, ADD2),
        sale=[SALE_IS_FLAT],
    ),
    _rule(
        236,
        218,
        build_key(FLAT, SAON, PAON_HEAD, COMMA, STREET),
        build_key(ADD1, COMMA, ADD2),
        sale=[SALE_IS_FLAT, starts_with_digit(SAON), TWO_PART_PAON],
    ),
    _rule(
        237,
        219,
        build_key(APARTMENT, SAON, PAON),
        build_key(ADD1, ADD2),
        sale=[SALE_IS_FLAT, starts_with_digit(SAON)],
    ),
    _rule(
        238,
        220,
        build_key(SAON_AS_FLAT, COMMA, PAON_TAIL, COMMA, STREET),
        build_key(ADD1, COMMA, ADD2),
        sale=[SAON_HAS_APARTMENT, SALE_IS_FLAT, TWO_PART_PAON],
    ),
    _rule(
        239,
        221,
        build_key(SAON, COMMA, STREET),
        build_key(ADD, drop="./"),
        sale=[SALE_IS_FLAT, negate(has_digit(PAON))],
        certificate=[CERTIFICATE_IS_FLAT],
    ),
    _rule(
        240,
        222,
        build_key(APARTMENT, SAON, COMMA, PAON_TAIL, STREET),
        build_key(ADD, drop="'."),
        sale=[SALE_IS_FLAT, starts_with_digit(SAON), TWO_PART_PAON],
    ),
    _rule(241, 223, build_key(SAON, PAON, COMMA, STREET), build_key(ADD)),
    _rule(
        242,
        224,
        build_key(APARTMENT_NO, Text(" "), PAON, Text(", "), STREET, keep_spaces=True),
        build_key(ADD, drop="'./", keep_spaces=True),
        sale=[SALE_IS_FLAT],
    ),
    _rule(
        243,
        225,
        build_key(APARTMENT, SAON, PAON, COMMA, STREET),
        build_key(ADD1, COMMA, ADD2_TAIL, drop="'"),
        sale=[SALE_IS_FLAT, starts_with_digit(SAON)],
        certificate=[contains_literal(ADD2, ",")],
    ),
    _rule(
        244,
        226,
        build_key(
            first_number(PAON_HEAD),
            SAON,
            replace_literal(PAON_HEAD, r"\d+", ""),
            COMMA,
            PAON_TAIL,
            COMMA,
            STREET,
        ),
        build_key(ADD),
        sale=[SALE_IS_FLAT, TWO_PART_PAON],
    ),
    _rule(
        245,
        227,
        build_key(SAON, COMMA, PAON_LAST, STREET),
        build_key(ADD1, COMMA, ADD2, drop="'./"),
        sale=[TWO_PART_PAON],
    ),
    _rule(
        246,
        228,
        build_key(STRIPPED_APARTMENT_NO, STRIPPED_PAON, STRIPPED_STREET),
        build_key(ADD, drop="'./"),
        sale=[SALE_IS_FLAT],
    ),
    _rule(
        247,
        229,
        build_key(STRIPPED_SAON, COMMA, STRIPPED_PAON),
        build_key(ADD1, COMMA, ADD2, drop="'./"),
    ),
    _rule(
        248,
        230,
        build_key(STRIPPED_SAON_AS_FLAT, COMMA, STRIPPED_PAON, COMMA, STRIPPED_STREET),
        build_key(ADD, drop="'./"),
    ),
    _rule(
        249,
        231,
        build_key(STRIPPED_FLAT_NO, STRIPPED_PAON, COMMA, STRIPPED_STREET),
        build_key(ADD, drop="'./"),
        sale=[SALE_IS_FLAT, IS_NAMED_BUILDING],
        certificate=[negate(has_number_range(ADD)), CERTIFICATE_IS_FLAT],
    ),
    _rule(
        250,
        232,
        build_key(STRIPPED_SAON_AS_FLAT, STRIPPED_PAON, COMMA, STRIPPED_STREET),
        build_key(ADD, drop="-./"),
        sale=[SALE_IS_FLAT],
    ),
    _rule(
        251,
        233,
        build_key(STRIPPED_SAON, STRIPPED_PAON, COMMA, STRIPPED_LOCALITY),
        build_key(ADD, drop="-./"),
    ),
)

STANDARD_RULES = (
    GENERAL_RULES + WITHOUT_UNIT_RULES + HOUSE_RULES + FLAT_RULES + UNIT_RULES
)

FIRST_TIER_RULES = tuple(rule for rule in GENERAL_RULES if rule.tier == 1)
FIRST_CORRECTED_RULE = UNIT_RULES[0].number

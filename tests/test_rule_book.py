"""Snapshot test of every rule's tier, match keys and guard conditions, to catch unintended rule changes.

``rule_checksums.txt`` has one line per rule: its number, its tier and, for each side, a checksum of the expected keys
for the records below. The expected keys were computed in pure Python, independently of the library.
"""

import itertools
import json
import zlib
from pathlib import Path

import pyarrow as pa

from doorplate.operators.rule_keys import with_keys
from doorplate.rules.book import STANDARD_RULES
from tests.support import rows

CHECKSUMS_PATH = Path(__file__).with_name("rule_checksums.txt")


def cartesian_product(**choices):
    return [
        dict(zip(choices, values)) for values in itertools.product(*choices.values())
    ]


# Synthetic strings covering every punctuation character the rules strip and every format the guard conditions check.
PUNCTUATED_TEXT = "O'A.K-E/N X"
SALES = cartesian_product(
    postcode=["SE5 7QS"],
    saon=[
        "",
        "FLAT",
        "APARTMENT",
        "FLAT A",
        f"APARTMENT A, {PUNCTUATED_TEXT}",
        f"2 LOFT FLAT {PUNCTUATED_TEXT}, 3",
        f"ANNEXE, {PUNCTUATED_TEXT}",
    ],
    paon=[
        PUNCTUATED_TEXT,
        f"12A {PUNCTUATED_TEXT}",
        "12 O'A.K/N, X",
        f"5 - 9 FLAT {PUNCTUATED_TEXT}, 7",
        f"{PUNCTUATED_TEXT}, 5-9, {PUNCTUATED_TEXT}",
        "FLO.OR, 2",
        "",
    ],
    street=["", f"S{PUNCTUATED_TEXT}, FLAT"],
    locality=[f"L{PUNCTUATED_TEXT}, Y"],
    propertytype=["F", "D"],
    registered_with_unit=[True, False],
)
CERTIFICATES = cartesian_product(
    add=[
        "",
        f"1, 2-3 UNIT APARTMENT {PUNCTUATED_TEXT}",
        f"F{PUNCTUATED_TEXT}, UNIT APARTMENT {PUNCTUATED_TEXT}",
    ],
    add1=[
        "",
        f"{PUNCTUATED_TEXT}, FLAT A",
        f"FLAT NO -1.5B A{PUNCTUATED_TEXT}, B{PUNCTUATED_TEXT}, C D ",
        f"7{PUNCTUATED_TEXT}X,{PUNCTUATED_TEXT}X",
        "-1.5",
    ],
    add2=[
        "",
        f"5-9{PUNCTUATED_TEXT}, D{PUNCTUATED_TEXT}, E",
        f"G{PUNCTUATED_TEXT}, H{PUNCTUATED_TEXT}",
    ],
    add3=[PUNCTUATED_TEXT, f"T{PUNCTUATED_TEXT}, U"],
    respelled_add1=[None, f"FLAT G01, UNIT {PUNCTUATED_TEXT}"],
    propertytype=["Maisonette", "House"],
    one_second_line=[True, False],
)


def checksum_line(rule, sale_keys, certificate_keys):
    checksums = (
        f"{zlib.crc32(json.dumps(keys).encode()):08x}"
        for keys in (sale_keys, certificate_keys)
    )
    return " ".join([str(rule.number), str(rule.tier), *checksums])


def test_rule_keys_match_snapshot_checksums(spark):
    def compute_keys_by_rule(records, sides):
        df = spark.createDataFrame(
            pa.Table.from_pylist(
                [record | {"n": n} for n, record in enumerate(records)]
            )
        )
        return zip(*(keys for _, keys in rows(with_keys(df, sides, ["n"]))))

    sale_keys = compute_keys_by_rule(SALES, (rule.sale_side for rule in STANDARD_RULES))
    certificate_keys = compute_keys_by_rule(
        CERTIFICATES, (rule.certificate_side for rule in STANDARD_RULES)
    )
    assert (
        list(map(checksum_line, STANDARD_RULES, sale_keys, certificate_keys))
        == CHECKSUMS_PATH.read_text().splitlines()
    )

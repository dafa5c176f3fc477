"""Generate small, deliberately dirty test tables. All addresses, prices and review labels are synthetic.

A few distinct values are combined in many ways, so that keys collide, dates tie and most rules produce matches.
"""

import csv
import datetime as dt
import io
import random

from doorplate.sources.tables import CERTIFICATE_FIELDS, SALE_FIELDS
from tests.support import (
    certificate,
    make_correction,
    date_at_offset,
    midnight_at_offset,
    make_sale,
)

POSTCODES = [f"ZZ{number} 1AA" for number in range(1, 60)] + [
    "SE5 7QS",
    "zz1 1aa",
    "ZZ1(1AA",
    "",
    None,
]
UNITS = [None] * 7 + [
    "",
    " ",
    "2",
    "2/1",
    "٣",
    "A",
    "FLAT",
    "APARTMENT",
    "FLAT 2",
    "FLAT A",
    "FLAT B",
    "LOFT 2",
]
UNITS += [
    "APARTMENT 2",
    "APARTMENT 2",
    "APARTMENT A",
    "APARTMENT 2/1",
    "UNIT 2",
    "THE ANNEXE",
    "FLAT (2)",
    "TOP FLOOR",
]
BUILDINGS = [
    "12",
    "12",
    "12A",
    "1",
    "5 - 9",
    "G1",
    "OAK HOUSE",
    "OAK HOUSE, 12",
    "OAK HOUSE, 5-9",
    "OAK HOUSE, 5 - 9",
]
BUILDINGS += [
    "ST. ANN'S",
    "FLAT 2",
    "FLAT 2, 12",
    "3 CAFÉ MEWS, 12",
    "12\t",
    "A-1..5,",
    "𝟙",
    "",
    None,
]
STREETS = ["HIGH STREET"] * 4 + [
    "ST. JOHN'S ROAD",
    "PEN-Y-BRYN",
    "TŶ LANE",
    'THE "OLD" WAY',
    "",
    None,
]
DAYS = [-400, -366, -365, -6, -5, -5, -4, -1, 0, 0, 1, 4, 5, 365, 730, 1700]
AREAS = [
    60.0,
    60.0,
    60.0,
    66.0,
    70.0,
    70.0,
    10.0,
    9.5,
    1000.0,
    1200.0,
    0.0,
    -1.0,
    float("nan"),
    None,
]
ROOMS = [3.0, 3.0, 3.0, 4.0, 4.0, 0.0, 21.0, float("nan"), None]

# Edge cases that random generation would rarely produce.
EDGE_CASE_SALES = [
    make_sale("swapped", postcode="ZY1 1AA", paon="ELM COURT, 7"),
    make_sale(
        "lettered",
        postcode="ZY1 1AA",
        saon="FLAT C",
        paon="9",
        street="TŶ LANE",
        property_type="F",
    ),
    make_sale(
        "nameless",
        postcode="ZY2 1AA",
        saon="FLAT 3",
        paon="ELM COURT",
        property_type="F",
    ),
    make_sale("no commas", postcode="ZY3 1AA"),
]
EDGE_CASE_CERTIFICATES = [
    certificate(30_001, "7, Elm Court", "Elsewhere", postcode="ZY1 1AA"),
    certificate(30_002, "9c Tŷ Lane", postcode="ZY1 1AA", property_type="Maisonette"),
    certificate(30_003, "9c,  Ty Lâne", postcode="ZY1 1AA"),
    certificate(30_004, "11 Ty Lâne", postcode="ZY1 1AA"),
    certificate(30_005, "Flat 3", "40 High Street", postcode="ZY2 1AA"),
    certificate(30_006, "12 High Street", postcode="ZY3 1AA"),
]


def tables(seed=7):
    rng = random.Random(seed)
    addresses = [_generate_address(rng) for _ in range(700)]
    sales = _generate_sales(rng, addresses)
    certificates = _generate_certificates(rng, addresses)
    return {
        "price_paid": sales + EDGE_CASE_SALES,
        "certificates": certificates + EDGE_CASE_CERTIFICATES,
        "price_paid_csv": _generate_sale_lines(rng, sales[:600]),
        "certificate_csv": _generate_certificate_lines(rng, certificates[:900]),
        "price_paid_updates": _generate_updates(rng, sales),
        "certificate_archive": _generate_archive(rng, certificates),
        "address_dictionary": _generate_dictionary(rng),
        "address_corrections": _generate_corrections(rng),
        "postcode_directory": _generate_postcode_directory(rng),
        "reviewed_pairs": _generate_reviews(rng, sales, certificates),
        "reviewed_searches": _generate_reviews(rng, sales, certificates),
        "match_rules": _build_rules(),
    }


def _generate_address(rng):
    return {
        "postcode": rng.choice(POSTCODES + POSTCODES[:1] * 25),
        "saon": rng.choice(UNITS),
        "paon": rng.choice(BUILDINGS),
        "street": rng.choice(STREETS),
        "locality": rng.choice([None, "", "UPTON", "ST. IVES"]),
        "property_type": rng.choice("FFFDT"),
        "district": rng.choice(["NORTH", "SOUTH", "", None]),
        "county": rng.choice(["MIDSHIRE", "MIDSHIRE", "NA", None]),
    }


def _generate_sales(rng, addresses):
    edge_cases = [
        {"property_type": "O"},
        {"property_type": None},
        {"category_type": "B"},
        {"category_type": None},
        {"date_of_transfer": None},
        {"date_of_transfer": dt.datetime(2026, 4, 1)},
        {"date_of_transfer": dt.datetime(2026, 3, 31, 23, 59)},
        {"price": 0},
        {"price": None},
        {"price": 2**31 - 1},
        {"price": -5},
        {"old_new": None, "duration": None, "record_status": "D"},
    ]
    records = []
    for address in rng.choices(addresses, k=1300):
        fields = address | {
            "price": rng.randrange(100, 130) * 1000,
            "date_of_transfer": midnight_at_offset(rng.choice(DAYS)),
        }
        records += [
            fields | (rng.choice(edge_cases) if rng.random() < 0.15 else {})
        ] * rng.choice([1] * 12 + [2, 3])
    return [
        make_sale(f"{{{rng.choice('AaÉ')}{index}}}", **fields)
        for index, fields in enumerate(records)
    ]


def generate_address_lines(rng, address):
    """Return the address as randomly formatted lines, simulating how different assessors might enter it."""
    unit, building, street, locality = (
        address[name] or "" for name in ("saon", "paon", "street", "locality")
    )
    unit_id = unit.split(" ")[-1]
    unit = rng.choice(
        [
            unit,
            unit,
            unit,
            unit_id,
            f"FLAT {unit_id}",
            f"APARTMENT {unit_id}",
            f"UNIT {unit_id}",
        ]
    ).strip()
    name, _, number = building.partition(", ")
    building = rng.choice(
        [[building]] * 4
        + [[name, number], [number, name], [name], [number], [f"THE {name}"]]
    )
    parts = [unit, *building] if rng.random() < 0.9 else [*building, unit]
    parts += rng.choice(
        [[street]] * 5 + [[street, locality], [locality], [], ["MILL YARD", street]]
    )
    text = "".join(
        part + rng.choice([" ", " ", ", ", "|", "|"]) for part in parts if part
    ).rstrip(" ,|")
    old, new = rng.choice(
        [("", "")] * 6
        + [("'", ""), (".", ""), ("-", " "), ("HIGH", "HIHG"), ("STREET", "ST.")]
    )
    return [line.replace("|", ", ") for line in text.replace(old, new).split("|", 2)]


def _generate_certificates(rng, addresses):
    records = []
    for address in rng.choices(addresses, k=750):
        lines = generate_address_lines(rng, address)
        true_type = "Flat" if address["property_type"] == "F" else "House"
        for _ in range(rng.choice([1, 1, 2, 3, 6])):
            inspection_offset = rng.choice([-400, -5, -5, -5, 0, 5, 5, 1690, None])
            record = certificate(
                None,
                *lines,
                postcode=address["postcode"],
                property_type=rng.choice([true_type] * 5 + ["Maisonette", None]),
                inspection_date=date_at_offset(inspection_offset),
                lodgement_date=date_at_offset(
                    rng.choice([-4, -4, -4, 4, 4, 6, 1700, None])
                ),
                total_floor_area=rng.choice(AREAS),
                number_habitable_rooms=rng.choice(ROOMS),
                energy_rating=rng.choice(["A", "C", "G", "c", "INVALID", None]),
            )
            variants = [
                {},
                {"address": f" {record['address'].lower()}\t"},
                {"address": f"({record['address']})"},
            ]
            variants.append({"address": None})
            records += [record] + [
                record | variant for variant in variants if rng.random() < 0.04
            ]
    ids = rng.sample(range(-50, 20_000), len(records))
    certificates = [
        record | {"certificate_id": certificate_id}
        for record, certificate_id in zip(records, ids)
    ]
    return certificates + certificates[:20]


def _format_csv_line(rng, values):
    null_value = rng.choice(["", "NA"])
    padding = rng.choice(["", "", " \t"])
    fields = [
        null_value if value is None else f"{padding}{value}{padding}"
        for value in values
    ]
    buffer = io.StringIO()
    csv.writer(
        buffer,
        quoting=rng.choice([csv.QUOTE_ALL, csv.QUOTE_MINIMAL]),
        lineterminator="",
    ).writerow(fields)
    return buffer.getvalue()


def _generate_sale_lines(rng, sales):
    edge_cases = [
        {"price": price} for price in ("+7", "1e5", "12.0", "2147483648", "£9", "٣")
    ]
    dates = (
        "2020-06-15",
        "2020-06-15 10:30",
        "2021-02-29",
        "2020-6-1",
        "2020-06-15 25:00",
        "2020-06-15T10:30",
    )
    edge_cases += [{"date_of_transfer": date} for date in dates] + [
        {"transaction_uid": "#1", "street": "A\\"}
    ]
    lines = [
        "",
        " ",
        ",,,,,,,,,,,,,,,",
        ",,,,,,,,,,,,,,,,",
        'x,1, "2020-06-15" , "A, B" ',
    ]
    for record in sales:
        values = [
            (record | rng.choice(edge_cases + [{}] * 60))[name] for name in SALE_FIELDS
        ]
        lines.append(
            _format_csv_line(
                rng,
                rng.choice(
                    [values] * 20 + [values[:15], values[:4], [*values, "extra"]]
                ),
            )
        )
    rows = [
        {"line_id": 3 * index, "line_text": line}
        for index, line in enumerate(lines + lines[20:30])
    ]
    return rng.sample(rows, len(rows))


def _generate_certificate_lines(rng, certificates):
    edge_cases = [
        {"total_floor_area": area} for area in ("62,5", "+62.5", "1e2", "Infinity")
    ]
    edge_cases += [
        {"inspection_date": date}
        for date in ("2020-02-30", "15/06/2020", "2020-06-15 00:00")
    ]
    edge_cases += [{"address2": "Na"}]
    names = [
        f"certificates-{year}.csv"
        for year in ("2012", "2013-001", "2014 a+b%20é", "2015.v2", "B", "a")
    ]
    names += [
        "certificates-2012.csv.bak",
        "Certificates-2016.csv",
        "old/certificates-2011.csv",
        "certificates-x/y.csv",
    ]
    header = ",".join(CERTIFICATE_FIELDS)
    files = {
        "certificates-rowless.csv": [header],
        "certificates-twice.csv": [header, header, ""],
        "certificates-late.csv": ["", header, "x"],
        "certificates-short.csv": [
            header.replace("address2", "Address2").replace(",postcode", ""),
            "x",
        ],
    }
    for file_index, name in enumerate(names):
        columns = rng.sample(
            [*CERTIFICATE_FIELDS, "energy_rating", "notes, if any", ""], 13
        )
        files[name] = [_format_csv_line(rng, columns)]
        for record in certificates[file_index::7] + certificates[:5]:
            modified_record = record | rng.choice(edge_cases + [{}] * 60)
            values = [modified_record.get(column) for column in columns]
            files[name].append(
                _format_csv_line(rng, rng.choice([values] * 30 + [values[:6], []]))
            )
    lines = sorted(
        (index, name, line)
        for name, content in files.items()
        for index, line in enumerate(content)
    )
    rows = [
        {"line_id": n, "file_name": name, "line_text": line}
        for n, (_, name, line) in enumerate(lines)
    ]
    return rng.sample(rows, len(rows))


def _generate_updates(rng, sales):
    records = []
    for update_id in range(400):
        original_sale = rng.choice(sales[:250])
        other_sale = rng.choice(sales)
        changes = [
            {},
            {"price": 1},
            {"category_type": "B"},
            {"transaction_uid": f"new {rng.randrange(30)}"},
        ]
        changes.append(
            other_sale | {"transaction_uid": original_sale["transaction_uid"]}
        )
        update_metadata = {
            "update_id": update_id,
            "published_at": dt.datetime(2026, rng.randrange(7, 10), 28),
            "record_status": rng.choice(["A", "C", "C", "D", "D", "d", None]),
        }
        records.append(original_sale | rng.choice(changes) | update_metadata)
    return rng.sample(records * 2, 600)


def _generate_archive(rng, certificates):
    records = []
    for index, record in enumerate(rng.choices(certificates[:150], k=250)):
        lodgement_date = rng.choice([record["lodgement_date"], date_at_offset(-4000)])
        archive_fields = {
            "archive_key": f"K{index}",
            "address1": rng.choice(
                [record["address1"], f" {record['address1']}.".lower(), ""]
            ),
            "lodged_at": lodgement_date
            and dt.datetime.combine(lodgement_date, dt.time(rng.choice([0, 23]))),
            "floor_area": float(index),
            "habitable_rooms": rng.choice([3, None]),
        }
        records.append(record | archive_fields)
    return records + records[:10]


def _generate_dictionary(rng):
    edits = [
        ("HIHG", "HIGH"),
        (" ST[.]$", "STREET "),
        ("OAK", "THE OAK"),
        ("", "X"),
        (None, "X"),
        ("^THE", None),
    ]
    edits += [("(LANE)", "$1\\")]
    postcodes = POSTCODES[:25] + POSTCODES[20:30] + [" ZZ31 1AA\t", "SE5 7QS", "", None]
    return [
        dict(
            zip(
                ("entry_id", "postcode", "add1", "street"),
                (100 - index, postcode, *rng.choice(edits)),
            )
        )
        for index, postcode in enumerate(postcodes)
    ]


def _generate_corrections(rng):
    edits = [
        ("HIHG", "HIGH"),
        ("HIGH", "HIHG"),
        ("ST[.]$", "STREET"),
        ("OAK", "THE OAK"),
        ("THE ", ""),
        (",", " "),
    ]
    edits += [
        ("APARTMENT", "FLAT"),
        ("^FLAT 2$", ""),
        ("", "X"),
        ("MILL YARD,? ?", ""),
        ("(UNIT)", "$1\\"),
    ]
    targets = ["add", "add", "add1", "add2", "add3", "saon", "paon", "street"]
    from_rules = [5, 120, 120, 120, 128, 200, 231, 232, 241, 242, 300]
    postcodes = POSTCODES[:1] * 3 + POSTCODES[15:45] + ["", "NOWHERE"]
    records = [
        make_correction(
            number,
            rng.choice(targets),
            *rng.choice(edits),
            rng.choice(from_rules),
            rng.choice(postcodes),
        )
        for number in rng.sample(range(1000), 300)
    ]
    return [
        *records,
        make_correction(1000, "add2", "^.+$", "OAK HIGH STREET", 231, "ZZ2 1AA"),
    ]


def _generate_postcode_directory(rng):
    return [
        {
            "postcode": postcode,
            "small_area": rng.choice([*"ABCDEFGH", None]),
            "easting": rng.choice(
                [-150, 0, 0, 100, 250, 251, 1900, 2050, 2**31 - 1, None]
            ),
            "northing": rng.choice([0, 0, 0, -1, 200, None]),
        }
        for postcode in POSTCODES[:50] + [""]
    ]


def _generate_reviews(rng, sales, certificates):
    pairs = [
        (sale["transaction_uid"], cert["certificate_id"])
        for sale in sales[:300]
        for cert in certificates
        if sale["postcode"] == cert["postcode"]
        and (sale["paon"] or "?") in (cert["address"] or "")
    ]
    return [
        {
            "review_id": review_id,
            "transaction_uid": uid,
            "certificate_id": certificate_id,
            "reviewed_on": dt.date(2026, rng.choice([10, 11]), 1),
            "same_dwelling": rng.choice([True, True, False, None]),
        }
        for review_id, (uid, certificate_id) in enumerate(
            [*rng.choices(pairs, k=3000), ("unknown", 1)]
        )
    ]


def _build_rules():
    columns = ["rule_id", "tier", "has_unit", "sale_is_flat", "certificate_is_flat"]
    columns += ["sale_key", "certificate_key", "swap_from", "swap_to", "drop_chars"]
    full_address_key = ["saon", "paon", "street"]
    rules = [
        (
            9,
            -1,
            None,
            None,
            None,
            ["saon", ",", "paon", ",", "street"],
            ["add"],
            "",
            "X",
            " ",
        ),
        (3, 2, None, None, None, full_address_key, ["add"], None, None, " ,"),
        (
            2,
            2,
            None,
            None,
            None,
            full_address_key,
            ["add1", None, "add2"],
            None,
            None,
            " ,.'-/’\\]^",
        ),
        (10**10, 2, True, True, True, full_address_key, ["add"], "FLAT ", None, " ,"),
        (
            4,
            7,
            True,
            None,
            None,
            full_address_key,
            ["add"],
            "APARTMENT ",
            "FLAT ",
            " ,",
        ),
        (
            5,
            7,
            False,
            False,
            False,
            ["paon_tail", "paon_head", "street"],
            ["add"],
            None,
            None,
            ", ",
        ),
        (6, 8, None, None, None, ["paon"], ["add1"], None, None, ""),
        (7, 9, False, True, False, [], ["add3"], None, None, ""),
        (
            8,
            9,
            None,
            None,
            None,
            ["${env:HOME}'\\", "add", "locality", "towncity"],
            ["saon"],
            None,
            None,
            "",
        ),
        (1, 11, None, None, None, full_address_key, ["add"], "2OAK", "2THEOAK", " ,"),
    ]
    return [dict(zip(columns, rule)) for rule in rules]

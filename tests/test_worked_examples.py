"""One small test case per job, with expected rows computed by hand from its intended behaviour. All data is synthetic."""

import datetime as dt
from concurrent.futures import ThreadPoolExecutor
from typing import NamedTuple

import pytest

from doorplate.catalogue import discover_jobs
from doorplate.sources.tables import SCHEMAS
from tests.support import (
    BASE_DATE,
    assert_same_rows,
    certificate,
    date_at_offset,
    midnight_at_offset,
    make_sale,
    write_tables,
)

DEFAULT_POSTCODE = "ZZ1 1AA"


class Case(NamedTuple):
    tables: dict
    expected: list
    columns: str = "*"
    where: str = "true"


def make_input_tables(sales=(), certificates=(), **others):
    return {"price_paid": sales, "certificates": certificates, **others}


def make_home(price_per_sqm, area=100.0, rooms=4.0, rating=None, **sale_fields):
    cert_fields = {
        "total_floor_area": area,
        "number_habitable_rooms": rooms,
        "energy_rating": rating,
    }
    return {"price": int(price_per_sqm * area), **sale_fields}, cert_fields | {
        "postcode": sale_fields.get("postcode", DEFAULT_POSTCODE)
    }


def make_street_tables(*homes, **others):
    """Build input tables for houses 0, 1, ... on one street, each with one sale and one certificate."""
    sales = [
        make_sale(str(n), paon=str(n), **sale_fields)
        for n, (sale_fields, _) in enumerate(homes)
    ]
    return make_input_tables(
        sales,
        [
            certificate(n, f"{n}, High Street", **cert_fields)
            for n, (_, cert_fields) in enumerate(homes)
        ],
        **others,
    )


def make_reviews(*labelled_pairs):
    columns = (
        "review_id",
        "reviewed_on",
        "transaction_uid",
        "certificate_id",
        "same_dwelling",
    )
    return [
        dict(zip(columns, (n, BASE_DATE, *pair)))
        for n, pair in enumerate(labelled_pairs)
    ]


def make_flat_sale(uid, saon, paon="OAK", **fields):
    return make_sale(uid, property_type="F", saon=saon, paon=paon, **fields)


CUSTOM_RULE_TABLES = make_input_tables(
    [make_sale("a"), make_sale("b", street="MILL LANE")],
    [certificate(1, "12", "High Street"), certificate(2, "12", "Oak Way")],
    match_rules=[
        {
            "rule_id": 1,
            "tier": 1,
            "sale_key": ["paon", "street"],
            "certificate_key": ["add"],
            "drop_chars": ", ",
        },
        {
            "rule_id": 2,
            "tier": 5,
            "sale_key": ["paon"],
            "certificate_key": ["add1"],
            "drop_chars": "",
        },
    ],
    reviewed_pairs=make_reviews(
        ("a", 1, True), ("a", 2, True), ("a", 2, False), ("b", 1, None), ("b", 2, True)
    ),
)
AREA_OUTLIER_TABLES = make_street_tables(
    make_home(2000, 50.0, 2.0), make_home(1000), make_home(50, 2000.0, None)
)
THREE_INSPECTIONS = [
    certificate(1),
    certificate(
        2, inspection_date=date_at_offset(5), lodgement_date=None, total_floor_area=90.0
    ),
    certificate(3, inspection_date=date_at_offset(-900), total_floor_area=60.0),
]
ARCHIVED_CERTIFICATE_FIELDS = {
    "postcode": DEFAULT_POSTCODE,
    "inspection_date": date_at_offset(-4000),
    "lodged_at": midnight_at_offset(-4000),
    "floor_area": 50.0,
}

CASES = {
    "certificate_case_variants": Case(
        make_input_tables(
            [],
            [
                certificate(1),
                certificate(2, "12, HIGH STREET"),
                certificate(3),
                certificate(4, "14"),
            ],
        ),
        [(1, 1, 2, DEFAULT_POSTCODE), (2, 1, 2, DEFAULT_POSTCODE)],
    ),
    "duplicate_sales": Case(
        make_input_tables(
            [
                make_sale("c"),
                make_sale("a"),
                make_sale("b"),
                make_sale("d", saon=""),
                make_sale("e", price=1),
            ]
        ),
        [("b", "a", 3), ("c", "a", 3)],
    ),
    "common_postcodes": Case(
        make_input_tables(
            [
                make_sale("a"),
                make_sale("b", postcode=None),
                make_sale("c", postcode="ZZ2"),
            ],
            [
                certificate(1),
                certificate(2, postcode=None),
                certificate(3, postcode="zz2"),
            ],
        ),
        [("",), (DEFAULT_POSTCODE,)],
    ),
    "postcode_blocks": Case(
        make_input_tables(
            [make_sale("a"), make_sale("b", price=1), make_sale("c", postcode="ZZ2")],
            [
                certificate(1),
                certificate(2, "12", "High Street"),
                certificate(3, postcode="ZZ3"),
            ],
        ),
        [
            (DEFAULT_POSTCODE, 2, 2, 4, "both", 2, False),
            ("ZZ2", 1, 0, 0, "sales_only", 0, False),
            ("ZZ3", 0, 1, 0, "certificates_only", 1, True),
        ],
    ),
    "sales_attrition": Case(
        make_input_tables(
            [
                *(make_sale(uid) for uid in "abc"),
                make_sale("d", property_type="O", category_type="B"),
                make_sale("e", category_type="B"),
                make_sale("f", date_of_transfer=None),
                make_sale("g", postcode=None),
                *(
                    make_sale(house_number, paon=house_number)
                    for house_number in ("14", "16", "18")
                ),
            ],
            [
                certificate(1),
                certificate(2, "14, High Street", total_floor_area=0.0),
                certificate(3, "14, High Street", total_floor_area=None),
                certificate(4, "16, High Street", total_floor_area=5.0),
            ],
        ),
        [
            (None, "date", 1),
            (2020, "duplicate", 2),
            *(
                (2020, outcome, 1)
                for outcome in (
                    "type",
                    "category",
                    "postcode",
                    "unlinked",
                    "no_choice",
                    "quality",
                    "kept",
                )
            ),
        ],
    ),
    "address_shape_counts": Case(
        make_input_tables(
            [make_flat_sale("a", "FLAT 2", "5-9, OAK", street=None)],
            [certificate(1, "Oak, Flat A", "5 - 9 High Street")],
        ),
        [
            *(
                ("sale", "F", shape, 1)
                for shape in ("any", "no_street", "comma", "hyphen", "numbered", "flat")
            ),
            *(
                ("certificate", "House", shape, 1)
                for shape in ("any", "comma", "numbered", "flat_letter")
            ),
        ],
    ),
    "sale_match_keys": Case(
        make_input_tables(
            [
                make_flat_sale(
                    "a", "1/2", "ST. A'S, 5", street="JO'S WAY", locality="ST. IVES"
                )
            ]
        ),
        [
            (
                *("a", DEFAULT_POSTCODE, "1/2ST.A'S,5,JO'SWAY", "1/2,ST.A'S,5JO'SWAY"),
                *("12STAS,5,JOSWAY", "12STAS,5,STIVES", "12STAS5JOSWAY", "5,ST.A'S"),
            )
        ],
    ),
    "parse_certificate_addresses": Case(
        make_input_tables([], [certificate(1, "Flat G01, K01", "Jo's-Way")]),
        [
            (
                1,
                DEFAULT_POSTCODE,
                "FLAT G1, K01",
                "G01",
                "01",
                "FLATG01K01JOSWAY",
                "FLATG01,K01,JOS-WAY",
            )
        ],
    ),
    "unit_designator_variants": Case(
        make_input_tables(
            [make_flat_sale("a", "FLAT 2"), make_flat_sale("b", "3"), make_sale("c")]
        ),
        [
            ("a", "flat_to_apartment", "APARTMENT 2"),
            ("a", "drop_flat", "2"),
            *(
                ("b", f"add_{designator.lower()}", f"{designator} 3")
                for designator in ("FLAT", "APARTMENT", "UNIT")
            ),
        ],
    ),
    "suggest_corrections": Case(
        make_input_tables(
            [make_sale("a")],
            map(
                certificate,
                range(3),
                ["12, Hihg Street", "14A Hihg Street", "16 High Stret"],
            ),
        ),
        [(DEFAULT_POSTCODE, "HIHG STREET", "HIGH STREET", 2, 2, False)],
    ),
    "link_by_rule_table": Case(
        CUSTOM_RULE_TABLES, [("a", 1, 1, 1), ("b", 1, 2, 5), ("b", 2, 2, 5)]
    ),
    "rule_ablation": Case(CUSTOM_RULE_TABLES, [(1, 1, 0, 1), (2, 2, 1, 0)]),
    "rule_precision_on_reviews": Case(
        CUSTOM_RULE_TABLES, [(1, 1, 1, 1.0, 0.5), (2, 3, 2, 2 / 3, 1.0)]
    ),
    "unmatched_sales": Case(
        make_input_tables(
            [
                make_sale("a"),
                make_sale("b", postcode=None),
                make_sale("c", postcode="ZZ2"),
                make_sale("d", paon="9"),
            ],
            [certificate(1)],
        ),
        [("b", "no_postcode"), ("c", "no_certificates"), ("d", "no_rule")],
        "transaction_uid, reason",
    ),
    "link_with_type_check": Case(
        make_input_tables(
            [make_sale("a"), make_flat_sale("b", "FLAT 2")],
            [
                certificate(1, "Unit 12, High Street"),
                certificate(2, "Unit 12, High Street", property_type="Flat"),
                certificate(3, "2 Oak, High Street", property_type="Maisonette"),
                certificate(4, "2 Oak, High Street", property_type=None),
            ],
        ),
        [
            ("a", 1, 67, True),
            ("a", 2, 67, False),
            ("b", 3, 140, True),
            ("b", 4, 140, False),
        ],
    ),
    "link_with_shape_check": Case(
        make_input_tables(
            [make_flat_sale("a", None, "123"), make_flat_sale("b", "APARTMENT 4")],
            [
                certificate(1, "Flat 123, High Street"),
                certificate(2, "Flat 1, 23 High Street"),
                certificate(3, "Flat 4", "Oak, High Street"),
                certificate(4, "Flat 4B", "Oak, High Street"),
            ],
        ),
        [
            ("a", 1, 113, True),
            ("a", 2, 113, False),
            ("b", 3, 176, True),
            ("b", 4, 176, False),
        ],
    ),
    "link_in_unambiguous_postcodes": Case(
        make_input_tables(
            [
                make_flat_sale("a", "FLAT 2"),
                make_flat_sale("b", "FLAT 2", postcode="ZZ2"),
                make_flat_sale("c", "FLAT 2", "OAK 1"),
            ],
            [
                certificate(1, "Flat 2", "7 High Street"),
                certificate(2, "Flat 2", "7 High Street", postcode="ZZ2"),
                certificate(3, postcode="ZZ2"),
            ],
        ),
        [("a", 1, DEFAULT_POSTCODE)],
    ),
    "link_regression_diff": Case(
        make_input_tables(
            [make_sale("a"), make_sale("b", paon="14")],
            [certificate(1, "12, Hihg Street"), certificate(2, "14, High Street")],
            address_dictionary=[
                {
                    "entry_id": 1,
                    "postcode": DEFAULT_POSTCODE,
                    "add1": "HIHG",
                    "street": "HIGH",
                }
            ],
        ),
        [("a", 1, DEFAULT_POSTCODE, "gained", None, 70)],
    ),
    "link_candidates": Case(
        make_input_tables([make_sale("a")], THREE_INSPECTIONS[:2]),
        [
            (
                "a",
                1,
                DEFAULT_POSTCODE,
                200_000,
                BASE_DATE,
                "D",
                "House",
                80.0,
                4.0,
                -100,
                -99,
                2,
                1,
            ),
            (
                "a",
                2,
                DEFAULT_POSTCODE,
                200_000,
                BASE_DATE,
                "D",
                "House",
                90.0,
                4.0,
                5,
                None,
                2,
                1,
            ),
        ],
    ),
    "link_cardinality": Case(
        make_input_tables(
            [
                make_sale(house_number, paon=house_number)
                for house_number in ("12", "14", "16", "18")
            ],
            [*THREE_INSPECTIONS, certificate(4, "14, High Street")],
        ),
        [(2020, "D", 2, 1, 1, 4, 3)],
    ),
    "linkage_bias": Case(
        make_input_tables(
            [
                make_sale(str(n), price=100 * n, paon="12" if n in (1, 3) else "9")
                for n in range(1, 6)
            ],
            [certificate(1)],
        ),
        [(2020, 2, 3, 200.0, 400.0, 2 / 3)],
    ),
    "alternative_choice_impact": Case(
        make_input_tables(
            [make_sale("a"), make_sale("b", date_of_transfer=midnight_at_offset(9))],
            THREE_INSPECTIONS,
        ),
        [
            ("nearest", 2020, 2, 1, 5.0),
            ("latest", 2020, 2, 1, 5.0),
            ("earliest", 2020, 2, 2, 25.0),
        ],
    ),
    "traced_prices": Case(
        make_input_tables(
            [make_sale("a"), make_sale("b", paon="14")],
            [certificate(1), certificate(2, "14 High Street")],
        ),
        [("a", 1, 2500.0, 1, 3), ("b", 2, 2500.0, 13, 17)],
        "transaction_uid, certificate_id, priceper, tier, first_rule",
    ),
    "evaluate_cascade": Case(
        make_input_tables(
            [
                make_sale("a"),
                make_sale("b", paon="14"),
                make_sale("c", paon="16"),
                make_sale("unsearched", price=1),
            ],
            [*THREE_INSPECTIONS, certificate(4, "14 High Street")],
            reviewed_searches=make_reviews(
                ("a", 1, True), ("a", 2, None), ("b", 4, True), ("c", 4, True)
            ),
        ),
        [
            (12, 2, 1, 1, 1 / 2, 1 / 3),
            (13, 3, 2, 2, 2 / 3, 2 / 3),
            (233, 3, 2, 2, 2 / 3, 2 / 3),
        ],
        where="tier IN (12, 13, 233)",
    ),
    "compare_run_settings": Case(
        make_street_tables(
            make_home(1000),
            make_home(2000, postcode=None),
            make_home(3000, category_type="B"),
            make_home(500, property_type="O"),
            make_home(100, 2000.0),
            make_home(700, date_of_transfer=dt.datetime(2026, 4, 1)),
        ),
        [
            ("default", 2020, 3, 3, 2, 1500.0),
            ("with_additional", 2020, 4, 4, 3, 2000.0),
            ("with_other", 2020, 4, 4, 3, 1000.0),
            ("later_cutoff", 2020, 3, 3, 2, 1500.0),
            ("later_cutoff", 2026, 1, 1, 1, 700.0),
            ("no_blank_postcode", 2020, 2, 2, 1, 1000.0),
            ("no_bounds", 2020, 3, 3, 3, 1000.0),
        ],
    ),
    "publish_with_archive": Case(
        make_input_tables(
            [make_sale("a"), make_sale("b", paon="14")],
            [certificate(1), certificate(2, "14 High Street")],
            certificate_archive=[
                ARCHIVED_CERTIFICATE_FIELDS
                | {
                    "archive_key": f"k{house_number}",
                    "address1": f"{house_number}, HIGH STREET",
                }
                for house_number in (12, 14)
            ],
        ),
        [("a", "current", "1", 2500.0), ("b", "archive", "k14", 4000.0)],
        "transaction_uid, origin, record_id, priceper",
    ),
    "metric_correlations": Case(
        AREA_OUTLIER_TABLES,
        [("floorper", 2, None), ("priceper", 2, -1.0), ("tfarea", 2, 1.0)] * 2,
        "metric_b, n, r",
        "metric_a = 'numberrooms'",
    ),
    "metric_histograms": Case(
        AREA_OUTLIER_TABLES,
        [
            ("before", 0, 2000.0, 2),
            ("before", 29, 2000.0, 1),
            ("after", 0, 100.0, 1),
            ("after", 29, 100.0, 1),
        ],
        "stage, bucket, high, records",
        "metric = 'tfarea'",
    ),
    "area_price_summary": Case(
        make_street_tables(
            make_home(1000), make_home(3000, 50.0), make_home(2000, district=None)
        ),
        [
            (
                "district",
                "MIDSHIRE",
                "NORTH",
                2020,
                2,
                2000.0,
                250_000 / 150,
                1500.0,
                2000.0,
                2500.0,
            ),
            ("district", "MIDSHIRE", "", 2020, 1, *[2000.0] * 5),
            (
                "county",
                "MIDSHIRE",
                None,
                2020,
                3,
                2000.0,
                1800.0,
                1500.0,
                2000.0,
                2500.0,
            ),
            ("country", None, None, 2020, 3, 2000.0, 1800.0, 1500.0, 2000.0, 2500.0),
        ],
    ),
    "small_area_prices": Case(
        make_street_tables(
            *(
                make_home(price, postcode=postcode)
                for postcode, price in zip("PQRST", (1000, 3000, 2000, 500, 9000))
            ),
            postcode_directory=[
                {"postcode": postcode, "small_area": area}
                for postcode, area in zip("PQRS", "xxyz")
            ],
        ),
        [
            (2020, "x", 2, 2, 2000.0, 1),
            (2020, "y", 1, 1, 2000.0, 1),
            (2020, "z", 1, 1, 500.0, 3),
            (2020, None, 1, 1, 9000.0, None),
        ],
    ),
    "monthly_price_series": Case(
        make_street_tables(
            *(
                make_home(price, date_of_transfer=midnight_at_offset(n))
                for price, n in ((1000, 0), (3000, 60), (5000, 365))
            )
        ),
        [
            (1, 1000.0, 1000.0, None),
            (0, None, 1000.0, None),
            (1, 3000.0, 2000.0, None),
            (1, 5000.0, 4000.0, 4.0),
        ]
        + [(0, None, 2000.0, None)] * 9,
        "sale_count, median_priceper, trailing_median, annual_ratio",
    ),
    "energy_rating_premium": Case(
        make_street_tables(
            make_home(4000, rating="A"),
            make_home(1000, rating="a"),
            make_home(9000, rating="A", district="SOUTH"),
        ),
        [("D", "A", 1, 2.0), ("D", "unknown", 1, 0.5)],
    ),
    "district_lead_lag": Case(
        make_street_tables(
            *(
                make_home(
                    1000 + 100 * n * n, date_of_transfer=dt.datetime(2010 + n, 5, 1)
                )
                for n in range(9)
            )
        ),
        [
            ("NORTH", 0, 8, 1.0),
            *(("NORTH", lag, 8 - abs(lag) // 4, None) for lag in (-8, -4, 4, 8)),
        ],
    ),
    "comparable_sales": Case(
        make_street_tables(
            make_home(1000, date_of_transfer=midnight_at_offset(-366)),
            make_home(2000, date_of_transfer=midnight_at_offset(-365), postcode="EDGE"),
            make_home(4000, date_of_transfer=midnight_at_offset(-1)),
            make_home(8000, date_of_transfer=midnight_at_offset(-1), postcode="FAR"),
            make_home(100, 50.0),
            postcode_directory=[
                {"postcode": postcode, "easting": easting, "northing": northing}
                for postcode, easting, northing in (
                    (DEFAULT_POSTCODE, 0, 0),
                    ("EDGE", -150, -200),
                    ("FAR", 251, 0),
                )
            ],
        ),
        [
            ("0", 0, None, None),
            ("1", 1, 1e3, 1e5),
            ("2", 2, 1.5e3, 1.5e5),
            ("3", 0, None, None),
            ("4", 2, 3e3, 1.5e5),
        ],
    ),
    "audit_contested_links": Case(
        make_input_tables(
            [
                make_flat_sale("first", "FLAT 1", "23"),
                make_flat_sale("resold", "FLAT 1", "23", price=9_000_000),
                make_flat_sale("loose", "FLAT 12", "3"),
                make_flat_sale("one way", "FLAT 4", "56"),
                make_flat_sale("other way", "FLAT 45", "6"),
                make_sale("house"),
                make_sale("house again", price=1),
            ],
            [
                certificate(1, "Flat 1", "23 High Street"),
                certificate(2, "Flat 456, High Street"),
                certificate(3),
            ],
        ),
        [
            ("first", 1, 1, 1, "1 23", 2, "leading", True),
            ("resold", 1, 1, 1, "1 23", 2, "leading", False),
            ("loose", 1, 17, 13, "12 3", 2, "outranked", True),
            ("one way", 2, 3, 1, "4 56", 2, "tied", True),
            ("other way", 2, 3, 1, "45 6", 2, "tied", True),
        ],
    ),
    "publication_diagnostics": Case(
        make_street_tables(
            make_home(1000, 50.0, 2.0),
            make_home(1000, 100.0, 4.0),
            make_home(1000, 150.0, 3.0),
            make_home(1000, 650.0, 32.0),
        ),
        [
            ("after", 0, 0, 1, 2.0, 4.0, 50.0, 150.0, 0.5),
            ("after", 29, 15, 1, 2.0, 4.0, 50.0, 150.0, 0.5),
            ("after", 15, 29, 1, 2.0, 4.0, 50.0, 150.0, 0.5),
            *(
                (
                    "before",
                    *cell,
                    1,
                    2.0,
                    32.0,
                    50.0,
                    650.0,
                    12012.5 / (632.75 * 231875) ** 0.5,
                )
                for cell in ((0, 0), (2, 2), (1, 5), (29, 29))
            ),
        ],
        "stage, bucket_a, bucket_b, records, low_a, high_a, low_b, high_b, r",
        "metric_a = 'numberrooms' AND metric_b = 'tfarea'",
    ),
    "floor_area_changes": Case(
        make_input_tables(
            [],
            [
                certificate(n, inspection_date=date_at_offset(n), total_floor_area=area)
                for n, area in enumerate([80, 88, 110])
            ],
        ),
        [
            (
                2,
                1,
                DEFAULT_POSTCODE,
                date_at_offset(2),
                date_at_offset(1),
                110.0,
                88.0,
                1.25,
            )
        ],
    ),
}


@pytest.fixture(scope="module")
def results(request, spark, tmp_path_factory):
    """Run the selected cases concurrently, since query planning dominates run time on small tables."""

    def run_case(name, data_dir):
        case = CASES[name]
        result_df = discover_jobs()[name](
            spark, write_tables(data_dir, **dict.fromkeys(SCHEMAS, ()) | case.tables)
        )
        return result_df.filter(case.where).select(*case.columns.split(", ")).toArrow()

    job_names = [
        item.callspec.params["name"]
        for item in request.session.items
        if item.module is request.module
    ]
    with ThreadPoolExecutor(4) as pool:
        yield {
            name: pool.submit(run_case, name, tmp_path_factory.mktemp(name))
            for name in job_names
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", CASES)
def test_job_returns_expected_rows(results, name):
    assert_same_rows(results[name].result(), CASES[name].expected)

import pytest

from doorplate.operators import cascade, first_tier, rule_keys
from doorplate.operators.cascade import Edits
from doorplate.rules import book
from doorplate.rules.model import (
    Rule,
    Text,
    build_key,
    filter_rules_by_number,
    with_trimmed_sale_keys,
)
from doorplate.rules.table import read_rules
from doorplate.sources.edit_lists import load_standard_corrections
from tests.support import (
    certificate,
    make_certificates_df,
    make_correction,
    make_df,
    rows,
    make_sale,
    make_sales_df,
)

# Hand-computed cases: the sale's property type, saon, paon, street and locality; certificate address lines; expected rule.
CASES = [
    ("D", "", "12", "HIGH STREET", "", ["12, HIGH STREET"], 3),
    ("F", "FLAT 2", "12", "HIGH STREET", "", ["FLAT 2", "12 HIGH STREET"], 1),
    ("T", "", "12", "ST JOHN'S ROAD", "", ["12, ST. JOHNS ROAD"], 6),
    ("D", "", "ROSE COTTAGE", "", "UPTON", ["ROSE COTTAGE", "UPTON"], 7),
    ("S", "", "12", "HIGH STREET", "", ["12 HIGH STREET"], 17),
    ("T", "", "12", "HIGH STREET", "UPTON", ["12, HIGH STREET", "UPTON"], 28),
    (
        "D",
        "",
        "IVY LODGE, 12",
        "HIGH STREET",
        "UPTON",
        ["12, HIGH STREET", "UPTON"],
        41,
    ),
    (
        "F",
        "",
        "IVY LODGE, 12",
        "HIGH STREET",
        "UPTON",
        ["12, HIGH STREET", "UPTON"],
        74,
    ),
    ("F", "", "12", "MILL COURT", "", ["FLAT 12", "MILL COURT"], 85),
    ("D", "THE ANNEXE", "12", "HIGH STREET", "", ["12, HIGH STREET"], 133),
    ("D", "UPPER PART", "12", "HIGH STREET", "", ["12, HIGH STREET"], None),
    (
        "F",
        "12",
        "OAK HOUSE",
        "MILL LANE",
        "",
        ["FLAT 12", "OAK HOUSE", "MILL LANE"],
        136,
    ),
    (
        "F",
        "APARTMENT 12",
        "OAK HOUSE",
        "MILL LANE",
        "",
        ["FLAT 12 OAK HOUSE", "MILL LANE"],
        154,
    ),
    ("F", "FLAT A", "12", "HIGH STREET", "", ["12A HIGH STREET"], 195),
    ("S", "", "12", "QUARRY WAY", "", ["99, OTHER ROAD"], None),
]


def link(spark, sales, certificates, **options):
    links_df = cascade.link(
        make_sales_df(spark, sales),
        make_certificates_df(spark, certificates),
        **options,
    )
    return rows(links_df, "transaction_uid", "certificate_id", "rule_no")


def test_standard_rule_set_has_251_rules_in_233_ordered_tiers():
    assert sorted({rule.number for rule in book.STANDARD_RULES}) == list(range(1, 252))
    tiers = [rule.tier for rule in book.STANDARD_RULES]
    assert tiers == sorted(tiers) and set(tiers) == set(range(1, 234))


def test_known_addresses_link_by_expected_rule(spark):
    sales, certificates, expected = [], [], []
    for case_index, (
        property_type,
        saon,
        paon,
        street,
        locality,
        lines,
        rule_no,
    ) in enumerate(CASES):
        case_name = f"case {case_index:02}"
        address = {"saon": saon, "paon": paon, "street": street, "locality": locality}
        sales.append(
            make_sale(
                case_name, postcode=case_name, property_type=property_type, **address
            )
        )
        certificate_property_type = "Flat" if property_type == "F" else "House"
        certificates.append(
            certificate(
                case_index,
                *lines,
                postcode=case_name,
                property_type=certificate_property_type,
            )
        )
        expected += [(case_name, case_index, rule_no)] if rule_no else []
    assert link(spark, sales, certificates) == expected


def test_earliest_matching_tier_keeps_all_links_and_certificates_are_reused(spark):
    sales = [
        make_sale("flat", saon="FLAT 2"),
        make_sale("house"),
        make_sale("house again"),
        make_sale("elsewhere", postcode="ZZ2 2BB"),
    ]
    certificates = [
        certificate(1, "Flat 2", "12 High Street"),
        certificate(2, "Flat 2", "12, High Street"),
        certificate(3, "12, High Street"),
        certificate(4, "12 High Street"),
    ]
    expected = [("flat", 1, 1), ("flat", 2, 2), ("house", 3, 3), ("house again", 3, 3)]
    assert link(spark, sales, certificates, rules=book.GENERAL_RULES) == expected


def test_address_edits_apply_only_to_their_rules(spark):
    flat_fields = {
        "saon": "FLAT 1",
        "paon": "CONCORD HOUSE",
        "street": "MILL LANE",
        "property_type": "F",
    }
    sales = [
        make_sale("at 120", postcode="B1 1LR", **flat_fields),
        make_sale("at 241", postcode="LATE", **flat_fields),
        make_sale("blanked", postcode="BLANK", saon="UNIT 9"),
        make_sale("listed flat", postcode="LISTED", property_type="F"),
        make_sale("listed house", postcode="LISTED"),
    ]
    certificates = [
        certificate(1, "Flat 1 Concorde House", "Mill Lane", postcode="B1 1LR"),
        certificate(2, "Flat 1 Concorde House", "Mill Lane", postcode="LATE"),
        certificate(3, postcode="BLANK"),
        certificate(4, "12, Hihg Street", postcode="LISTED"),
    ]
    custom_corrections = [
        make_correction(900, "add", "CONCORDE", "CONCORD", 241, "LATE"),
        make_correction(901, "saon", ".+", "", 241, "BLANK"),
    ]
    edits = Edits.load(
        make_df(
            spark,
            "address_dictionary",
            [{"entry_id": 1, "postcode": " LISTED", "add1": "HIHG", "street": "HIGH"}],
        ),
        load_standard_corrections(spark).union(
            make_df(spark, "address_corrections", custom_corrections)
        ),
    )
    assert link(spark, sales, certificates, edits=edits) == [
        ("at 120", 1, 120),
        ("at 241", 2, 241),
        ("blanked", 3, 241),
        ("listed flat", 4, 92),
        ("listed house", 4, 70),
    ]


def test_empty_keys_match_and_null_keys_do_not(spark):
    rules = [
        Rule(1, 1, build_key("nullif(saon, '')"), build_key("nullif(add3, '')")),
        Rule(2, 2, build_key("saon"), build_key("add3")),
    ]
    assert link(
        spark,
        [make_sale("a", postcode=None)],
        [certificate(1, postcode="")],
        rules=rules,
    ) == [("a", 1, 2)]


def test_empty_rule_set_returns_no_links(spark):
    assert link(spark, [make_sale("a")], [certificate(1)], rules=[]) == []


def test_tiers_are_not_split_across_passes():
    rules = [
        Rule(rule_no, rule_no // 7, build_key("paon"), build_key("add1"))
        for rule_no in range(700)
    ]
    passes = cascade.split_into_passes(rules)
    assert [rule for batch in passes for rule in batch] == rules
    assert len(passes) == 4 and all(
        a[-1].tier < b[0].tier for a, b in zip(passes, passes[1:])
    )


def test_linking_preserves_session_config(spark):
    original_max_fields = spark.conf.get("spark.sql.codegen.maxFields")
    link(spark, [make_sale("a")], [certificate(1)], rules=book.FIRST_TIER_RULES)
    assert spark.conf.get("spark.sql.codegen.maxFields") == original_max_fields


@pytest.mark.parametrize("pattern", ["(", "[A-", "*"])
def test_invalid_regex_raises_even_if_unused(spark, pattern):
    with pytest.raises(ValueError, match="address dictionary"):
        Edits.load(
            make_df(
                spark,
                "address_dictionary",
                [{"entry_id": 1, "postcode": "X", "add1": pattern}],
            ),
            None,
        )
    with pytest.raises(ValueError, match="address corrections"):
        Edits.load(
            None,
            make_df(
                spark, "address_corrections", [make_correction(1, "add", pattern, "")]
            ).repartition(2),
        )


def test_first_tier_trims_sale_keys_but_preserves_inner_whitespace(spark):
    sales = [
        make_sale("after street", street="HIGH STREET\t\xa0"),
        make_sale("around number", paon="\u2003 12\t"),
        make_sale("before street", street="\tHIGH STREET"),
        make_sale("before unit", saon="\xa0FLAT 2"),
        make_sale("unit, then number", saon="FLAT 2", paon="12\t"),
    ]
    certificates = [certificate(1), certificate(2, "Flat 2", "12 High Street")]
    certificates += [
        certificate(3, "Flat 2 12, High Street"),
        certificate(4, "Flat 2", "12\t, High Street"),
    ]
    expected = [
        ("after street", 1, 3),
        ("around number", 1, 3),
        ("before unit", 2, 1),
        ("before unit", 3, 3),
    ]
    expected += [("unit, then number", 3, 3), ("unit, then number", 4, 2)]
    assert link(spark, sales, certificates, rules=book.FIRST_TIER_RULES) == expected
    assert (
        rows(
            first_tier.link(
                make_sales_df(spark, sales), make_certificates_df(spark, certificates)
            )
        )
        == expected
    )


def test_later_tiers_match_padded_sale_keys_only_when_trimmed(spark):
    records = [make_sale("tab", street="HIGH STREET\t\xa0")], [certificate(1)]
    later_tier_rules = filter_rules_by_number(book.GENERAL_RULES, 6)
    assert link(spark, *records, rules=later_tier_rules) == []
    assert link(spark, *records, rules=with_trimmed_sale_keys(later_tier_rules)) == [
        ("tab", 1, 6)
    ]


def test_rule_alternatives_keep_separate_candidate_certificates(spark):
    sales_df = make_sales_df(
        spark,
        [
            make_sale(unit, saon=unit, property_type="F")
            for unit in ("APARTMENT", "FLAT")
        ],
    )
    certificates = [
        certificate(1, property_type="Flat"),
        certificate(2, number_habitable_rooms=9.0),
    ]
    certificates_df = make_certificates_df(spark, certificates)
    choices_df = cascade.match(
        sales_df, certificates_df, filter_rules_by_number(book.STANDARD_RULES, 133)
    ).choices(sales_df, certificates_df)
    assert rows(choices_df, "transaction_uid", "certificate_id") == [
        ("APARTMENT", 1),
        ("FLAT", 2),
    ]


def test_large_rule_table_is_fully_read_and_applied_in_batches(spark, monkeypatch):
    row = {
        "tier": 1,
        "sale_key": ["paon"],
        "certificate_key": ["add"],
        "drop_chars": " ",
    }
    assert (
        len(
            read_rules(
                make_df(
                    spark, "match_rules", (row | {"rule_id": n} for n in range(10_001))
                )
            )
        )
        == 10_001
    )

    monkeypatch.setattr(rule_keys, "RULES_PER_PLAN", 2)
    rules = [
        Rule(n, 1, build_key("paon", Text(",;"[n % 2]), "street"), build_key("add"))
        for n in range(5)
    ]
    pairs_df = spark.sql(
        "VALUES ('s', 1L), ('s', 2L) AS pairs (transaction_uid, certificate_id)"
    )
    certificates_df = make_certificates_df(
        spark, [certificate(1), certificate(2, "elsewhere")]
    )
    rule_matches_df = rule_keys.with_matching_rules(
        pairs_df, make_sales_df(spark, [make_sale("s")]), certificates_df, rules
    )
    assert rows(rule_matches_df) == [("s", 1, [0, 2, 4]), ("s", 2, [])]

"""Tests for cleaning, parsing and corrections, using synthetic dirty data and hand-computed expected results."""

import datetime as dt

import pytest

from doorplate.functions.text import literal
from doorplate.operators import cleaning, corrections, parsing
from doorplate.operators.cleaning import SaleScope
from doorplate.operators.corrections import CERTIFICATE_TARGET_FIELDS
from doorplate.session import create_small_dataframe
from doorplate.sources.tables import SCHEMAS
from tests.support import (
    certificate,
    make_certificates_df,
    make_correction,
    make_df,
    rows,
    make_sale,
    make_sales_df,
)


@pytest.mark.parametrize(
    "text",
    ["", "it's", "back\\slash\\", "100\\%", "${env:HOME}", "two\nlines", "-- /* ’"],
)
def test_sql_literal_round_trips_special_characters(spark, text):
    assert spark.range(1).selectExpr(literal(text)).first()[0] == text


def test_sales_are_deduplicated_on_raw_values_and_filtered_by_scope(spark):
    raw_df = make_df(
        spark,
        "price_paid",
        [
            make_sale("b"),
            make_sale("a"),
            make_sale("blank, not null", saon=""),
            make_sale("bracketed", saon="FLAT(2)"),
            make_sale("other", property_type="O"),
            make_sale("additional", category_type="B"),
            make_sale("untyped", property_type=None),
            make_sale("too late", date_of_transfer=dt.datetime(2026, 4, 1)),
        ],
    )
    expected = [("a", ""), ("blank, not null", ""), ("bracketed", "FLAT 2 ")]
    assert rows(cleaning.clean_sales(raw_df), "transaction_uid", "saon") == expected
    wider_scope_df = cleaning.clean_sales(
        raw_df,
        SaleScope(dropped_types=(), dropped_categories=(), before=dt.date(2027, 1, 1)),
    )
    assert set(rows(wider_scope_df, "transaction_uid", "saon")) == {
        *expected,
        ("other", ""),
        ("additional", ""),
        ("too late", ""),
    }


def test_certificates_are_deduplicated_before_uppercasing_and_trimmed_before_bracket_removal(
    spark,
):
    raw_records = [
        certificate(2, "Café"),
        certificate(1, "Café"),
        certificate(3, "CAFÉ"),
        certificate(4, "\xa0(Straße)\t"),
    ]
    cleaned_df = cleaning.clean_certificates(
        make_df(spark, "certificates", raw_records)
    )
    assert rows(cleaned_df, "certificate_id", "add1", "add2") == [
        (1, "CAFÉ", ""),
        (3, "CAFÉ", ""),
        (4, " STRASSE ", ""),
    ]


def test_sale_addresses_are_split_into_their_parts(spark):
    sales = [
        make_sale("a", paon="FERN LODGE, 5 - 27\t", saon="A-12B"),
        make_sale("b", paon="1.5"),
        make_sale("c", paon=" "),
    ]
    assert rows(parsing.extract_sale_address_parts(make_sales_df(spark, sales))) == [
        ("a", "FERN LODGE", " 5 - 27\t", "FERN", "27", "5", "-12"),
        ("b", "1.5", "", "1.5", "1.5", "1.5", None),
        ("c", " ", "", None, None, None, None),
    ]


def test_spelling_dictionary_applies_first_postcode_entry_once_per_entry(spark):
    entries = [(2, " ZZ1 1AA", "STREET", "ROAD"), (1, "ZZ1 1AA", " HIGH ", "$1 HIGH")]
    dictionary = create_small_dataframe(spark, entries, SCHEMAS["address_dictionary"])
    certificates = make_certificates_df(
        spark, [certificate(1), certificate(2, postcode="ZZ2 2BB")]
    )
    corrected_df = corrections.apply_spelling_dictionary(
        certificates, corrections.load_dictionary(dictionary), "line"
    )
    assert rows(corrected_df, "certificate_id", "line", "entries") == [
        (1, "12, $1 $1 HIGH STREET", 2),
        (2, None, None),
    ]


def test_field_history_chains_corrections_and_omits_those_that_cancel_out(spark):
    edits = [
        make_correction(1, "add", "THE THE", "THE", 241),
        make_correction(2, "add", "MILL", "THE MILL", 120),
        make_correction(3, "add", "MILL", "HILL", 200),
        make_correction(4, "add", "HILL", "MILL", 200),
    ]
    certificates = make_certificates_df(spark, [certificate(1, "The Mill")])
    history_df = corrections.build_field_history(
        certificates,
        make_df(spark, "address_corrections", edits),
        CERTIFICATE_TARGET_FIELDS,
        "certificate_id",
    )
    assert rows(history_df) == [
        ("1", "add", 120, 241, "THE MILL", "THE THE MILL"),
        ("1", "add", 241, None, "THE THE MILL", "THE MILL"),
    ]

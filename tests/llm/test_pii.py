"""Tests for PII detection and redaction. All addresses and numbers are synthetic."""

import re
from unittest import mock

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from doorplate.llm import deobfuscation, pii
from tests.llm.support import (
    expected_document_rows,
    collect_sorted,
    make_documents_df,
    make_records,
    make_edge_case_records,
)


def extract_digits(text):
    return [int(character) for character in text if character.isdigit()]


def passes_luhn(digits):
    doubled = [0, 2, 4, 6, 8, 1, 3, 5, 7, 9]
    return (
        sum(digits[-1::-2]) + sum(doubled[digit] for digit in digits[-2::-2])
    ) % 10 == 0


REFERENCE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda value: True),
    "ip": (
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (
        r"[0-9]([\x20-]?[0-9])+",
        lambda value: 12 <= len(extract_digits(value)) <= 19
        and passes_luhn(extract_digits(value)),
    ),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda value: 9 <= len(extract_digits(value)) <= 15,
    ),
}
TEXT_FRAGMENTS = [
    "a",
    "@",
    ".",
    "x.y",
    "1.2",
    ".255",
    ".256",
    "0",
    "4111 1111",
    "1111",
    "+1",
    " ",
    "-",
    "(",
    "😀",
    " one ",
]
OBFUSCATION_FRAGMENTS = [
    *"[]()<>{}._@ 7",
    "jo",
    "org",
    " at ",
    "AT",
    "dot",
    "One",
    "plus",
]


@settings(max_examples=1000, deadline=None, database=None, derandomize=True)
@given(st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=30).map("".join))
def test_unobfuscated_spans_match_reference_regexes(text):
    matches = (
        (kind, match)
        for kind, (pattern, _) in REFERENCE_RULES.items()
        for match in re.finditer(pattern, text)
    )
    expected = [
        (kind, *match.span())
        for kind, match in matches
        if REFERENCE_RULES[kind][1](match[0])
    ]
    assert [span[:3] for span in pii.find_pii_spans(text) if not span[3]] == sorted(
        expected, key=lambda span: span[1]
    )


@pytest.mark.parametrize(
    ("kind", "disguise"),
    [
        ("email", "jo [at] example [dot] org"),
        ("email", "jo(AT)example(.)org"),
        ("email", "jo dot bloggs at example dot co dot uk"),
        ("email", "jo @ example.org"),
        ("email", "jo at example<.>org"),
        ("email", "jo at example [ . ] it"),
        ("email", "jо＠еxаmple．оrg"),
        ("email", "j\u200bo@\u200dexample\u200b.org"),
        ("ip", "192[.]0[.]2[.]44"),
        ("ip", "one nine two dot zero dot two dot 44"),
        ("ip", "١٩٢.٠.٢.𝟒𝟒"),
        ("card", "Four one one one 1111 1111 one-one-one-one"),
        ("phone", "plus one (202) five five five 0143"),
    ],
)
def test_detects_obfuscated_pii_at_exact_offsets(kind, disguise):
    text = f"😀 one\u200b or two [dot] here: {disguise}\u200b, and again: {disguise}!"
    actual = [
        (span[0], text[span[1] : span[2]], span[3]) for span in pii.find_pii_spans(text)
    ]
    assert actual == [(kind, disguise, True)] * 2


@pytest.mark.parametrize(
    "text",
    [
        "Look at example.org at one.",
        "someone, nineteen plus two dots",
        "Встреча в 12.30",
        "version 1.2.3 (a)",
        "she looked at the dot on the map",
        "they laughed at the dot com boom",
        "aim at red dot in the middle",
        "It costs 5 @ 3.50 each",
    ],
)
def test_ordinary_prose_has_no_false_positives(text):
    assert pii.find_pii_spans(text) == []


@settings(max_examples=300, deadline=None, database=None, derandomize=True)
@given(
    st.data(),
    st.sampled_from([("email", "jo.b@mail.example.org"), ("ip", "192.0.2.44")]),
)
def test_mixed_obfuscations_map_back_to_source_offsets(data, pii_sample):
    kind, plain = pii_sample
    substitutions = {
        "@": [" [at] ", "(AT)", "\uff20", " @ "],
        ".": [" dot ", "[.]", "<dot>", "\u3002"],
        "o": ["\u043e"],
    }
    substitutions |= {"a": ["\u0430", "a\u200b"], "2": ["\uff12", "\u0662"]}
    obfuscated = "".join(
        data.draw(st.sampled_from([char, *substitutions.get(char, [])]))
        for char in plain
    )
    prefix = data.draw(st.sampled_from(["", "😀 two [dot], ", "\u200b: "]))
    assert (
        kind,
        len(prefix),
        len(prefix + obfuscated),
        obfuscated != plain,
    ) in pii.find_pii_spans(f"{prefix}{obfuscated}, nine")


@settings(max_examples=500, deadline=None, database=None, derandomize=True)
@given(st.lists(st.sampled_from(OBFUSCATION_FRAGMENTS), max_size=14).map("".join))
def test_cue_prefilter_does_not_change_output(text):
    unfiltered_transducers = [
        transducer._replace(cues=("",)) for transducer in deobfuscation.TRANSDUCERS
    ]
    with mock.patch.object(deobfuscation, "TRANSDUCERS", unfiltered_transducers):
        expected = deobfuscation.DeobfuscatedText(f"jo at example{text}").text
    assert deobfuscation.DeobfuscatedText(f"jo at example{text}").text == expected


def test_scans_long_character_runs_in_linear_time():
    text = f"{'a' * 500_000} @ {'7' * 500_000} {'0' * 5000}1.2.3.4"
    assert [span[0] for span in pii.find_pii_spans(text)] == ["ip"]


def test_reports_every_row_and_redacts_only_pii_spans(spark):
    texts = ["jo@example.org", "😀 192.0.2.1@example.org or jo [at] example [dot] org."]
    docs_df = make_documents_df(spark, make_records(texts) + make_edge_case_records())
    actual = collect_sorted(pii.find_personal_data(docs_df))
    assert [len(spans) for _, spans in actual] == [1, 3] + [0] * len(
        make_edge_case_records()
    )
    assert collect_sorted(
        pii.redact_personal_data(docs_df, "#")
    ) == expected_document_rows(
        make_records(["#", "😀 # or #."]) + make_edge_case_records()
    )
    assert collect_sorted(pii.find_personal_data(make_documents_df(spark, []))) == []

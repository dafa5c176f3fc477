"""Tests for secret detection and redaction. All keys, passwords and hosts are synthetic."""

import random
import re

import pytest

from doorplate.llm import secret_scan
from tests.llm.support import (
    expected_document_rows,
    collect_sorted,
    make_documents_df,
    make_records,
    make_edge_case_records,
    generate_text,
)

FAKE_ACCESS_KEY_ID = "AKIA" + "MADEUP00" * 2
FAKE_SECRET_KEY = "madeUp0/madeUp1+madeUp2/madeUp3"
HEX = "0123456789abcdef" * 2

STRONG_RULES = {
    "assign": (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    "access": ("AKIA[A-Z0-9]+", 0, 20),
    "hex": ("[0-9a-f]+", 0, 24),
}

CASES = {
    f"😀 {FAKE_SECRET_KEY} and user: jo_bloggs": [
        ("key", FAKE_SECRET_KEY),
        ("account", "user: jo_bloggs"),
    ],
    f"{FAKE_ACCESS_KEY_ID}\n{FAKE_SECRET_KEY}": [
        ("access", FAKE_ACCESS_KEY_ID),
        ("key", FAKE_SECRET_KEY),
    ],
    f"{FAKE_ACCESS_KEY_ID}\n \n{FAKE_SECRET_KEY}": [("access", FAKE_ACCESS_KEY_ID)],
    f"{FAKE_ACCESS_KEY_ID}{' ' * 300}{FAKE_SECRET_KEY}": [
        ("access", FAKE_ACCESS_KEY_ID),
        ("key", FAKE_SECRET_KEY),
    ],
    f"{FAKE_SECRET_KEY}{' ' * 301}{FAKE_ACCESS_KEY_ID}": [
        ("access", FAKE_ACCESS_KEY_ID)
    ],
    f"{FAKE_SECRET_KEY} {FAKE_SECRET_KEY}": [],
    "user=jo host=db.example.org": [],
    "host=db.example.org:5432 pwd=abcd": [
        ("endpoint", "host=db.example.org:5432"),
        ("passphrase", "pwd=abcd"),
    ],
    "postgres://jo:abcd@db.example.org/shop": [
        ("url_login", "jo:abcd"),
        ("endpoint", "@db.example.org"),
    ],
    f"https://api.example.org Token = '{HEX}'": [
        ("endpoint", "https://api.example.org"),
        ("assign", f"Token = '{HEX}"),
        ("hex", HEX),
    ],
    f"https://video.example.org/watch?v={FAKE_SECRET_KEY}": [],
    "token: token: abcdef": [],
}


def collect_secret_spans(spark, records):
    return collect_sorted(secret_scan.find_secrets(make_documents_df(spark, records)))


@pytest.fixture(scope="module")
def jumbles():
    fragments = [
        "token",
        "API_KEY",
        "passwd",
        "=",
        ": ",
        '"',
        " ",
        "abc",
        "x",
        HEX[:12],
        "AKIA",
        "MADEUP00",
        "é😀",
        "\n\n",
    ]
    fragments += [
        f" {FAKE_SECRET_KEY} ",
        " user=jo ",
        " host=db ",
        " ssh://jo:",
        "@db",
        " pwd=",
        " " * 150,
    ]
    return [
        "".join(random.Random(seed).choices(fragments, k=60)) for seed in range(300)
    ] + [f"{FAKE_ACCESS_KEY_ID} {FAKE_SECRET_KEY} " * 3000]


@pytest.fixture(scope="module")
def found(spark, jumbles):
    return collect_secret_spans(
        spark, make_records([*jumbles, *CASES]) + make_edge_case_records()
    )


def test_strong_findings_match_reference_regexes(jumbles, found):
    spans_by_doc = dict(found)
    for doc_id, text in enumerate([*jumbles, *CASES]):
        expected = [
            (kind, *match.span())
            for kind, (pattern, group, min_length) in STRONG_RULES.items()
            for match in re.finditer(pattern, text)
            if len(match[group]) >= min_length
        ]
        strong_spans = [
            (span["kind"], span["start"], span["end"])
            for span in spans_by_doc[doc_id]
            if span["strong"]
        ]
        assert strong_spans == sorted(expected, key=lambda span: span[1])


def test_linked_flags_match_pairwise_comparison(jumbles, found):
    def are_linked(text, a, b):
        first, second = sorted((a, b), key=lambda span: span["start"])
        within_distance = (
            0 <= second["start"] - first["end"] <= secret_scan.MAX_LINK_DISTANCE
        )
        same_scope = not re.search(r"\n *\n", text[first["end"] : second["start"]])
        return (
            within_distance
            and same_scope
            and (a["role"] == "secret") != (b["role"] == "secret")
        )

    for doc_id, text in enumerate(jumbles[:-1]):
        spans = dict(found)[doc_id]
        assert [a["linked"] for a in spans] == [
            any(are_linked(text, a, b) for b in spans) for a in spans
        ]
    assert len(dict(found)[len(jumbles) - 1]) == 6000


@pytest.mark.parametrize("number", range(len(CASES)))
def test_weak_candidates_require_nearby_complementary_match(jumbles, found, number):
    text, expected = list(CASES.items())[number]
    spans = dict(found)[len(jumbles) + number]
    assert [
        (span["kind"], text[span["start"] : span["end"]]) for span in spans
    ] == expected


def reference_findings(text):
    """Yield the expected findings using Python regexes and pairwise comparison of all candidates."""
    candidates = []
    for rank, detector in enumerate(secret_scan.DETECTORS):
        for match in re.finditer(detector.pattern, text, re.ASCII):
            if re.search(detector.check, match[0]):
                prefix_length = re.match(detector.lead, match[0]).end()
                candidates.append(
                    (match.start() + prefix_length, rank, match.end(), detector)
                )

    def is_suppressed(start, end, detector):
        return not detector.strong and any(
            d.strong and s <= start and end <= e for s, _, e, d in candidates
        )

    def get_scope_index(start):
        return sum(
            blank_line.start() <= start
            for blank_line in re.finditer(r"\n[ \t\r]*\n", text)
        )

    spans = [
        (start, end, d)
        for start, _, end, d in sorted(candidates)
        if not is_suppressed(start, end, d)
    ]
    for start, end, detector in spans:
        nearby_detectors = (
            other
            for s, e, other in spans
            if 0 <= max(s - end, start - e) <= 300
            and get_scope_index(s) == get_scope_index(start)
        )
        is_linked = any(
            (detector.role == "secret") != (other.role == "secret")
            for other in nearby_detectors
        )
        if is_linked or detector.strong:
            yield detector.kind, start, end, is_linked


def test_all_linked_candidates_are_reported(jumbles, found):
    for doc_id, text in enumerate(jumbles[:-1]):
        spans = [
            (span["kind"], span["start"], span["end"], span["linked"])
            for span in dict(found)[doc_id]
        ]
        assert spans == list(reference_findings(text))


def test_url_password_is_masked_regardless_of_length(spark):
    texts = [
        f"see postgres://jo:{'z' * length}@db.example.org/shop"
        for length in (4, 253, 254, 100_000)
    ]
    redacted_df = secret_scan.redact_secrets(
        make_documents_df(spark, make_records(texts)), mask="#"
    )
    assert collect_sorted(redacted_df, "text") == [("see postgres://#/shop",)] * 4


def test_edge_case_rows_are_returned_without_findings(found):
    assert [spans for doc_id, spans in found if doc_id is None or doc_id > 9000] == [
        []
    ] * len(make_edge_case_records())


def test_redaction_merges_overlapping_spans_and_preserves_other_rows(spark):
    texts = [f"😀 token={HEX} {generate_text(0, 5)} user=jo", FAKE_ACCESS_KEY_ID]
    redacted_df = secret_scan.redact_secrets(
        make_documents_df(spark, make_records(texts) * 2 + make_edge_case_records()),
        mask="#",
    )
    assert collect_sorted(redacted_df) == expected_document_rows(
        make_records([f"😀 # {generate_text(0, 5)} #", "#"]) * 2
        + make_edge_case_records()
    )


def test_empty_input_returns_no_rows(spark):
    assert collect_secret_spans(spark, []) == []

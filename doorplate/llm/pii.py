"""Detect and redact PII: email addresses, IPv4 addresses, card numbers and phone numbers, plain or obfuscated.

The detectors scan both the original and the deobfuscated text. Matches found only in the deobfuscated text are mapped
back to source offsets. There is no shuffle, and runtime is linear in the text length. Every input row produces one
output row, including duplicates. Null text has no findings, and other columns are not read. Empty input returns no
rows.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from doorplate.llm.corpus import doc_id, row_struct, text_or_empty
from doorplate.llm.deobfuscation import DeobfuscatedText
from doorplate.llm.spans import MASK, mask_spans


def _extract_digits(match: re.Match) -> str:
    return re.sub("[^0-9]", "", match[0])


def _is_ipv4_address(match: re.Match) -> bool:
    octets = [octet.lstrip("0") for octet in match[0].split(".")]
    return len(octets) == 4 and all(
        len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets
    )


def _is_card_number(match: re.Match) -> bool:
    """Check that the match has 12 to 19 digits and a valid Luhn checksum."""
    digits = _extract_digits(match)
    weighted = (
        int(digit) * (1 + position % 2)
        for position, digit in enumerate(reversed(digits))
    )
    return (
        12 <= len(digits) <= 19
        and sum(sum(divmod(value, 10)) for value in weighted) % 10 == 0
    )


# Maps each kind to a (pattern, validator) pair. The first two patterns also consume incomplete candidates, which the
# validator then rejects; otherwise the regex search would restart at every character of such a candidate.
_DETECTORS = {
    "email": (
        re.compile(r"[A-Za-z0-9._%+-]++(@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+)?"),
        lambda match: match[1],
    ),
    "ip": (re.compile(r"[0-9]++(?:(?:\.[0-9]+){3})?"), _is_ipv4_address),
    "card": (re.compile(r"[0-9](?:[ -]?[0-9])+"), _is_card_number),
    "phone": (
        re.compile(r"\+[0-9][ ().0-9-]+[0-9]"),
        lambda match: 9 <= len(_extract_digits(match)) <= 15,
    ),
}
PII_KINDS = tuple(_DETECTORS)

# Deobfuscation can make a price such as "5 @ 3.50" look like an email address, so require an alphabetic TLD.
_TLD_SUFFIX_PATTERN = re.compile(r"\.[A-Za-z]{2,}+-*+\Z")

_SPANS_SCHEMA = "array<struct<kind: string, start: int, end: int, disguised: boolean>>"
_SPANS_ARROW_TYPE = pa.list_(
    pa.struct(
        {
            "kind": pa.utf8(),
            "start": pa.int32(),
            "end": pa.int32(),
            "disguised": pa.bool_(),
        }
    )
)


def _detect(text: str) -> Iterator[tuple[str, int, int]]:
    has_at = "@" in text
    has_digit = re.search("[0-9]", text)
    for kind, (pattern, is_valid) in _DETECTORS.items():
        if has_at if kind == "email" else has_digit:
            yield from (
                (kind, *match.span())
                for match in pattern.finditer(text)
                if is_valid(match)
            )


def find_pii_spans(text: str) -> list[tuple[str, int, int, bool]]:
    """Return ``(kind, start, end, disguised)`` for each finding, sorted by start and then in ``PII_KINDS`` order."""
    obfuscated_by_span = dict.fromkeys(_detect(text), False)
    deobfuscated = DeobfuscatedText(text)
    if deobfuscated.text != text:
        for kind, start, end in _detect(deobfuscated.text):
            if kind != "email" or _TLD_SUFFIX_PATTERN.search(
                deobfuscated.text, start, end
            ):
                obfuscated_by_span.setdefault(
                    (kind, *deobfuscated.source_span(start, end)), True
                )
    sorted_spans = sorted(
        obfuscated_by_span,
        key=lambda span: (span[1], PII_KINDS.index(span[0]), span[2]),
    )
    return [(*span, obfuscated_by_span[span]) for span in sorted_spans]


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Return ``doc_id`` and ``spans`` for each row. Each span has ``kind``, ``start``, ``end`` and ``disguised``."""
    return docs.select(doc_id(), _spans_column())


def redact_personal_data(docs: DataFrame, mask: str = MASK) -> DataFrame:
    """Replace each finding in ``text`` with ``mask``, preserving all rows and columns of ``docs``."""
    return mask_spans(docs.select(row_struct(), _spans_column()), mask)


def _spans_column() -> Column:
    def scan(texts: pa.Array) -> pa.Array:
        return pa.array(
            [find_pii_spans(text.as_py()) for text in texts], _SPANS_ARROW_TYPE
        )

    return F.arrow_udf(scan, _SPANS_SCHEMA)(text_or_empty()).alias("spans")

"""Transducers that reverse common obfuscations of contact details and track offsets back to the source text."""

from __future__ import annotations

import re
import unicodedata
from bisect import bisect_right
from collections.abc import Callable
from typing import NamedTuple

# Cyrillic and Greek letters, dashes and full stops, paired with the ASCII characters they resemble.
_CONFUSABLES = (
    ("АВСЕНІЈКМОРЅТХУасԁеһіјорԛѕԝху", "ABCEHIJKMOPSTXYacdehijopqswxy"),
    ("ΑΒΕΖΗΙΚΜΝΟΡΤΥΧαινορυ", "ABEZHIKMNOPTYXaivopu"),
    ("‐‑‒–—−。", "------."),
)
_DIGIT_NAMES = (
    "zero",
    "one",
    "two",
    "three",
    "four",
    "five",
    "six",
    "seven",
    "eight",
    "nine",
)


def _build_homoglyph_map() -> dict[int, str]:
    """Map confusables, decimal digits in any script, and single-character NFKC variants to their ASCII equivalents."""
    table = {
        ord(glyph): ascii_char
        for glyphs, ascii_chars in _CONFUSABLES
        for glyph, ascii_char in zip(glyphs, ascii_chars, strict=True)
    }
    for character in map(chr, range(0x80, 0x20000)):
        normalized = (
            str(int(character))
            if character.isdecimal()
            else unicodedata.normalize("NFKC", character)
        )
        if len(normalized) == 1 and normalized.isascii():
            table[ord(character)] = normalized
    return table


_HOMOGLYPHS = _build_homoglyph_map()
_NON_LATIN_PATTERN = re.compile(r"[^\x00-\x7f\xc0-\u017e]")


class Edit(NamedTuple):
    """A replacement's span in the output and the span it replaced in the input."""

    start: int
    end: int
    source_start: int
    source_end: int


class Transducer(NamedTuple):
    """Replaces each match of ``pattern``. Applied only to texts that contain one of the ``cues``, ignoring case."""

    cues: tuple[str, ...]
    pattern: re.Pattern
    replacement: Callable[[re.Match], str]

    def apply(self, text: str) -> tuple[str, list[Edit]]:
        edits: list[Edit] = []

        def replace(match: re.Match) -> str:
            new_text = self.replacement(match)
            start = match.start() + (
                edits[-1].end - edits[-1].source_end if edits else 0
            )
            edits.append(Edit(start, start + len(new_text), *match.span()))
            return new_text

        return self.pattern.sub(replace, text), edits


def _make_transducer(
    cues: str | tuple[str, ...], pattern: str, replacement: Callable[[re.Match], str]
) -> Transducer:
    return Transducer(
        tuple(cues), re.compile(pattern, re.IGNORECASE | re.ASCII), replacement
    )


_INVISIBLE_CHARS = "\xad\u200b\u200c\u200d\u2060\ufeff"
_AT_PATTERN = r" {0,3}[\[({<] ?(?:at|@) ?[\])}>] {0,3}| {1,3}@ {0,3}|@ {1,3}|_at_"
_DOT_PATTERN = r" {0,3}[\[({<] ?(?:dot|\.) ?[\])}>] {0,3}| dot |_dot_"
_DIGIT_NAME_PATTERN = "|".join(_DIGIT_NAMES)
_DOT_CUES = ("dot", *"[({<")

# The bare words "at" and "dot" are ordinary English. Treat the combination as an address only if no determiner follows
# "at" and the domain ends in a common TLD that is not itself a word.
_DETERMINERS = "a|an|the|this|that|each|every|any|one|my|your|his|her|its|our|their"
_COMMON_TLDS = "com|org|net|edu|gov|mil|info|biz|io|ai|co|dev|app|eu|uk|de|fr|es|nl|ch|se|pl|ru|cn|jp|br|ca|au|nz"
_COMMON_TLD_DOMAIN_PATTERN = (
    rf"(?!(?:{_DETERMINERS}) )(?:[a-z0-9-]++(?:{_DOT_PATTERN}))+(?:{_COMMON_TLDS})\b"
)
_BARE_AT_PATTERN = (
    f" at (?=[a-z0-9-]++(?! dot )(?:{_DOT_PATTERN})|{_COMMON_TLD_DOMAIN_PATTERN})"
)

# Applied in this order.
TRANSDUCERS = (
    _make_transducer(_INVISIBLE_CHARS, f"[{_INVISIBLE_CHARS}]+", lambda _: ""),
    _make_transducer(_DOT_CUES, _BARE_AT_PATTERN, lambda _: "@"),
    _make_transducer("[({<@_", _AT_PATTERN, lambda _: "@"),
    _make_transducer(_DOT_CUES, _DOT_PATTERN, lambda _: "."),
    _make_transducer(
        _DIGIT_NAMES,
        rf"\b({_DIGIT_NAME_PATTERN})\b(?:[ -](?=(?:{_DIGIT_NAME_PATTERN})\b))?",
        lambda match: str(_DIGIT_NAMES.index(match[1].lower())),
    ),
    _make_transducer(("plus",), r"\bplus ?(?=[0-9])", lambda _: "+"),
)


class DeobfuscatedText:
    """Holds the deobfuscated ``text``; ``source_span`` maps its offsets back to the source."""

    def __init__(self, source: str):
        self.text = (
            source.translate(_HOMOGLYPHS)
            if _NON_LATIN_PATTERN.search(source)
            else source
        )
        self._passes: list[list[Edit]] = []
        lowered = self.text.lower()
        for transducer in TRANSDUCERS:
            if any(cue in lowered for cue in transducer.cues):
                self.text, edits = transducer.apply(self.text)
                if edits:
                    self._passes.append(edits)
                    lowered = self.text.lower()

    def source_span(self, start: int, end: int) -> tuple[int, int]:
        """Return the source span that produced ``text[start:end]``."""
        for edits in reversed(self._passes):
            start = _map_to_source_span(edits, start)[0]
            end = _map_to_source_span(edits, end - 1)[1]
        return start, end


def _map_to_source_span(edits: list[Edit], place: int) -> tuple[int, int]:
    """Return the span of a transducer's input that produced the output character at offset ``place``."""
    num_preceding = bisect_right(edits, place, key=lambda edit: edit.start)
    if num_preceding:
        edit = edits[num_preceding - 1]
        if place < edit.end:
            return edit.source_start, edit.source_end
        place += edit.source_end - edit.end
    return place, place + 1

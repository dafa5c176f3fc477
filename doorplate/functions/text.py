"""Builders for Spark SQL string expressions.

Every function takes and returns SQL strings. Unlike ``Column`` objects, strings can be compared, so a key shared by
several rules is computed once. They can also be built without a SparkSession, so a rule set is plain data.
"""

from __future__ import annotations

from collections.abc import Iterable

# The characters with the Unicode property White_Space.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# Unicode-aware character classes; the shorthands \d and \s match only ASCII in Java.
DIGIT = r"\p{Nd}"
NON_DIGIT = r"\P{Nd}"
SPACE = r"[\t-\r\x85\p{Z}]"
NON_SPACE = r"[^\t-\r\x85\p{Z}]"


def literal(value: str) -> str:
    """Quote ``value`` as a SQL string literal, escaping backslashes, quotes and ``${...}`` variable substitution."""
    return (
        "'"
        + value.replace("\\", "\\\\").replace("'", "\\'").replace("${", "\\u0024{")
        + "'"
    )


def joined(*exprs: str) -> str:
    """Concatenate the expressions. The result is null if any of them is null."""
    return "(" + " || ".join(exprs) + ")" if exprs else "''"


def replace_literal(text: str, old: str, new: str) -> str:
    """Replace every literal occurrence of ``old``, regardless of word boundaries."""
    return f"replace({text}, {literal(old)}, {literal(new)})"


def without(text: str, characters: Iterable[str]) -> str:
    """Remove all occurrences of the given characters.

    For a few characters, nested ``replace`` calls are faster than ``translate`` and let keys share subexpressions.
    """
    characters = sorted(set(characters))
    if len(characters) > 6:
        return f"translate({text}, {literal(''.join(characters))}, '')"
    for character in characters:
        text = replace_literal(text, character, "")
    return text


def replace_with_spaces(text: str, characters: Iterable[str]) -> str:
    """Replace each of the given characters with a single space."""
    for character in characters:
        text = replace_literal(text, character, " ")
    return text


def trim_chars(text: str, characters: str = WHITE_SPACE) -> str:
    return f"btrim({text}, {literal(characters)})"


def trim_whitespace(side: str, text: str) -> str:
    """Trim whitespace from the LEADING, TRAILING or BOTH ends, with a fast path for ends that are visible ASCII."""
    ends = {
        "LEADING": [text],
        "TRAILING": [f"right({text}, 1)"],
        "BOTH": [text, f"right({text}, 1)"],
    }[side]
    can_skip_trim = all_of(f"{end} >= '!' AND {end} < '~'" for end in ends)
    return (
        f"if({can_skip_trim}, {text}, trim({side} {literal(WHITE_SPACE)} FROM {text}))"
    )


def before(text: str, delimiter: str) -> str:
    """Extract the untrimmed substring before the first delimiter, or the whole text if there is no delimiter."""
    return f"split_part({text}, {literal(delimiter)}, 1)"


def substring_after(text: str, delimiter: str) -> str:
    """Extract the untrimmed substring after the first delimiter, or an empty string if there is no delimiter."""
    delimiter_sql = literal(delimiter)
    return f"substr({text}, instr({text} || {delimiter_sql}, {delimiter_sql}) + {len(delimiter)})"


def extract_match(text: str, pattern: str, group: int = 0) -> str:
    """Extract the first regex match or one of its capture groups. The result is null if that is missing or empty."""
    return f"nullif(regexp_extract({text}, {literal(pattern)}, {group}), '')"


def first_token(text: str) -> str:
    return extract_match(text, f"{NON_SPACE}+")


def last_token(text: str) -> str:
    return extract_match(text, rf"(?:^|{SPACE})({NON_SPACE}+){SPACE}*\z", 1)


def first_number(text: str) -> str:
    """Extract the first number as a string, with any leading hyphens and decimal part: ``A-12B`` gives ``-12``."""
    return extract_match(text, rf"-*{DIGIT}+\.*{DIGIT}*")


def contains_literal(text: str, substring: str) -> str:
    return f"contains({text}, {literal(substring)})"


def matches_regex(text: str, pattern: str) -> str:
    return f"regexp_like({text}, {literal(pattern)})"


def equals(text: str, value: str) -> str:
    return f"{text} = {literal(value)}"


def negate(condition: str) -> str:
    return f"NOT ({condition})"


def all_of(conditions: Iterable[str]) -> str:
    return " AND ".join(f"({condition})" for condition in conditions) or "true"

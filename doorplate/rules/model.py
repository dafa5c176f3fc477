"""Data model for match rules and their join keys."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass, replace

from doorplate.functions.text import joined, literal, trim_chars, without

# Derived columns that the cascade adds for the rules that reference them.
REGISTERED_WITH_UNIT = "registered_with_unit"
"""Whether the sale's saon was populated before any corrections were applied."""
RESPELLED_ADD1 = "respelled_add1"
"""A certificate's add1 after applying the spelling dictionary; null for postcodes not in the dictionary."""
HAS_UNIFORM_SECOND_LINE = "one_second_line"
"""Whether all certificates in the postcode share one add2, as corrected at the first rule that uses this column."""


@dataclass(frozen=True)
class Field:
    """A join key component: a SQL expression over the record, with the characters in ``drop`` removed."""

    expression: str
    drop: str = ""

    def without(self, chars: str) -> Field:
        return Field(self.expression, "".join(sorted(set(self.drop + chars))))

    @property
    def sql(self) -> str:
        return without(self.expression, self.drop)


@dataclass(frozen=True)
class Text:
    """A join key component that is a string literal."""

    value: str

    def without(self, chars: str) -> Text:
        return Text("".join(char for char in self.value if char not in chars))

    @property
    def sql(self) -> str:
        return literal(self.value)


@dataclass(frozen=True)
class Key:
    """A join key of concatenated components. Empty fields keep their separators; a null field never matches."""

    pieces: tuple[Field | Text, ...]

    def without(self, chars: str) -> Key:
        stripped_pieces = (piece.without(chars) for piece in self.pieces)
        return Key(tuple(piece for piece in stripped_pieces if piece != Text("")))

    @property
    def sql(self) -> str:
        return joined(*(piece.sql for piece in self.pieces))


GuardedKey = tuple[Key, tuple[str, ...]]


def build_key(
    *pieces: str | Field | Text, drop: str = "", keep_spaces: bool = False
) -> Key:
    """Build a join key, removing the characters in ``drop`` and, by default, spaces. Strings become a ``Field``."""
    key = Key(
        tuple(Field(piece) if isinstance(piece, str) else piece for piece in pieces)
    )
    return key.without(drop if keep_spaces else drop + " ")


@dataclass(frozen=True)
class Rule:
    """Matches a sale and a certificate in the same postcode if both pass their guards and their keys are equal.

    Guards are SQL predicates over the cleaned columns of their own side. Lower tiers run first, and every rule in a
    tier contributes matches. Entries that share a number are alternative ways to satisfy one rule.

    ``route`` is a sale guard shared by many rules. A rule's certificate key is evaluated only in postcodes where
    at least one unmatched sale satisfies its route.
    """

    number: int
    tier: int
    sale_key: Key
    certificate_key: Key
    sale_guards: tuple[str, ...] = ()
    certificate_guards: tuple[str, ...] = ()
    route: str = "true"

    @property
    def sale_side(self) -> GuardedKey:
        return self.sale_key, (self.route, *self.sale_guards)

    @property
    def certificate_side(self) -> GuardedKey:
        return self.certificate_key, self.certificate_guards

    def reads(self, certificate_column: str) -> bool:
        return any(
            certificate_column in sql
            for sql in (self.certificate_key.sql, *self.certificate_guards)
        )


def filter_rules_by_number(rules: Iterable[Rule], *numbers: int) -> list[Rule]:
    return [rule for rule in rules if rule.number in numbers]


def with_trimmed_sale_keys(rules: Iterable[Rule]) -> list[Rule]:
    """Return the rules with whitespace, including tabs and non-breaking spaces, trimmed from each sale key."""
    return [
        replace(rule, sale_key=Key((Field(trim_chars(rule.sale_key.sql)),)))
        for rule in rules
    ]

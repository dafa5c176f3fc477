"""Parse user-defined match rules from a table."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, Row

from doorplate.functions.addresses import (
    CERTIFICATE_IS_FLAT,
    PAON_HEAD,
    PAON_TAIL,
    SALE_IS_FLAT,
)
from doorplate.functions.text import all_of, negate, replace_literal
from doorplate.rules.model import REGISTERED_WITH_UNIT, Field, Key, Rule, Text

# Key tokens that refer to fields; any other token is treated as a literal.
SALE_KEY_FIELDS = {
    **{name: name for name in ("saon", "paon", "street", "locality", "towncity")},
    "paon_head": PAON_HEAD,
    "paon_tail": PAON_TAIL,
}
CERTIFICATE_KEY_FIELDS = {name: name for name in ("add", "add1", "add2", "add3")}


def read_rules(rules_df: DataFrame) -> list[Rule]:
    """Load the rules, sorted by number. Query plans take them in bounded batches, so any number is supported."""
    return sorted(
        map(rule_from_row, rules_df.toLocalIterator()), key=lambda rule: rule.number
    )


def rule_from_row(row: Row) -> Rule:
    """Build a rule from a table row.

    Concatenates the key tokens, applies the optional replacement to the sale key, then removes ``drop_chars`` from
    both keys.
    """
    sale_key = _parse_key(row.sale_key, SALE_KEY_FIELDS)
    if row.swap_from:
        sale_key = Key(
            (Field(replace_literal(sale_key.sql, row.swap_from, row.swap_to or "")),)
        )
    return Rule(
        number=row.rule_id,
        tier=row.tier,
        sale_key=sale_key.without(row.drop_chars),
        certificate_key=_parse_key(row.certificate_key, CERTIFICATE_KEY_FIELDS).without(
            row.drop_chars
        ),
        certificate_guards=_guards_from_flag(
            CERTIFICATE_IS_FLAT, row.certificate_is_flat
        ),
        route=all_of(
            _guards_from_flag(REGISTERED_WITH_UNIT, row.has_unit)
            + _guards_from_flag(SALE_IS_FLAT, row.sale_is_flat)
        ),
    )


def _parse_key(tokens: list[str | None], fields: Mapping[str, str]) -> Key:
    return Key(
        tuple(
            Field(fields[token]) if token in fields else Text(token or "")
            for token in tokens
        )
    )


def _guards_from_flag(condition: str, flag: bool | None) -> tuple[str, ...]:
    if flag is None:
        return ()
    return (condition if flag else negate(condition),)

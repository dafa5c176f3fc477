"""Reference implementations of the jobs in DuckDB SQL over the input tables. Tests compare job output against them.

The statements live in the ``sql`` directories next to the jobs. They favour obvious correctness over scalability.
A statement can reference another by name, and ``name(input := other)`` references it with one input overridden.
"""

from __future__ import annotations

import re
from collections.abc import Mapping
from functools import cache
from importlib import resources

from doorplate.functions.text import all_of
from doorplate.rules.book import STANDARD_RULES

_TABLE_REF_PATTERN = re.compile(
    r"(?<=FROM |JOIN )(?P<name>\w+)(?:\((?P<inputs>\w+ := \w+(?:, \w+ := \w+)*)\))?"
)


def is_defined(name: str) -> bool:
    return name in _load_statements()


def build_job_sql(name: str, **input_overrides: str) -> str:
    """Build a self-contained query for the job, with its dependencies included as common table expressions."""
    aliases: dict[str, str] = {}

    def add_cte(table: str, overrides: Mapping[str, str]) -> str:
        if table in overrides or not is_defined(table):
            return overrides.get(table, table)

        def resolve_reference(reference: re.Match) -> str:
            inputs = re.findall(r"(\w+) := (\w+)", reference["inputs"] or "")
            return add_cte(
                reference["name"],
                {**overrides, **{old: add_cte(new, overrides) for old, new in inputs}},
            )

        statement = _TABLE_REF_PATTERN.sub(resolve_reference, _load_statements()[table])
        return aliases.setdefault(statement, f"{table}_{len(aliases)}")

    result_alias = add_cte(
        name, {old: add_cte(new, {}) for old, new in input_overrides.items()}
    )
    ctes = ",\n".join(
        f"{alias} AS MATERIALIZED (\n{statement})"
        for statement, alias in aliases.items()
    )
    return f"WITH {ctes}\nSELECT * FROM {result_alias}"


@cache
def _load_statements() -> dict[str, str]:
    sql_dirs = (
        resources.files(f"doorplate.{package}") / "sql"
        for package in ("plans", "streaming")
    )
    files = (file for sql_dir in sql_dirs for file in sql_dir.iterdir())
    return {
        file.name.removesuffix(".sql"): file.read_text(encoding="utf-8")
        for file in files
    } | _build_rule_statements()


def _build_rule_statements() -> dict[str, str]:
    """Generate SQL for the standard rules table and for each rule's sale and certificate join keys."""
    sale_queries, certificate_queries = [], []
    for rule_index, rule in enumerate(STANDARD_RULES):
        in_epoch = f"{rule.number} BETWEEN first_rule AND last_rule"
        sale_queries.append(
            f"SELECT transaction_uid, postcode, {rule_index} AS entry, {rule.sale_key.sql} AS key, "
            f"{rule.number} AS rule_no, {rule.tier} AS tier "
            f"FROM sales_by_epoch WHERE {all_of([in_epoch, rule.route, *rule.sale_guards])}"
        )
        certificate_queries.append(
            f"SELECT certificate_id, postcode, {rule_index} AS entry, {rule.certificate_key.sql} AS key "
            f"FROM certificates_by_epoch WHERE {all_of([in_epoch, *rule.certificate_guards])}"
        )
    rule_tiers = ", ".join(
        map(str, sorted({(rule.number, rule.tier) for rule in STANDARD_RULES}))
    )
    return {
        "standard_rules": f"SELECT * FROM (VALUES {rule_tiers}) book (rule_no, tier)",
        "sale_rule_keys": to_duckdb_dialect("\nUNION ALL ".join(sale_queries)),
        "certificate_rule_keys": to_duckdb_dialect(
            "\nUNION ALL ".join(certificate_queries)
        ),
    }


def to_duckdb_dialect(sql: str) -> str:
    """Translate the rules' Spark SQL to DuckDB. Only escapes, regex backreferences and ``regexp_like`` differ."""
    replacements = {
        "\\'": "''",
        "\\\\": "\\",
        "$1$2": r"\1\2",
        "regexp_like": "regexp_matches",
    }
    return re.sub(
        "|".join(map(re.escape, replacements)),
        lambda match: replacements[match[0]],
        sql,
    )

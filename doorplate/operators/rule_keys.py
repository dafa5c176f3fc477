"""Compute the match keys of rules, and compare them as strings when there are few rules or pairs."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from contextlib import AbstractContextManager
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from doorplate.functions.text import all_of, contains_literal, joined, without
from doorplate.operators.joins import lookup
from doorplate.rules.model import Field, GuardedKey, Key, Rule, Text
from doorplate.session import materialize, tuned

RULES_PER_PLAN = 1024

_RARE_PUNCTUATION = "'-./"


def wide_projection_tuning(spark: SparkSession) -> AbstractContextManager[None]:
    """Return a context manager that tunes Spark for actions that compute many keys per record.

    Wide projections are excluded from whole-stage code generation: fused into one method they exceed the JIT size
    limit and run three times slower. Small partitions are not coalesced, since each row is expensive to process.
    Parquet dictionary encoding is disabled because the stored hashes rarely repeat.
    """
    settings = {
        "spark.sql.codegen.maxFields": "24",
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
        "parquet.enable.dictionary": "false",
    }
    return tuned(spark, settings)


def numbers(values: Iterable[int], data_type: str = "int") -> str:
    """Return SQL for an array literal."""
    return f"CAST(array({', '.join(map(str, values))}) AS array<{data_type}>)"


def _get_dropped_punctuation(piece: Field | Text) -> set[str]:
    return (
        set(piece.drop) & set(_RARE_PUNCTUATION) if isinstance(piece, Field) else set()
    )


def skip_rare_punctuation_removal(key: Key) -> Key:
    """Return a copy of ``key`` that keeps rare punctuation. The two are equivalent for records that contain none."""
    return Key(
        tuple(
            (
                replace(piece, drop="".join(sorted(set(piece.drop) - punctuation)))
                if (punctuation := _get_dropped_punctuation(piece))
                else piece
            )
            for piece in key.pieces
        )
    )


def has_rare_punctuation_sql(keys: Iterable[Key]) -> str:
    """Return SQL that checks for rare punctuation in any expression from which the keys remove it."""
    expressions = dict.fromkeys(
        piece.expression
        for key in keys
        for piece in key.pieces
        if _get_dropped_punctuation(piece)
    )
    concatenated = f"concat_ws('', {', '.join(sorted(expressions))})"
    return (
        " OR ".join(contains_literal(concatenated, char) for char in _RARE_PUNCTUATION)
        if expressions
        else "false"
    )


def with_keys(
    records: DataFrame, keys: Iterable[GuardedKey], passthrough_columns: Sequence[str]
) -> DataFrame:
    """Select ``passthrough_columns`` and a ``keys`` array whose elements are null where a guard fails.

    Common subexpressions are computed once, and rare punctuation is stripped only from records that contain it.
    """
    keys = list(keys)
    has_punctuation = has_rare_punctuation_sql(key for key, _ in keys)
    base_aliases: dict[str, str] = {}
    stripped_aliases: dict[str, str] = {}

    def get_alias(sql: str) -> str:
        return base_aliases.setdefault(sql, f"_plain{len(base_aliases)}")

    def get_piece_alias(piece: Field | Text, unstripped_piece: Field | Text) -> str:
        base_alias = get_alias(unstripped_piece.sql)
        if not (punctuation := _get_dropped_punctuation(piece)):
            return base_alias
        return stripped_aliases.setdefault(
            f"if({get_alias(has_punctuation)}, {without(base_alias, punctuation)}, {base_alias})",
            f"_cleared{len(stripped_aliases)}",
        )

    key_exprs = [
        f"if({all_of(map(get_alias, guards))}, {joined(*map(get_piece_alias, key.pieces, skip_rare_punctuation_removal(key).pieces))}, NULL)"
        for key, guards in keys
    ]
    return (
        records.selectExpr(
            *passthrough_columns,
            *(f"{sql} AS {name}" for sql, name in base_aliases.items()),
        )
        .selectExpr(
            "*", *(f"{sql} AS {name}" for sql, name in stripped_aliases.items())
        )
        .selectExpr(
            *passthrough_columns,
            f"CAST(array({', '.join(key_exprs)}) AS array<string>) AS keys",
        )
    )


def match_pairs_by_rule(
    sales: DataFrame, certificates: DataFrame, rules: Sequence[Rule]
) -> DataFrame:
    """Evaluate a few rules independently, returning one row per rule and sale-certificate pair with equal keys.

    ``slot`` is the rule's position in ``rules``. Sale guards filter rows; certificate guards only set ``accepted``.
    """
    sale_keys = with_keys(
        sales, (rule.sale_side for rule in rules), ["transaction_uid", "postcode"]
    ).selectExpr("transaction_uid", "postcode", "posexplode_outer(keys) AS (slot, key)")
    key_structs = (
        f"struct({r.certificate_key.sql} AS key, {all_of(r.certificate_guards)} AS accepted)"
        for r in rules
    )
    certificate_keys = certificates.selectExpr(
        "certificate_id",
        "postcode",
        f"posexplode(array({', '.join(key_structs)})) AS (slot, entry)",
    ).select("certificate_id", "postcode", "slot", "entry.*")
    pairs = lookup(
        sale_keys.filter("key IS NOT NULL"),
        certificate_keys,
        ["postcode", "slot", "key"],
        "inner",
    )
    return pairs.withColumn(
        "rule_no", F.expr(f"{numbers(rule.number for rule in rules)}[slot]")
    ).drop("key")


def with_matching_rules(
    pairs: DataFrame, sales: DataFrame, certificates: DataFrame, rules: Sequence[Rule]
) -> DataFrame:
    """Add ``rule_nos``, the rules that match each pair. Pairs whose sale or certificate is missing are dropped."""
    evaluated = _match_rule_batch(pairs, sales, certificates, rules[:RULES_PER_PLAN])
    for start in range(RULES_PER_PLAN, len(rules), RULES_PER_PLAN):
        previous = materialize(evaluated.withColumnRenamed("rule_nos", "earlier_nos"))
        evaluated = _match_rule_batch(
            previous, sales, certificates, rules[start : start + RULES_PER_PLAN]
        )
        evaluated = evaluated.select(
            *pairs.columns, F.array_union("earlier_nos", "rule_nos").alias("rule_nos")
        )
    return evaluated


def _match_rule_batch(
    pairs: DataFrame, sales: DataFrame, certificates: DataFrame, rules: Sequence[Rule]
) -> DataFrame:
    sale_sides = list(dict.fromkeys(rule.sale_side for rule in rules))
    certificate_sides = list(dict.fromkeys(rule.certificate_side for rule in rules))
    records = lookup(
        pairs,
        sales.selectExpr("transaction_uid", "struct(*) AS sale"),
        ["transaction_uid"],
        "inner",
    )
    records = lookup(records, certificates, ["certificate_id"], "inner")
    records = with_keys(
        records, certificate_sides, [*pairs.columns, "postcode", "sale"]
    ).selectExpr(
        *pairs.columns,
        "if(postcode = sale.postcode, keys, NULL) AS theirs",
        *(f"sale.{name}" for name in sales.columns if name not in pairs.columns),
    )
    sale_key = f"pair.keys[{numbers(sale_sides.index(rule.sale_side) for rule in rules)}[slot]]"
    certificate_key = f"pair.theirs[{numbers(certificate_sides.index(rule.certificate_side) for rule in rules)}[slot]]"
    matching_rules = f"filter({numbers((rule.number for rule in rules), 'bigint')}, (_, slot) -> {sale_key} = {certificate_key})"
    # Binding both arrays to ``pair`` stops the optimizer from recomputing them for every rule.
    rule_nos = f"array_distinct(transform(array(struct(keys, theirs)), pair -> {matching_rules})[0]) AS rule_nos"
    return with_keys(records, sale_sides, [*pairs.columns, "theirs"]).selectExpr(
        *pairs.columns, rule_nos
    )

"""Postcode-scoped address edits: the spelling dictionary and the ordered corrections.

Both lists grow with the data, so they are joined by postcode and never collected or force-broadcast. Edits within
a postcode depend on each other's results, so they are applied to each record in order, in batches of bounded size.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from doorplate.functions.text import literal, replace_literal, trim_chars
from doorplate.operators.cleaning import ADDRESS_LINES
from doorplate.operators.joins import lookup
from doorplate.operators.ordering import with_running_totals
from doorplate.session import collect_metrics, materialize, materialize_sized

SALE_TARGET_FIELDS = ("saon", "paon")
CERTIFICATE_TARGET_FIELDS = ADDRESS_LINES

# Maximum number of edits per postcode collected into one array. Longer lists need additional joins.
EDITS_PER_BATCH = 1024

_CHANGE_LOG_SCHEMA = (
    "array<struct<from_rule: int, correction_id: bigint, value: string>>"
)


def _escape_replacement(replacement: str) -> str:
    """Escape characters that ``regexp_replace`` would interpret as a group reference."""
    return replace_literal(replace_literal(replacement, "\\", "\\\\"), "$", "\\$")


class ValidatedEditList(NamedTuple):
    entries: int = 0
    checksum: int | None = None


def _validate_patterns(
    edits: DataFrame, pattern_column: str, list_name: str
) -> ValidatedEditList:
    """Compile every pattern eagerly, so the job fails fast on an invalid one even if it applies to no address."""
    compiled = edits.selectExpr(
        f"regexp_replace('', {pattern_column}, '') AS tried",
        "xxhash64(to_json(struct(*))) AS entry",
    )
    try:
        return ValidatedEditList(
            **collect_metrics(compiled, entries="count(*)", checksum="bit_xor(entry)")
        )
    except PySparkException as error:
        if error.getCondition() != "INVALID_PARAMETER_VALUE.PATTERN":
            raise
        raise ValueError(
            f"Invalid pattern in the {list_name}: {error.getMessageParameters()['value']}"
        ) from error


def trim_dictionary(raw_dictionary: DataFrame) -> DataFrame:
    """Drop entries with a null postcode and trim the text columns."""
    return raw_dictionary.filter("postcode IS NOT NULL").selectExpr(
        "entry_id",
        *(f"{trim_chars(name)} AS {name}" for name in ("postcode", "add1", "street")),
    )


def check_dictionary(dictionary: DataFrame) -> ValidatedEditList:
    return _validate_patterns(dictionary, "add1", "address dictionary")


def check_corrections(corrections: DataFrame) -> ValidatedEditList:
    return _validate_patterns(corrections, "find_pattern", "address corrections")


def load_dictionary(raw_dictionary: DataFrame) -> DataFrame:
    """Return the trimmed dictionary. Raises ValueError on an invalid pattern."""
    entries = trim_dictionary(raw_dictionary)
    check_dictionary(entries)
    return entries


def load_corrections(raw_corrections: DataFrame) -> DataFrame:
    """Return the corrections untrimmed, since whitespace is significant. Raises ValueError on an invalid pattern."""
    check_corrections(raw_corrections)
    return raw_corrections


def apply_spelling_dictionary(
    certificates: DataFrame,
    dictionary: DataFrame,
    output_column: str,
    hashed: str | None = None,
) -> DataFrame:
    """Add ``output_column``, the respelled add1, and ``entries``. Both are null for postcodes not in the dictionary.

    If a postcode has k entries, only the first is used, and it is applied k times. Existing links depend on this
    behaviour; to apply several different edits in one postcode, list them as corrections. ``hashed`` optionally names
    a precomputed postcode hash column (see ``lookup``).
    """
    first_entries = dictionary.groupBy("postcode").agg(
        F.count("*").alias("entries"),
        F.expr("min_by(coalesce(add1, ''), entry_id) AS _pattern"),
        F.expr(
            f"""min_by({_escape_replacement("coalesce(street, '')")}, entry_id) AS _replacement"""
        ),
    )
    respelled_sql = """CASE WHEN _pattern = '' THEN add1 WHEN _pattern <> '' THEN
        aggregate(sequence(1, entries), add1, (line, _) -> regexp_replace(line, _pattern, _replacement)) END"""
    joined = lookup(certificates, first_entries, ["postcode"], hashed=hashed)
    return joined.withColumn(output_column, F.expr(respelled_sql)).drop(
        "_pattern", "_replacement"
    )


def _with_changes(
    records: DataFrame,
    corrections: DataFrame,
    fields: Sequence[str],
    entries: int | None = None,
    hashed: str | None = None,
) -> DataFrame:
    """Add ``_<field>_changes`` for each field: an ordered log of the edits that changed it and the resulting values.

    The arrays are null for postcodes without edits, so those records add almost no overhead.
    """
    edits = corrections.filter(
        F.col("target_field").isin(*fields) & (F.col("find_pattern") != "")
    )
    unedited = records.selectExpr(
        "*",
        *(
            f"CAST(NULL AS {_CHANGE_LOG_SCHEMA}) AS _{field}_changes"
            for field in fields
        ),
    )
    max_edits_per_postcode = entries
    if max_edits_per_postcode is None or max_edits_per_postcode > EDITS_PER_BATCH:
        max_edits_per_postcode = (
            edits.groupBy("postcode").count().agg(F.max("count")).first()[0] or 0
        )
    if max_edits_per_postcode <= EDITS_PER_BATCH:
        return _apply_edit_batch(unedited, edits, fields, hashed)

    sort_key = F.struct("from_rule", "correction_id")
    numbered_edits = with_running_totals(
        edits.withColumn("edits", F.lit(1)), ["postcode"], sort_key, ["edits"]
    )
    batched_edits = materialize_sized(
        numbered_edits.withColumn(
            "batch", F.expr(f"(edits_to_date - 1) DIV {EDITS_PER_BATCH}")
        )
    )
    after_first_batch = materialize(
        _apply_edit_batch(unedited, batched_edits.filter("batch = 0"), fields)
    )
    multi_batch_postcodes = (
        batched_edits.filter("batch = 1").select("postcode").distinct()
    )
    multi_batch_records = lookup(
        after_first_batch, multi_batch_postcodes, ["postcode"], "left_semi"
    )
    for batch in range(1, (max_edits_per_postcode - 1) // EDITS_PER_BATCH + 1):
        multi_batch_records = materialize(
            _apply_edit_batch(
                multi_batch_records,
                batched_edits.filter(F.col("batch") == batch),
                fields,
            )
        )
    return lookup(
        after_first_batch, multi_batch_postcodes, ["postcode"], "left_anti"
    ).unionByName(multi_batch_records)


def _apply_edit_batch(
    records: DataFrame,
    edits: DataFrame,
    fields: Sequence[str],
    hashed: str | None = None,
) -> DataFrame:
    """Apply one batch of each postcode's edits, appending the changes to each record's ``_<field>_changes``."""
    edit_struct = f"struct(from_rule, correction_id, target_field, find_pattern, {_escape_replacement('replacement')} AS text)"
    edits_by_postcode = edits.groupBy("postcode").agg(
        F.expr(f"sort_array(collect_list({edit_struct})) AS _edits")
    )

    def extend_change_log(field: str) -> Column:
        current_value = f"coalesce(try_element_at(log, -1).value, {field})"
        edited_value = f"regexp_replace({current_value}, edit.find_pattern, edit.text)"
        log_entry = f"named_struct('from_rule', edit.from_rule, 'correction_id', edit.correction_id, 'value', {edited_value})"
        merge_sql = f"if(edit.target_field = {literal(field)} AND {edited_value} <> {current_value}, concat(log, array({log_entry})), log)"
        initial_log = (
            f"coalesce(_{field}_changes, CAST(array() AS {_CHANGE_LOG_SCHEMA}))"
        )
        return F.expr(
            f"coalesce(aggregate(_edits, {initial_log}, (log, edit) -> {merge_sql}), _{field}_changes)"
        )

    updated_logs = {f"_{field}_changes": extend_change_log(field) for field in fields}
    return (
        lookup(records, edits_by_postcode, ["postcode"], hashed=hashed)
        .withColumns(updated_logs)
        .drop("_edits")
    )


def _value_after_changes_sql(field: str, rule_comparison: str) -> str:
    """Return SQL for the field's value after the changes whose from_rule satisfies ``rule_comparison``."""
    return f"coalesce(try_element_at(filter(_{field}_changes, c -> c.from_rule {rule_comparison}), -1).value, {field})"


def apply_corrections(
    records: DataFrame, corrections: DataFrame, fields: Sequence[str], at_rule: int
) -> DataFrame:
    """Apply the corrections in effect at rule ``at_rule``. ``changed`` flags records where any field was modified."""
    with_change_logs = _with_changes(
        records, corrections.filter(F.col("from_rule") <= at_rule), fields
    )
    field_exprs = {
        field: _value_after_changes_sql(field, f"<= {at_rule}") for field in fields
    }
    is_changed_sql = " OR ".join(
        f"{expr} <> {field}" for field, expr in field_exprs.items()
    )
    return with_change_logs.selectExpr(
        *(f"{field_exprs.get(c, c)} AS {c}" for c in records.columns),
        f"{is_changed_sql} AS changed",
    )


def build_record_versions(
    records: DataFrame,
    corrections: DataFrame | None,
    fields: Sequence[str],
    first_rule: int,
    entries: int | None = None,
    hashed: str | None = None,
) -> DataFrame:
    """Return one row per record version, valid from ``from_rule`` (inclusive) to ``next_rule`` (exclusive).

    A null bound is open-ended, so an unchanged record keeps a single row with two null bounds. No edit takes effect
    before ``first_rule``. If ``entries``, the number of corrections, is known and fits in one batch, the per-postcode
    count is skipped. ``hashed`` optionally names a precomputed postcode hash column (see ``lookup``).
    """
    if corrections is None:
        return records.selectExpr(
            "*", "int(NULL) AS from_rule", "int(NULL) AS next_rule"
        )
    from_rules = " || ".join(f"_{field}_changes.from_rule" for field in fields)
    version_boundaries = (
        f"transform({from_rules}, rule -> greatest(rule, {first_rule}))"
    )
    field_exprs = {
        field: _value_after_changes_sql(field, "<= from_rule") for field in fields
    }
    return (
        _with_changes(records, corrections, fields, entries, hashed)
        .selectExpr(
            "*",
            f"array(CAST(NULL AS int)) || sort_array(array_distinct({version_boundaries})) AS _switches",
        )
        .selectExpr("*", "posexplode_outer(_switches) AS (_position, from_rule)")
        .selectExpr(
            *(f"{field_exprs.get(c, c)} AS {c}" for c in records.columns),
            "from_rule",
            "get(_switches, _position + 1) AS next_rule",
        )
    )


def version_valid_at_sql(rule_no: str) -> str:
    """Return a SQL predicate for whether a row of ``build_record_versions`` is valid at the given rule."""
    return f"NOT coalesce({rule_no} < from_rule OR {rule_no} >= next_rule, false)"


def build_field_history(
    records: DataFrame, corrections: DataFrame, fields: Sequence[str], id_column: str
) -> DataFrame:
    """Return one row per record, field and from_rule where the value differs from its value at the previous rule."""

    def history_sql(field: str) -> str:
        is_changed_sql = f"{_value_after_changes_sql(field, '< rule')} <> {_value_after_changes_sql(field, '<= rule')}"
        rules_with_changes = f"filter(array_distinct(_{field}_changes.from_rule), rule -> {is_changed_sql})"
        return f"""transform({rules_with_changes}, (rule, position) -> struct(
            {literal(field)} AS target_field, rule AS from_rule, get({rules_with_changes}, position + 1) AS next_rule,
            {_value_after_changes_sql(field, '< rule')} AS old_value, {_value_after_changes_sql(field, '<= rule')} AS new_value))"""

    return _with_changes(records, corrections, fields).selectExpr(
        f"CAST({id_column} AS string) AS record_id",
        f"inline({' || '.join(map(history_sql, fields))})",
    )


def count_correction_usage(
    records: DataFrame, corrections: DataFrame, fields: Sequence[str]
) -> DataFrame:
    """Count the records ``in_scope`` and ``changed`` for each correction that targets one of the fields (null if none)."""
    postcode_counts = records.groupBy("postcode").agg(F.count("*").alias("in_scope"))
    applied_ids_sql = " || ".join(f"_{field}_changes.correction_id" for field in fields)
    changed_counts = (
        _with_changes(records, corrections, fields)
        .selectExpr(f"explode({applied_ids_sql}) AS correction_id")
        .groupBy("correction_id")
        .agg(F.count("*").alias("changed"))
    )
    in_scope_counts = lookup(
        corrections.filter(F.col("target_field").isin(*fields)),
        postcode_counts,
        ["postcode"],
    )
    return in_scope_counts.join(changed_counts, "correction_id", "left").select(
        "correction_id", "in_scope", "changed"
    )

"""Evaluate hundreds of rules with one equi-join.

For a typical address most rules produce the same few key values, so each record emits one row per *distinct* value,
with a bitset of the rules that produce it. The two sides are joined on the value, and a rule matches the pair if its
bit is set on both sides.

Many keys differ only in which rare punctuation they remove. For a record without such punctuation they are
deduplicated within the row: one key is built and carries the rule bits of all of them. Keys that turn out equal for
other reasons are deduplicated within the task. Comparing all keys within the row instead generates so much code that
it runs slower.

The join key is a 128-bit hash of postcode and key, stored in the columns ``high`` and ``low``. If the records are
pre-partitioned by postcode, the join is partition-local. Otherwise the hashes are shuffled, which spreads a skewed
postcode across the cluster.

Most certificate hashes match nothing. A fixed-size Bloom filter per postcode (the ``sieve`` column), built from the
sale hashes, drops most of those before the join. It has no false negatives; in a very large postcode it simply
saturates and lets every row through.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from doorplate.operators.blocks import BLOCK_HASH_SQL
from doorplate.operators.corrections import version_valid_at_sql
from doorplate.operators.joins import fingerprint, join_on_fingerprint
from doorplate.operators.rule_keys import (
    has_rare_punctuation_sql,
    numbers,
    skip_rare_punctuation_removal,
    with_keys,
)
from doorplate.rules.model import GuardedKey, Key, Rule

KEY_HASH_COLUMNS = ["high", "low"]

# Identifies a key group: the certificates that share a key hash under one entry of a rule.
KEY_GROUP_COLUMNS = [*KEY_HASH_COLUMNS, "rule_no", "slot"]

BLOOM_FILTER_WORDS = 16

_SIEVE_WORD = f"int(shiftright(high, 6) & {BLOOM_FILTER_WORDS - 1})"
_SIEVE_BIT = "shiftleft(1L, int(high & 63))"


def _get_bitset_word(slots: Iterable[int], index: int) -> int:
    """Return the signed 64-bit word at ``index`` of a bitset."""
    bits = sum(1 << slot % 64 for slot in slots if slot // 64 == index)
    return bits - (bits >> 63 << 64)


def _bits_from_slot_sql(words: Sequence[str]) -> str:
    cases = " ".join(
        f"WHEN slot < {64 * index + 64} THEN {word}" for index, word in enumerate(words)
    )
    return f"shiftright(CASE {cases} END, slot % 64)"


def build_block_bloom_filters(sale_hashes: DataFrame) -> DataFrame:
    """Build a Bloom filter of the sale key hashes for each ``block``, in the column ``sieve``."""
    words = (
        F.expr(f"bit_or(if({_SIEVE_WORD} = {word}, {_SIEVE_BIT}, 0L))")
        for word in range(BLOOM_FILTER_WORDS)
    )
    return sale_hashes.groupBy("block").agg(F.array(*words).alias("sieve"))


def expand_hits_to_certificates(hits: DataFrame, members: DataFrame) -> DataFrame:
    """Expand each hit to one row per certificate in its key group, also joining on ``block`` if ``members`` has it."""
    renamed_members = members.withColumnsRenamed(
        {"rule_no": "_rule_no", "slot": "_slot", "block": "_block"}
    ).hint("merge")
    join_condition = "(rule_no ^ _rule_no) | (slot ^ _slot) = 0"
    if "block" in members.columns:
        join_condition += " AND block = _block"
    return join_on_fingerprint(
        hits, renamed_members, KEY_HASH_COLUMNS, where=join_condition
    ).drop("_rule_no", "_slot", "_block")


class Matcher:
    """Builds the joins for one batch of rules. A rule's position in the batch, its ``slot``, is also its bit index.

    With ``prepartitioned``, the records are already partitioned by ``block`` and nothing is shuffled.
    """

    def __init__(self, rules: Sequence[Rule], prepartitioned: bool = False):
        self.rules = rules
        self._dealt = prepartitioned
        self._block = ["block"] if prepartitioned else []
        self._words = [
            f"bits{index}" for index in range(max(len(rules) + 63, 64) // 64)
        ]
        self._sale_keys: dict[GuardedKey, list[int]] = {}
        self._certificate_keys: dict[GuardedKey, list[int]] = {}
        for slot, rule in enumerate(rules):
            self._sale_keys.setdefault(rule.sale_side, []).append(slot)
            self._certificate_keys.setdefault(rule.certificate_side, []).append(slot)

    def sale_values(self, sales: DataFrame, id_columns: Sequence[str]) -> DataFrame:
        """Return the key hash rows of the sales, with their ``id_columns`` and postcode ``block``."""
        sales_with_block = (
            sales
            if "block" in sales.columns
            else sales.withColumn("block", F.expr(BLOCK_HASH_SQL))
        )
        return self._values(sales_with_block, [*id_columns, "block"], self._sale_keys)

    def certificate_values(self, certificates: DataFrame) -> DataFrame:
        """Return the key hash rows of the certificates, pruned by the Bloom filter in ``sieve`` if present."""
        return self._values(
            certificates, ["certificate_id", *self._block], self._certificate_keys
        )

    def hits(
        self,
        sale_hashes: DataFrame,
        id_columns: Sequence[str],
        certificate_hashes: DataFrame,
    ) -> DataFrame:
        """Return the ``id_columns``, slot, tier and key group for each sale and rule that matches any certificate.

        Certificates are first aggregated to one row per hash, so the join does not fan out however many share it. The
        bitset is unpacked a byte at a time, so that the many zero bytes are not exploded into a row per rule.
        """
        bitset_aggs = (F.bit_or(word).alias(f"their_{word}") for word in self._words)
        certificate_bitsets = certificate_hashes.groupBy(
            *KEY_HASH_COLUMNS, *self._block
        ).agg(*bitset_aggs)
        common_bits = [f"({word} & their_{word})" for word in self._words]
        return (
            self._join_on_value(
                sale_hashes, certificate_bitsets, f"{' | '.join(common_bits)} <> 0"
            )
            .selectExpr(
                "*", f"explode({numbers(range(0, len(self.rules), 8))}) AS slot"
            )
            .selectExpr(
                *id_columns,
                *KEY_HASH_COLUMNS,
                "slot AS first_slot",
                f"{_bits_from_slot_sql(common_bits)} & 255 AS byte",
            )
            .filter("byte <> 0")
            .selectExpr("*", f"explode({numbers(range(8))}) AS bit")
            .filter("bit_get(byte, bit) = 1")
            .withColumn("slot", F.col("first_slot") + F.col("bit"))
            .selectExpr(
                *id_columns,
                *KEY_HASH_COLUMNS,
                "slot",
                f"{numbers((rule.number for rule in self.rules), 'bigint')}[slot] AS rule_no",
                f"{numbers(rule.tier for rule in self.rules)}[slot] AS tier",
            )
        )

    def members(
        self, key_groups: DataFrame, certificate_hashes: DataFrame
    ) -> DataFrame:
        """Return one row per certificate in each of the distinct ``key_groups``, with the group's ``block``."""
        matched = self._join_on_value(
            certificate_hashes,
            key_groups,
            f"{_bits_from_slot_sql(self._words)} & 1 = 1",
        )
        matched = matched.select(*KEY_GROUP_COLUMNS, "certificate_id", "block")
        return matched.distinct() if self._dealt else matched

    def _join_on_value(
        self, left: DataFrame, right: DataFrame, condition: str
    ) -> DataFrame:
        """Join on the key hash. Hints prevent a broadcast, as hash rows outnumber the records Spark estimates from."""
        if not self._dealt:
            return join_on_fingerprint(
                left, right.hint("merge"), KEY_HASH_COLUMNS, where=condition
            )
        build_side = right.withColumnRenamed("block", "_block").hint("shuffle_hash")
        return join_on_fingerprint(
            left, build_side, KEY_HASH_COLUMNS, where=f"block = _block AND {condition}"
        ).drop("_block")

    def _values(
        self,
        records: DataFrame,
        id_columns: Sequence[str],
        slots_by_key: dict[GuardedKey, list[int]],
    ) -> DataFrame:
        """Return one row per record and key hash, deduplicated if the rows are going to be shuffled.

        Repartitioning by id first balances the work and lets duplicate hashes be merged before any key is shuffled.
        """
        rows = self._keys(
            records if self._dealt else records.repartition(*id_columns),
            id_columns,
            slots_by_key,
        )
        rows = rows.selectExpr("*", *fingerprint(["postcode", "key"], KEY_HASH_COLUMNS))
        if "sieve" in rows.columns:
            rows = rows.filter(f"sieve[{_SIEVE_WORD}] & {_SIEVE_BIT} <> 0")
        if self._dealt:
            return rows.select(*id_columns, *KEY_HASH_COLUMNS, *self._words)
        return rows.groupBy(*id_columns, *KEY_HASH_COLUMNS).agg(
            *(F.bit_or(word).alias(word) for word in self._words)
        )

    def _keys(
        self,
        records: DataFrame,
        id_columns: Sequence[str],
        slots_by_key: dict[GuardedKey, list[int]],
    ) -> DataFrame:
        """Return one row per record and generated ``key``, with the bitset of the rules that the key represents."""
        variant_groups: dict[GuardedKey, list[GuardedKey]] = {}
        for key, guards in slots_by_key:
            variant_groups.setdefault(
                (skip_rare_punctuation_removal(key), guards), []
            ).append((key, guards))
        canonical_keys = [first for first, *_ in variant_groups.values()]
        variant_keys = [
            variant for _, *rest in variant_groups.values() for variant in rest
        ]
        has_punctuation = has_rare_punctuation_sql(key for key, _ in slots_by_key)
        # The last element is an empty sentinel key, non-null only if the record contains rare punctuation.
        keys_to_build = [
            *canonical_keys,
            *((key, (has_punctuation, *guards)) for key, guards in variant_keys),
            (Key(()), (has_punctuation,)),
        ]
        merged_slots = [
            [slot for variant in group for slot in slots_by_key[variant]]
            for group in variant_groups.values()
        ]
        slots_by_entry = [
            *merged_slots,
            *(slots_by_key[key] for key in [*canonical_keys, *variant_keys]),
        ]
        entry_arrays = numbers(range(len(merged_slots))), numbers(
            range(len(merged_slots), len(slots_by_entry))
        )

        active_rule_masks = {
            word: F.expr(self._in_force(index))
            for index, word in enumerate(self._words)
        }
        passthrough_columns = [
            *id_columns,
            "postcode",
            *({"sieve"} & set(records.columns)),
        ]
        bitset_exprs = (
            f"{word} & {numbers((_get_bitset_word(slots, index) for slots in slots_by_entry), 'bigint')}[entry] AS {word}"
            for index, word in enumerate(self._words)
        )
        return (
            with_keys(
                records.withColumns(active_rule_masks),
                keys_to_build,
                [*passthrough_columns, *self._words],
            )
            .selectExpr(
                "*",
                f"explode(if(keys[{len(slots_by_key)}] IS NULL, {', '.join(entry_arrays)})) AS entry",
            )
            .selectExpr(
                *passthrough_columns,
                f"keys[if(entry < {len(merged_slots)}, entry, entry - {len(merged_slots)})] AS key",
                *bitset_exprs,
            )
            .filter("key IS NOT NULL")
        )

    def _in_force(self, index: int) -> str:
        """Return SQL for one bitset word of the rules that apply to this version of a record.

        All rules apply unless a correction split the record into versions.
        """
        rule_numbers = numbers(
            (rule.number for rule in self.rules[64 * index : 64 * index + 64]), "bigint"
        )
        bits = f"transform({rule_numbers}, (n, bit) -> if({version_valid_at_sql('n')}, shiftleft(1L, bit), 0L))"
        return f"if(from_rule IS NULL AND next_rule IS NULL, -1L, aggregate({bits}, 0L, (word, bit) -> word | bit))"

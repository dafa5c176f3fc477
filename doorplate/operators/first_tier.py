"""The three basic first-tier matching rules, which produce most links and feed the reports and analyses.

They share one certificate key, and their sale keys differ only in commas and whitespace. A single lazy join on the
address with those stripped therefore finds all their pairs, with one row per record on each side. It also works on
streaming DataFrames.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from doorplate.functions.text import SPACE, contains_literal, literal
from doorplate.operators import choice, timeline
from doorplate.operators.blocks import BlockPartitioning, block_tuning
from doorplate.operators.cascade import CROWDED_ABOVE
from doorplate.operators.joins import lookup, bloom_prefilter
from doorplate.rules.book import FIRST_TIER_RULES
from doorplate.session import materialize, materialize_all

# Certificates with equal values in these columns link to the same sales.
ADDRESS_JOIN_KEYS = ["postcode", "key"]

# The only sale columns that the three rules read.
SALE_ADDRESS = ["postcode", "saon", "paon", "street"]

(_CERTIFICATE_KEY,) = {rule.certificate_key for rule in FIRST_TIER_RULES}
_SALE_KEYS = {f"_key{rule.number}": rule.sale_key.sql for rule in FIRST_TIER_RULES}
_LOWEST_RULE_SQL = f"CASE key {' '.join(f'WHEN _key{rule.number} THEN {rule.number}' for rule in FIRST_TIER_RULES)} END"


def _place(key: str) -> Column:
    return F.expr(
        f"xxhash64(postcode, regexp_replace({key}, {literal(f'[,{SPACE}]')}, ''))"
    )


def _with_sale_keys(sales: DataFrame) -> DataFrame:
    return sales.withColumns({name: F.expr(sql) for name, sql in _SALE_KEYS.items()})


def _with_sale_lookup_key(sales: DataFrame) -> DataFrame:
    return _with_sale_keys(sales).withColumn("place", _place(max(_SALE_KEYS)))


def _with_address_lookup_key(address_rows: DataFrame) -> DataFrame:
    return address_rows.withColumn("place", _place("key"))


def with_certificate_key(certificates: DataFrame) -> DataFrame:
    """Add ``key``. Every sale key contains a comma, so addresses without one, notably blank ones, are filtered out."""
    return certificates.filter(contains_literal("add", ",")).withColumn(
        "key", F.expr(_CERTIFICATE_KEY.sql)
    )


def join_on_address(
    sales: DataFrame, address_rows: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join sales to rows that have a certificate's ``ADDRESS_JOIN_KEYS``, adding ``rule_no``, the lowest matching rule."""
    joined = lookup(
        _with_sale_lookup_key(sales),
        _with_address_lookup_key(address_rows),
        ["place", "postcode"],
        how,
        f"{_LOWEST_RULE_SQL} IS NOT NULL",
    )
    return joined.withColumn("rule_no", F.expr(_LOWEST_RULE_SQL)).drop(
        "place", *_SALE_KEYS
    )


def join_on_sale_day(sales: DataFrame, entries: DataFrame) -> DataFrame:
    """Join sales to the timeline entries of their linked addresses that cover the sale date."""
    joined = _join_timelines_as_of(
        sales, timeline.paginate_entries(_with_address_lookup_key(entries))
    ).withColumn("entry", F.explode("met"))
    return joined.select(
        *sales.columns,
        *(f"entry.{name}" for name in entries.drop(*ADDRESS_JOIN_KEYS).columns),
    )


def _join_timelines_as_of(sales: DataFrame, pages: DataFrame) -> DataFrame:
    join_condition = (
        f"entry.postcode = postcode AND entry.key IN ({', '.join(_SALE_KEYS)})"
    )
    return timeline.as_of_join(
        _with_sale_lookup_key(sales), pages, join_condition
    ).drop(*_SALE_KEYS)


def link(sales: DataFrame, certificates: DataFrame) -> DataFrame:
    """Return one row per linked pair. A sale's address is smaller than its three keys, so they are built after the join."""
    keyed_sales = _with_sale_lookup_key(sales).select(
        "place", "transaction_uid", *SALE_ADDRESS
    )
    keyed_certificates = _with_address_lookup_key(
        with_certificate_key(certificates)
    ).selectExpr("place", "certificate_id", "postcode AS theirs", "key")
    joined = keyed_sales.join(keyed_certificates, "place").filter("postcode <=> theirs")
    pairs = _with_sale_keys(joined).selectExpr(
        "transaction_uid", "certificate_id", f"{_LOWEST_RULE_SQL} AS rule_no"
    )
    return pairs.filter("rule_no IS NOT NULL")


def prefilter_linked_sales(sales: DataFrame, certificates: DataFrame) -> DataFrame:
    """Return all sales that link to a small set of certificates, plus a few false positives, without shuffling sales."""
    return bloom_prefilter(
        _with_sale_lookup_key(sales),
        _with_address_lookup_key(with_certificate_key(certificates)),
        ["place"],
    ).select(*sales.columns)


def address_sizes(certificates: DataFrame) -> DataFrame:
    return (
        with_certificate_key(certificates)
        .groupBy(*ADDRESS_JOIN_KEYS)
        .agg(F.count("*").alias("same_address"))
    )


def count_links(
    sales: DataFrame, sizes: DataFrame, passthrough_columns: Sequence[str]
) -> DataFrame:
    """Count each sale's ``links`` from ``address_sizes`` without building pairs, keeping ``passthrough_columns``."""
    return (
        join_on_address(sales, sizes, "left")
        .groupBy("transaction_uid", *passthrough_columns)
        .agg(F.coalesce(F.sum("same_address"), F.lit(0)).alias("links"))
    )


def unlinked(sales: DataFrame, certificates: DataFrame) -> DataFrame:
    return (
        join_on_address(sales, address_sizes(certificates), "left")
        .filter("key IS NULL")
        .select(*sales.columns)
    )


def describe_links(sales: DataFrame, certificates: DataFrame) -> DataFrame:
    """Return each linked pair with its date gaps and the link counts of both the sale and the certificate.

    Both counts are derived from per-address aggregates, computed before the pairs are built.
    """
    certificates = materialize(
        certificates.select(
            "postcode", "add", "propertytype", *choice.CERTIFICATE_ATTRIBUTES
        )
    )
    sale_exprs = [
        "transaction_uid",
        "price",
        "dateoftransfer",
        "propertytype AS sale_type",
        "same_address",
    ]
    linked_sales = materialize(
        join_on_address(sales, address_sizes(certificates)).selectExpr(
            *ADDRESS_JOIN_KEYS, *sale_exprs
        )
    )
    sale_counts = linked_sales.groupBy(*ADDRESS_JOIN_KEYS).agg(
        F.count("*").alias("certificate_uses")
    )
    linked_certificates = lookup(
        with_certificate_key(certificates), sale_counts, ADDRESS_JOIN_KEYS, "inner"
    )
    sales_with_counts = linked_sales.withColumn(
        "candidates", F.sum("same_address").over(Window.partitionBy("transaction_uid"))
    )
    return sales_with_counts.join(linked_certificates, ADDRESS_JOIN_KEYS).selectExpr(
        "transaction_uid",
        "certificate_id",
        "postcode",
        "price",
        "dateoftransfer",
        "sale_type",
        "propertytype AS certificate_type",
        "tfarea",
        "numberrooms",
        "datediff(inspectiondate, dateoftransfer) AS inspection_gap",
        "datediff(lodgementdate, dateoftransfer) AS lodgement_gap",
        "candidates",
        "certificate_uses",
    )


def get_timeline_lookup_keys(sales: DataFrame) -> DataFrame:
    """Return each sale's ``place``, the key used to join it to ``timelines``."""
    return _with_sale_lookup_key(sales).select("place")


def timelines(certificates: DataFrame) -> DataFrame:
    return choice.build_timelines(
        _with_address_lookup_key(with_certificate_key(certificates)), ADDRESS_JOIN_KEYS
    )


def choose_on_timelines(sales: DataFrame, pages: DataFrame) -> DataFrame:
    """Choose a certificate for each linked sale from the output of ``timelines``, keeping all sale columns."""
    distinct_addresses_sql = (
        "filter(met, (entry, earlier) -> array_position(met.key, entry.key) > earlier)"
    )
    candidate_count_sql = f"aggregate({distinct_addresses_sql}, 0L, (so_far, entry) -> so_far + entry.same_address)"
    return choice.choose_from_timeline_entries(
        _join_timelines_as_of(sales, pages),
        f"if(size(met) = 1, met[0].same_address, {candidate_count_sql})",
    )


def choose(sales: DataFrame, certificates: DataFrame) -> DataFrame:
    """Link sales and choose their certificates in one as-of join. Sales are shuffled once, with no later aggregation."""
    return choose_on_timelines(sales, timelines(certificates))


def choose_by_postcode(
    sales: DataFrame,
    certificates: DataFrame,
    transform: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Apply ``transform`` to the rows of ``choose`` and materialize the result, for tables that are cheap to rescan.

    Each record is shuffled once, to its postcode's partition, where the timelines are built and joined. Only records in
    skewed postcodes are partitioned by address. Every column of ``sales`` is shuffled, so drop any that ``transform``
    does not need.
    """
    blocks = BlockPartitioning.of(sales, certificates, crowded_above=CROWDED_ABOVE)
    keyed_certificates = blocks.dealt(
        with_certificate_key(certificates).select(
            *ADDRESS_JOIN_KEYS, *choice.CERTIFICATE_ATTRIBUTES
        )
    )
    pages = choice.build_timelines(
        _with_address_lookup_key(keyed_certificates),
        ADDRESS_JOIN_KEYS,
        timeline.PLACE_IN_BLOCK,
    )
    parts = [
        choose_on_timelines(blocks.dealt(sales).select(*sales.columns, "block"), pages)
    ]
    if blocks.crowded_blocks is not None:
        parts.append(choose(blocks.crowded(sales), blocks.crowded(certificates)))
    with block_tuning(sales.sparkSession):
        return reduce(
            DataFrame.union,
            materialize_all(
                *(transform(part.drop("block")) for part in parts), sized=True
            ),
        )

"""Link sales to certificates using a prioritised cascade of exact-match rules.

Each sale keeps all pairs from the first tier that matches, and a certificate can match any number of sales. Sales are
matched independently, so the cascade does not need a join per rule. It finds every rule that matches each distinct
sale address, keeps the lowest tier, and only then expands to pairs, so a broad rule in a later tier causes no fan-out.

Only the input records are shuffled, by postcode. Certificates and retained hits are materialized with their
partitioning preserved, so later passes need no shuffle. The many intermediate keys stay within their partition, except
for those of skewed postcodes, which are partitioned across the cluster by key value.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass
from functools import cached_property, partial, reduce
from itertools import groupby
from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from doorplate.functions.addresses import HAS_UNIT
from doorplate.operators.blocks import BlockPartitioning, lookup_in_block, block_tuning
from doorplate.operators.choice import CERTIFICATE_ATTRIBUTES, choose_from_groups
from doorplate.operators.corrections import (
    CERTIFICATE_TARGET_FIELDS,
    SALE_TARGET_FIELDS,
    ValidatedEditList,
    check_corrections,
    check_dictionary,
    version_valid_at_sql,
    apply_spelling_dictionary,
    trim_dictionary,
    build_record_versions,
)
from doorplate.operators.joins import (
    fingerprint,
    lookup,
    join_on_fingerprint,
    split_by_bloom_filter,
)
from doorplate.operators.matching import (
    KEY_GROUP_COLUMNS,
    Matcher,
    build_block_bloom_filters,
    expand_hits_to_certificates,
)
from doorplate.operators.rule_keys import wide_projection_tuning
from doorplate.rules.book import FIRST_CORRECTED_RULE, STANDARD_RULES
from doorplate.rules.model import (
    HAS_UNIFORM_SECOND_LINE,
    REGISTERED_WITH_UNIT,
    RESPELLED_ADD1,
    Rule,
)
from doorplate.session import (
    run_concurrently,
    with_optimizer_barrier,
    materialize_all,
    materialize_sized,
)

# The first rules match most sales, so a short first pass avoids computing the remaining rules' keys for those sales.
FIRST_PASS_RULES = 40
LATER_PASS_RULES = 256

# A postcode with more sales and certificates than this is treated as skewed and split across tasks.
CROWDED_ABOVE = 20_000

SALE_ADDRESS = [
    "postcode",
    "propertytype",
    "saon",
    "paon",
    "street",
    "locality",
    "towncity",
]
CERTIFICATE_ADDRESS = ["postcode", "propertytype", "add", "add1", "add2", "add3"]
ADDRESS_ID = ["address_high", "address_low"]


@dataclass(frozen=True)
class Edits:
    """The loaded spelling dictionary and corrections, and the first rule that corrections can apply to."""

    dictionary: DataFrame | None = None
    corrections: DataFrame | None = None
    first_corrected_rule: int = FIRST_CORRECTED_RULE

    @classmethod
    def load(
        cls, raw_dictionary: DataFrame | None, raw_corrections: DataFrame | None
    ) -> Edits:
        """Load and validate both edit lists. Raises ValueError if either contains an invalid pattern."""
        edits = cls(
            None if raw_dictionary is None else trim_dictionary(raw_dictionary),
            raw_corrections,
        )
        edits.version()
        return edits

    def version(self) -> str:
        """Return a short version string that changes whenever either list changes."""
        return repr((*self._checked, self.first_corrected_rule))

    def reach(self, rules: Iterable[Rule]) -> bool:
        """Return whether the edits can affect any of the rules."""
        return any(
            (self.corrections is not None and rule.number >= self.first_corrected_rule)
            or (self.dictionary is not None and rule.reads(RESPELLED_ADD1))
            for rule in rules
        )

    def sale_versions(self, sales: DataFrame) -> DataFrame:
        return self._versions(sales, SALE_TARGET_FIELDS)

    def certificate_versions(self, certificates: DataFrame) -> DataFrame:
        if self.dictionary is None:
            respelled = certificates.withColumn(
                RESPELLED_ADD1, F.lit(None).cast("string")
            )
        else:
            respelled = apply_spelling_dictionary(
                certificates,
                self.dictionary,
                RESPELLED_ADD1,
                _get_block_column(certificates),
            ).drop("entries")
        return self._versions(respelled, CERTIFICATE_TARGET_FIELDS)

    def _versions(self, records: DataFrame, fields: Sequence[str]) -> DataFrame:
        entries = self._checked[1].entries
        return build_record_versions(
            records,
            self.corrections,
            fields,
            self.first_corrected_rule,
            entries,
            _get_block_column(records),
        )

    @cached_property
    def _checked(self) -> list[ValidatedEditList]:
        """Compile each list's patterns and compute its row count and checksum in a single scan."""
        validations = (check_dictionary, self.dictionary), (
            check_corrections,
            self.corrections,
        )
        return [
            ValidatedEditList() if rows is None else validate(rows)
            for validate, rows in validations
        ]


class _PostcodeSubset(NamedTuple):
    """Either the non-skewed postcodes, which are partitioned by block (``dealt`` is true), or the skewed ones."""

    blocks: BlockPartitioning
    dealt: bool

    def of(self, records: DataFrame) -> DataFrame:
        return (
            self.blocks.dealt(records) if self.dealt else self.blocks.crowded(records)
        )

    def again(self, stored: DataFrame) -> DataFrame:
        return self.blocks.dealt_again(stored) if self.dealt else stored

    def stored(self, rows: DataFrame) -> DataFrame:
        return self.blocks.stored(rows) if self.dealt else materialize_sized(rows)


class _PassResult(NamedTuple):
    """The hits of one batch of rules and the certificate versions they were matched against."""

    matcher: Matcher
    certificates: DataFrame
    address_hits: DataFrame


@dataclass(frozen=True)
class MatchSubset:
    """The ``Matches`` of either the non-skewed or the skewed postcodes. All DataFrames include a ``block`` column."""

    _postcodes: _PostcodeSubset
    _all_sales: DataFrame
    _passes: Sequence[_PassResult]

    def sales(self, *columns: str) -> DataFrame:
        """Return this subset's sales with the given columns and the address ID."""
        return self._postcodes.of(
            self._all_sales.select("postcode", *columns, *ADDRESS_ID)
        ).drop("postcode")

    def address_hits(self) -> DataFrame:
        # A union keeps its inputs' buckets aligned only if it receives rows rather than columnar batches.
        return self._postcodes.again(
            _union_by_name(
                with_optimizer_barrier(result.address_hits, "block")
                for result in self._passes
            )
        )

    def members(self) -> DataFrame:
        return self.stored_members

    def address_links(self) -> DataFrame:
        """Build address-certificate pairs per pass, within the hits' partitions, since no tier spans two passes."""

        def build_pass_links(pass_result: _PassResult) -> DataFrame:
            expanded_hits = expand_hits_to_certificates(
                pass_result.address_hits, self.members()
            )
            pairs = expanded_hits.groupBy(
                *ADDRESS_ID, "block", "certificate_id", "tier"
            )
            return pairs.agg(F.min("rule_no").alias("rule_no")).select(
                *ADDRESS_ID, "certificate_id", "rule_no", "tier"
            )

        return _union_by_name(map(build_pass_links, self._passes))

    def choices(self, sales: DataFrame, certificates: DataFrame) -> DataFrame:
        sales, certificates = map(
            self._postcodes.of,
            (sales, certificates.select("postcode", *CERTIFICATE_ATTRIBUTES)),
        )
        return choose_from_groups(
            sales,
            self.per_sale(self.address_hits()),
            self.members(),
            certificates,
            KEY_GROUP_COLUMNS,
        )

    def first_rules(self) -> DataFrame:
        return self.per_sale(
            _first_rule_per_address(self.address_hits(), [*ADDRESS_ID, "block"])
        )

    def per_sale(self, address_df: DataFrame) -> DataFrame:
        return lookup_in_block(
            self.sales("transaction_uid"), address_df, ADDRESS_ID
        ).drop(*ADDRESS_ID)

    def weighted(self, address_df: DataFrame) -> DataFrame:
        sale_counts = (
            self.sales().groupBy(*ADDRESS_ID, "block").agg(F.count("*").alias("sales"))
        )
        return lookup_in_block(address_df, sale_counts, ADDRESS_ID)

    @property
    def stored_hits(self) -> DataFrame:
        return _union_by_name(result.address_hits for result in self._passes)

    @cached_property
    def stored_members(self) -> DataFrame:
        """Materialize the key group members. Certificate key values are recomputed, not stored, as few ever match."""
        spark = self._all_sales.sparkSession
        with wide_projection_tuning(spark), block_tuning(spark):
            return self._postcodes.stored(
                _union_by_name(map(self._members_in, self._passes))
            )

    def _members_in(self, pass_result: _PassResult) -> DataFrame:
        matcher = pass_result.matcher
        key_groups = pass_result.address_hits.select(*KEY_GROUP_COLUMNS, "block")
        if self._postcodes.dealt:
            values = matcher.certificate_values(
                pass_result.certificates.join(
                    build_block_bloom_filters(key_groups).hint("shuffle_hash"), "block"
                )
            )
        else:
            values, _ = split_by_bloom_filter(
                matcher.certificate_values(pass_result.certificates), key_groups, "high"
            )
        return matcher.members(key_groups.distinct(), values)


@dataclass(frozen=True)
class Matches:
    """The rule hits for each sale, linear in the input size. Only ``links`` expands them to sale-certificate pairs."""

    rules: Sequence[Rule]
    sales: DataFrame
    certificates: DataFrame
    _parts: Sequence[MatchSubset]

    def by_postcode(self, transform: Callable[[MatchSubset], DataFrame]) -> DataFrame:
        """Apply ``transform`` to each postcode subset, then materialize and union the results without ``block``.

        In the non-skewed subset, joins and aggregations with ``block`` among their keys need no shuffle.
        """
        results = [transform(subset).drop("block") for subset in self._parts]
        with block_tuning(self.sales.sparkSession):
            return _union_by_name(materialize_all(*results, sized=True))

    def address_hits(self) -> DataFrame:
        """Return one row per distinct sale address and rule, with the tier and the matched certificate key group."""
        return _union_by_name(subset.stored_hits for subset in self._parts).drop(
            "block"
        )

    def hits(self) -> DataFrame:
        """Return ``address_hits`` expanded to one row per sale and rule."""
        return self.per_sale(self.address_hits())

    def unmatched(self) -> DataFrame:
        """Return the uncorrected address columns of the sales that no rule matched."""
        return self.sales.join(self.address_hits(), ADDRESS_ID, "left_anti")

    def members(self) -> DataFrame:
        """Return the certificates in the matched key groups, computing and materializing them on first access."""
        jobs = (partial(getattr, subset, "stored_members") for subset in self._parts)
        return _union_by_name(run_concurrently(self.sales.sparkSession, *jobs)).drop(
            "block"
        )

    def address_links(self) -> DataFrame:
        """Return one row per distinct sale address and certificate, with the lowest matching ``rule_no`` and tier."""
        # Materialize the members up front so that both postcode subsets are computed concurrently.
        self.members()
        return self.by_postcode(MatchSubset.address_links)

    def links(self) -> DataFrame:
        """Return ``address_links`` expanded to sales: transaction_uid, certificate_id, rule_no and tier."""
        return self.per_sale(self.address_links())

    def choices(self, sales: DataFrame, certificates: DataFrame) -> DataFrame:
        """Select a certificate for each linked sale, given the cleaned tables that were matched."""
        return self.by_postcode(lambda subset: subset.choices(sales, certificates))

    def first_rules(self) -> DataFrame:
        """Return each linked sale's first matching ``tier`` and the lowest matching ``rule_no`` in that tier."""
        return self.per_sale(_first_rule_per_address(self.address_hits(), ADDRESS_ID))

    def per_sale(self, address_df: DataFrame) -> DataFrame:
        """Expand each address-level row to one row per sale at that address."""
        sales = self.sales.select("transaction_uid", *ADDRESS_ID)
        return join_on_fingerprint(sales, address_df.hint("merge"), ADDRESS_ID).drop(
            *ADDRESS_ID
        )

    def weighted(self, address_df: DataFrame) -> DataFrame:
        """Add a ``sales`` column to address-level rows with the number of sales at each address."""
        sale_counts = self.sales.groupBy(*ADDRESS_ID).agg(F.count("*").alias("sales"))
        return lookup(address_df, sale_counts, ADDRESS_ID, "inner")


def match(
    sales: DataFrame,
    certificates: DataFrame,
    rules: Iterable[Rule] = STANDARD_RULES,
    edits: Edits = Edits(),
    all_tiers: bool = False,
    stored: bool = False,
) -> Matches:
    """Find each cleaned sale's first tier that matches a certificate or, with ``all_tiers``, every matching rule.

    Both inputs are read several times, so they are materialized first unless ``stored`` indicates they already are.
    """
    rules = sorted(rules, key=lambda rule: (rule.tier, rule.number))
    spark, sales = sales.sparkSession, with_routing_columns(sales)
    certificates = certificates.select("certificate_id", *CERTIFICATE_ADDRESS)
    if not stored:
        sales, certificates = materialize_all(sales, certificates, sized=True)

    def match_subset(postcodes: _PostcodeSubset) -> MatchSubset:
        subset_sales = postcodes.of(sales.drop("transaction_uid"))
        subset_certificates = postcodes.of(certificates)
        passes = _passes(
            postcodes,
            subset_sales,
            postcodes.stored(subset_certificates),
            rules,
            edits,
            all_tiers,
        )
        return MatchSubset(postcodes, _with_address_id(sales), passes)

    with wide_projection_tuning(spark), block_tuning(spark):
        partitioning = BlockPartitioning.of(
            sales, certificates, crowded_above=CROWDED_ABOVE
        )
        postcode_subsets = [
            _PostcodeSubset(partitioning, by_block)
            for by_block in (True, False)
            if by_block or partitioning.crowded_blocks is not None
        ]
        match_subsets = run_concurrently(
            spark, *(partial(match_subset, postcodes) for postcodes in postcode_subsets)
        )
    return Matches(rules, _with_address_id(sales), certificates, match_subsets)


def _passes(
    postcodes: _PostcodeSubset,
    pending: DataFrame,
    certificates: DataFrame,
    rules: Sequence[Rule],
    edits: Edits,
    all_tiers: bool,
) -> list[_PassResult]:
    """Run each batch of rules in order on the sale addresses that are still ``pending``, and materialize the hits."""
    batches, passes = split_into_passes(rules), []
    for batch in batches:
        matcher = Matcher(batch, postcodes.dealt)
        batch_edits = edits if edits.reach(batch) else Edits()
        addresses = _with_address_id(pending.distinct())
        sale_values = matcher.sale_values(
            batch_edits.sale_versions(addresses), ADDRESS_ID
        )
        certificate_versions = _prepare_certificate_versions(
            batch, certificates, batch_edits, postcodes.dealt
        )
        certificate_values = matcher.certificate_values(certificate_versions)
        if not postcodes.dealt:
            sale_values, certificate_values = _prefilter_join_sides(
                sale_values, certificate_values
            )
        hits = matcher.hits(sale_values, [*ADDRESS_ID, "block"], certificate_values)
        if all_tiers or batch is batches[-1]:
            hits = postcodes.stored(hits if all_tiers else _filter_lowest_tier(hits))
        else:
            hits, pending = _materialize_hits_and_unmatched(
                postcodes, _filter_lowest_tier(hits), addresses
            )
        passes.append(_PassResult(matcher, certificate_versions, hits))
    return passes


def _prefilter_join_sides(
    sale_values: DataFrame, certificate_values: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Apply Bloom filters before the shuffle to drop most values that have no match on the other side of the join."""
    sale_values = materialize_sized(sale_values)
    certificate_values = materialize_sized(
        split_by_bloom_filter(
            certificate_values.drop("certificate_id"), sale_values, "high"
        )[0]
    )
    return (
        split_by_bloom_filter(sale_values, certificate_values, "high")[0],
        certificate_values,
    )


def _get_block_column(records: DataFrame) -> str | None:
    return "block" if "block" in records.columns else None


def _with_address_id(sales: DataFrame) -> DataFrame:
    return sales.selectExpr("*", *fingerprint(SALE_ADDRESS, ADDRESS_ID))


def _prepare_certificate_versions(
    rules: Sequence[Rule],
    certificates: DataFrame,
    edits: Edits,
    is_block_partitioned: bool,
) -> DataFrame:
    """Build the certificate versions, adding the postcode-level add2 uniformity flag if any rule reads it."""
    versions = edits.certificate_versions(certificates)
    if not is_block_partitioned and edits.reach(rules):
        versions = materialize_sized(versions)
    if uniformity_rule := next(
        (rule for rule in rules if rule.reads(HAS_UNIFORM_SECOND_LINE)), None
    ):
        block_flags = _check_second_line_uniformity(
            versions.filter(version_valid_at_sql(str(uniformity_rule.number))), "block"
        )
        versions = versions.join(
            block_flags.hint("shuffle_hash" if is_block_partitioned else "broadcast"),
            "block",
        )
    return versions


def _first_rule_per_address(hits: DataFrame, address: Sequence[str]) -> DataFrame:
    return (
        hits.groupBy(*address)
        .agg(F.min(F.struct("tier", "rule_no")).alias("first"))
        .select(*address, "first.*")
    )


def _filter_lowest_tier(hits: DataFrame) -> DataFrame:
    tier_rank = F.rank().over(
        Window.partitionBy(*ADDRESS_ID, "block").orderBy(F.asc_nulls_last("tier"))
    )
    return hits.withColumn("_place", tier_rank).filter("_place = 1").drop("_place")


def _materialize_hits_and_unmatched(
    postcodes: _PostcodeSubset, hits: DataFrame, addresses: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Materialize the hits and the unmatched addresses' fields in a single table, and return them separately."""
    join_keys = [*ADDRESS_ID, "block"]
    pending = F.when(
        F.isnull("slot"), F.struct(*addresses.drop(*join_keys).columns)
    ).alias("pending")
    combined = postcodes.stored(
        addresses.join(hits.hint("merge"), join_keys, "left").select(
            *hits.columns, pending
        )
    )
    return combined.filter("slot IS NOT NULL").drop("pending"), combined.filter(
        "slot IS NULL"
    ).select("pending.*", "block")


def link(
    sales: DataFrame,
    certificates: DataFrame,
    rules: Iterable[Rule] = STANDARD_RULES,
    edits: Edits = Edits(),
    stored: bool = False,
) -> DataFrame:
    """Link cleaned sales to certificates, returning each pair with its tier and that tier's lowest matching rule."""
    return match(sales, certificates, rules, edits, stored=stored).links()


def split_into_passes(rules: Sequence[Rule]) -> list[list[Rule]]:
    """Split rules sorted by tier into batches of whole tiers. Batch boundaries affect performance, not results."""
    passes: list[list[Rule]] = [[]]
    for _, tier_rules in groupby(rules, key=lambda rule: rule.tier):
        if len(passes[-1]) >= (
            FIRST_PASS_RULES if len(passes) == 1 else LATER_PASS_RULES
        ):
            passes.append([])
        passes[-1].extend(tier_rules)
    return passes


def with_routing_columns(sales: DataFrame) -> DataFrame:
    """Select the address columns of cleaned sales and compute the rule-routing flag before any correction applies."""
    return sales.selectExpr(
        "transaction_uid", *SALE_ADDRESS, f"{HAS_UNIT} AS {REGISTERED_WITH_UNIT}"
    )


def with_second_line_check(certificates: DataFrame, counted: DataFrame) -> DataFrame:
    """Flag the certificates in postcodes where all ``counted`` certificates have the same add2."""
    return lookup(
        certificates, _check_second_line_uniformity(counted, "postcode"), ["postcode"]
    )


def _check_second_line_uniformity(certificates: DataFrame, group_col: str) -> DataFrame:
    add2_hash = F.xxhash64("add2")
    return certificates.groupBy(group_col).agg(
        (F.min(add2_hash) == F.max(add2_hash)).alias(HAS_UNIFORM_SECOND_LINE)
    )


def _union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)

"""Mine new exact-match rules from confirmed pairs that a rule set misses."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import product

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from doorplate.analytics.rule_sets import greedy_order, verdicts
from doorplate.operators.blocks import lookup_in_block
from doorplate.operators.cascade import ADDRESS_ID, Matches, MatchSubset, match
from doorplate.operators.matching import KEY_GROUP_COLUMNS
from doorplate.operators.rule_keys import with_matching_rules, wide_projection_tuning
from doorplate.rules.model import Rule
from doorplate.rules.table import rule_from_row
from doorplate.session import materialize, create_small_dataframe
from doorplate.sources.tables import SCHEMAS

# Candidate rules are the Cartesian product of these lists: the unit format (key parts and an optional string
# replacement), the building format, the trailing location fields and the certificate key fields.
UNIT_VARIANTS = [
    (["saon"], None, None),
    (["FLAT", "saon"], None, None),
    (["APARTMENT", "saon"], None, None),
    (["saon"], "FLAT ", "APARTMENT "),
    (["saon"], "APARTMENT ", "FLAT "),
    (["saon"], "FLAT ", ""),
    (["saon"], "APARTMENT ", ""),
]
BUILDING_VARIANTS = [["paon"], ["paon_head"], ["paon_tail"], ["paon_tail", "paon_head"]]
LOCATION_VARIANTS = [
    [],
    ["street"],
    ["locality"],
    ["street", "locality"],
    ["street", "towncity"],
]
CERTIFICATE_KEYS = [
    ["add"],
    ["add1"],
    ["add1", "add2"],
    ["add1", "add3"],
    ["add1", "add2", "add3"],
]
DROPPED_CHARS = " ,.'-/’"

MIN_CONFIRMED = 2
MIN_PRECISION = 0.9
MAX_MIXED_SHARE = 0.02


def generate_candidate_rows(first_id: int, tier: int) -> list[Row]:
    """Return a rule table row for each candidate rule."""
    combinations = product(
        UNIT_VARIANTS, BUILDING_VARIANTS, LOCATION_VARIANTS, CERTIFICATE_KEYS
    )
    return [
        Row(
            rule_id=rule_id,
            tier=tier,
            has_unit=None,
            sale_is_flat=None,
            certificate_is_flat=None,
            sale_key=unit + building + location,
            certificate_key=certificate_key,
            swap_from=swap_from,
            swap_to=swap_to,
            drop_chars=DROPPED_CHARS,
        )
        for rule_id, (
            (unit, swap_from, swap_to),
            building,
            location,
            certificate_key,
        ) in enumerate(combinations, first_id)
    ]


def discover_rules(
    sales: DataFrame, certificates: DataFrame, reviews: DataFrame, rules: Sequence[Rule]
) -> DataFrame:
    """Propose rules that link additional sales, as rows that can be appended to the rule table as its last tiers.

    Each candidate is validated against the review labels of pairs that no current rule matches. It is then run on all
    unlinked sales, where it must distinguish between streets. Proposals are ranked by ``added_sales``, the number of
    sales linked beyond the current rules and earlier proposals, which eliminates near-duplicates of a good rule.
    """
    first_id = max((rule.number for rule in rules), default=0) + 1
    candidate_rows = generate_candidate_rows(
        first_id, max((rule.tier for rule in rules), default=0)
    )
    candidates = [rule_from_row(row) for row in candidate_rows]
    current_matches = match(sales, certificates, rules)

    labeled_pairs = verdicts(reviews).filter("label IS NOT NULL")
    with wide_projection_tuning(sales.sparkSession):
        labeled_hits = with_matching_rules(
            labeled_pairs,
            current_matches.sales,
            current_matches.certificates,
            [*rules, *candidates],
        )
        candidate_stats = materialize(
            _filter_confirmed_candidates(labeled_hits, first_id)
        )
    confirmed_rules = [
        candidates[row.rule_id - first_id] for row in candidate_stats.collect()
    ]

    candidate_matches = match(
        current_matches.unmatched(),
        current_matches.certificates,
        confirmed_rules,
        all_tiers=True,
    )
    ranked_rules = greedy_order(
        candidate_matches, _filter_street_discriminating_rules(candidate_matches)
    )
    candidates_df = create_small_dataframe(
        sales.sparkSession, candidate_rows, SCHEMAS["match_rules"]
    )
    return (
        candidates_df.join(candidate_stats, "rule_id")
        .join(ranked_rules, "rule_id")
        .withColumn("tier", F.col("tier") + F.col("pick_no"))
        .selectExpr(
            "pick_no AS rank",
            *candidates_df.columns,
            "new_sales AS added_sales",
            "reviewed_hits",
            "hit_precision",
        )
    )


def _filter_confirmed_candidates(labeled_hits: DataFrame, first_id: int) -> DataFrame:
    """Keep candidates that meet the confirmed-hit and precision thresholds on pairs that no current rule matches."""
    return (
        labeled_hits.selectExpr(
            "label",
            f"array_min(rule_nos) >= {first_id} AS missed",
            "explode_outer(rule_nos) AS rule_id",
        )
        .groupBy("rule_id")
        .agg(
            F.expr("count_if(missed) AS reviewed_hits"),
            F.expr("count_if(missed AND label) AS confirmed"),
        )
        .withColumn("hit_precision", F.try_divide("confirmed", "reviewed_hits"))
        .filter(
            (F.col("confirmed") >= MIN_CONFIRMED)
            & (F.col("hit_precision") >= MIN_PRECISION)
        )
    )


def _filter_street_discriminating_rules(matches: Matches) -> DataFrame:
    """Keep rules whose keys rarely collide across streets, an error that reviews of neighbouring addresses miss."""
    street_hash = F.xxhash64(F.regexp_replace("street", "[^A-Z]", "")).alias("street")

    def count_street_collisions(subset: MatchSubset) -> DataFrame:
        addresses = (
            subset.sales("street")
            .groupBy(*ADDRESS_ID, "block", street_hash)
            .agg(F.count("*").alias("sales"))
        )
        return (
            lookup_in_block(subset.address_hits(), addresses, ADDRESS_ID)
            .groupBy(*KEY_GROUP_COLUMNS, "block")
            .agg(
                F.sum("sales").alias("sales"),
                (F.min("street") < F.max("street")).alias("mixed"),
            )
            .groupBy("rule_no")
            .agg(
                F.expr("sum(if(mixed, sales, 0)) AS mixed_sales"),
                F.sum("sales").alias("sales"),
            )
        )

    return (
        matches.by_postcode(count_street_collisions)
        .groupBy("rule_no")
        .agg(F.expr("sum(mixed_sales) / sum(sales) AS mixed_share"))
        .filter(F.col("mixed_share") <= MAX_MIXED_SHARE)
    )

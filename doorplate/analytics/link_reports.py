"""How well the linkage works: rates, yields, leftovers and bias."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from doorplate.functions.addresses import HAS_UNIT, SOLD_FLAT
from doorplate.operators import choice, first_tier, timeline
from doorplate.operators.cascade import ADDRESS_ID, Matches
from doorplate.operators.joins import in_postcodes_of, lookup
from doorplate.operators.matching import KEY_GROUP
from doorplate.operators.merging import differences
from doorplate.operators.ordering import running_totals
from doorplate.session import materialize, small_frame

WORK_LIST_COLUMNS = ["postcode", "propertytype", "paon", "saon", "street", "locality"]


def match_rate(sales: DataFrame, choices: DataFrame) -> DataFrame:
    """The share of ``sales`` that got a certificate, by year and property type, with an Overall row per year."""
    matched = choices.filter("certificate_id IS NOT NULL")
    counted = sales.selectExpr(
        "sale_year", "propertytype", "1 AS total", "0 AS matched"
    ).unionByName(
        matched.selectExpr("sale_year", "propertytype", "0 AS total", "1 AS matched")
    )
    return (
        with_overall(counted)
        .groupBy("sale_year", "propertytype")
        .agg(F.sum("total").alias("total"), F.sum("matched").alias("matched"))
        .withColumn("pct", F.col("matched") / F.col("total") * 100)
    )


def with_overall(rows: DataFrame) -> DataFrame:
    """Each row twice: under its own property type, and under Overall."""
    return rows.withColumn(
        "propertytype", F.explode(F.array("propertytype", F.lit("Overall")))
    )


def cardinality(sales: DataFrame, certificates: DataFrame) -> DataFrame:
    """How many sales have no, one or several first-tier links, by year and property type."""
    group = ["sale_year", "propertytype"]
    links = F.col("links")
    return (
        first_tier.count_links(sales, first_tier.address_sizes(certificates), group)
        .groupBy(*group)
        .agg(
            F.count_if(links == 0).alias("unlinked"),
            F.count_if(links == 1).alias("one_to_one"),
            F.count_if(links > 1).alias("one_to_many"),
            F.sum(links).alias("links"),
            F.max(links).alias("most_links"),
        )
    )


def routes(sales: DataFrame, certificates: DataFrame) -> DataFrame:
    """The sales that the first tier leaves in postcodes with certificates, with the ``route`` that they take next."""
    counts = certificates.groupBy("postcode").agg(
        F.count("*").alias("certificate_count")
    )
    return lookup(
        first_tier.unlinked(sales, certificates), counts, ["postcode"], "inner"
    ).selectExpr(
        "transaction_uid",
        *WORK_LIST_COLUMNS,
        f"CASE WHEN {HAS_UNIT} THEN 'unit' WHEN {SOLD_FLAT} THEN 'flat' ELSE 'house' END AS route",
        "certificate_count",
    )


def with_unmatched_reason(unmatched: DataFrame, certificates: DataFrame) -> DataFrame:
    """The unmatched sales, each with the ``reason`` why no rule could link it."""
    postcodes = (
        certificates.select("postcode").distinct().withColumn("certified", F.lit(True))
    )
    return lookup(unmatched, postcodes, ["postcode"]).selectExpr(
        "transaction_uid",
        *WORK_LIST_COLUMNS,
        "CASE WHEN postcode = '' THEN 'no_postcode' WHEN certified THEN 'no_rule' ELSE 'no_certificates' END AS reason",
    )


def rule_yield(matches: Matches) -> DataFrame:
    """Per rule: its links, the sales whose lowest rule it is, and their running share of the linkable sales.

    No links are formed. Sales that hit the same groups of certificates make one case, which is counted once.
    """
    members = matches.members()
    sizes = members.groupBy(*KEY_GROUP).agg(F.count("*").alias("size"))
    cases = materialize(
        lookup(matches.weighted(matches.address_hits()), sizes, KEY_GROUP, "inner")
        .groupBy(*ADDRESS_ID, "sales")
        .agg(
            F.sort_array(F.collect_set(F.struct("size", *KEY_GROUP)), asc=False).alias(
                "groups"
            )
        )
        .groupBy("groups")
        .agg(F.sum("sales").alias("sales"))
        .withColumn("case_id", F.monotonically_increasing_id())
    )
    tiers = {(rule.number, rule.tier) for rule in matches.rules}
    book = small_frame(cases.sparkSession, tiers, "rule_no int, tier int")
    link_counts = _links_by_rule(cases, members)
    sale_counts = cases.groupBy(F.array_min("groups.rule_no").alias("rule_no")).agg(
        F.sum("sales").alias("sale_count")
    )
    linkable = (
        in_postcodes_of(matches.sales, matches.certificates)
        .select(F.count("*"))
        .scalar()
    )
    one_row_per_rule = (
        book.join(link_counts, "rule_no", "left")
        .join(sale_counts, "rule_no", "left")
        .fillna(0)
    )
    so_far = F.sum("sale_count").over(Window.orderBy("rule_no"))
    return one_row_per_rule.withColumn(
        "cumulative_pct", F.try_divide(100 * so_far, linkable)
    )


def _links_by_rule(cases: DataFrame, members: DataFrame) -> DataFrame:
    """Credit each certificate of a case to the lowest rule that accepts it.

    A case's largest group is credited by its size. Only the certificates of its other groups are listed, and those
    that are in the largest as well are taken off it again.
    """
    largest = cases.selectExpr(
        "groups[0].rule_no AS rule_no", "sales * groups[0].size AS links"
    )
    others = cases.selectExpr(
        "case_id",
        "sales",
        "groups[0] AS largest",
        "inline(slice(groups, 2, size(groups)))",
    )
    listed = (
        lookup(others, members, KEY_GROUP, "inner")
        .groupBy("case_id", "sales", "largest", "certificate_id")
        .agg(F.min("rule_no").alias("lowest"))
        .select("sales", "lowest", "certificate_id", "largest.*")
    )
    credits = lookup(
        listed,
        members.withColumn("rival", F.col("rule_no")),
        [*KEY_GROUP, "certificate_id"],
    ).selectExpr(
        "stack(2, least(lowest, rival), sales, rival, -sales) AS (rule_no, links)"
    )
    return (
        largest.unionByName(credits.dropna())
        .groupBy("rule_no")
        .agg(F.sum("links").alias("links"))
    )


def link_changes(
    old_links: DataFrame, new_links: DataFrame, sales: DataFrame
) -> DataFrame:
    """The pairs that one run of the linkage gained, lost or moved to another rule, compared with an older run."""
    changed = differences(
        old_links, new_links.drop("tier"), ["transaction_uid", "certificate_id"]
    )
    return changed.join(sales, "transaction_uid").selectExpr(
        "transaction_uid",
        "certificate_id",
        "postcode",
        "CASE WHEN old IS NULL THEN 'gained' WHEN new IS NULL THEN 'lost' ELSE 'moved' END AS change",
        "int(old.rule_no) AS old_rule",
        "int(new.rule_no) AS new_rule",
    )


def price_bias(sales: DataFrame, certificates: DataFrame) -> DataFrame:
    """Per year, the median prices of first-tier linked and unlinked sales, and their Kolmogorov-Smirnov distance.

    All of it is read off the two cumulative counts per distinct price.
    """
    sides = ["linked", "unlinked"]
    sizes = first_tier.address_sizes(certificates)
    per_price = materialize(
        first_tier.count_links(
            sales.filter("price IS NOT NULL"), sizes, ["sale_year", "price"]
        )
        .groupBy("sale_year", "price")
        .agg(
            F.expr("count_if(links > 0) AS linked"),
            F.expr("count_if(links = 0) AS unlinked"),
        )
    )
    one_row_per_year = per_price.groupBy("sale_year").agg(
        *(F.sum(side).alias(f"{side}_total") for side in sides)
    )

    def median(side: str) -> Column:
        reached = 2 * F.col(f"{side}_to_date")
        total = F.col(f"{side}_total")
        lower, upper = (
            F.min(F.when(passed, F.col("price")))
            for passed in (reached >= total, reached > total)
        )
        return (lower.cast("double") + upper) / 2

    linked_share, unlinked_share = (
        F.try_divide(f"{side}_to_date", f"{side}_total") for side in sides
    )
    return (
        running_totals(per_price, ["sale_year"], F.asc("price"), sides)
        .join(F.broadcast(one_row_per_year), "sale_year")
        .groupBy("sale_year")
        .agg(
            *(F.sum(side).alias(side) for side in sides),
            *(median(side).alias(f"{side}_median") for side in sides),
            F.max(F.abs(linked_share - unlinked_share)).alias("ks_distance"),
        )
    )


def choice_policy_impact(sales: DataFrame, certificates: DataFrame) -> DataFrame:
    """Per year, how often choosing the nearest, latest or earliest inspection would change a contested choice.

    Like the standard choice, each policy is laid out per address as a timeline that the sales look up.
    """
    certificates = materialize(certificates.select("postcode", "add", *choice.FACTS))
    contested = first_tier.choose(sales, certificates).filter(
        "candidates > 1 AND certificate_id IS NOT NULL"
    )

    days = "PARTITION BY postcode, key ORDER BY inspected"
    picks = (
        first_tier.certificate_keys(certificates.filter(choice.USABLE))
        .groupBy(
            *first_tier.ADDRESS,
            F.expr("bigint(unix_date(inspectiondate)) AS inspected"),
        )
        .agg(
            F.min("certificate_id").alias("pick"),
            F.min_by("tfarea", "certificate_id").alias("area"),
        )
        .selectExpr(
            "*",
            f"{timeline.nearest_from('inspected', days)} AS nearest_from",
            f"{timeline.nearest_until('inspected', days)} AS nearest_until",
        )
        .selectExpr(
            "*",
            """stack(3, 'nearest', nearest_from, nearest_until,
                        if(nearest_from IS NULL, 'earliest', NULL), NULL, NULL,
                        if(nearest_until IS NULL, 'latest', NULL), NULL, NULL) AS (policy, first_day, last_day)""",
        )
        .filter("policy IS NOT NULL")
    )

    def distance(day: str) -> str:
        return f"""CASE policy WHEN 'earliest' THEN {day} WHEN 'latest' THEN -{day}
                               ELSE abs({day} - unix_date(dateoftransfer)) END"""

    return (
        first_tier.meet_on_sale_day(contested, picks)
        .withColumn("own_distance", F.expr(distance("unix_date(inspectiondate)")))
        .groupBy("transaction_uid", "policy", "sale_year", "tfarea", "own_distance")
        .agg(
            F.expr(
                f"min(struct({distance('inspected')} AS distance, pick, area)) AS best"
            )
        )
        .groupBy("policy", "sale_year")
        .agg(
            F.count("*").alias("sale_count"),
            F.expr("count_if(best.distance < own_distance) AS changed"),
            F.expr(
                "avg(if(best.distance < own_distance, abs(best.area - tfarea), 0)) AS mean_area_shift"
            ),
        )
    )

"""Track individual dwellings over time: repeat sales, floor area changes, and a shared dwelling id."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from doorplate.analytics.kernels import solve_year_levels
from doorplate.functions.addresses import ADDRESS_KEY
from doorplate.operators.blocks import lookup_in_block
from doorplate.operators.cascade import ADDRESS_ID, Matches, MatchSubset
from doorplate.operators.components import find_component_roots
from doorplate.operators.joins import lookup, split_by_bloom_filter
from doorplate.operators.matching import KEY_GROUP_COLUMNS
from doorplate.operators.pricing import QualityBounds
from doorplate.session import materialize_sized


def _pair_with_previous(
    records: DataFrame,
    dwelling_keys: Sequence[str],
    date_column: str,
    daily_agg: Column,
) -> DataFrame:
    """Pair each dwelling's daily record (``this``) with its ``previous`` one, dropping the dwelling's first date.

    Records are first reduced to one per day with ``daily_agg``, so the number of dates bounds the window partition size.
    """
    daily = records.groupBy(date_column, *dwelling_keys).agg(daily_agg.alias("this"))
    previous_record = F.lag(F.struct(date_column, "this.*")).over(
        Window.partitionBy(*dwelling_keys).orderBy(date_column)
    )
    return daily.withColumn("previous", previous_record).filter("previous IS NOT NULL")


def find_repeat_sales(sales: DataFrame) -> DataFrame:
    """Pair each sale with the previous sale at the exact same address, adding the days held and the price ratio."""
    valid_sales = sales.filter("price > 0 AND postcode <> '' AND paon <> ''")
    min_uid_sale = F.min(F.struct("transaction_uid", "county", "price"))
    return _pair_with_previous(
        valid_sales,
        ["postcode", "paon", "saon", "street"],
        "dateoftransfer",
        min_uid_sale,
    ).selectExpr(
        "this.transaction_uid",
        "previous.transaction_uid AS previous_uid",
        "this.county",
        "dateoftransfer",
        "previous.dateoftransfer AS previous_date",
        "this.price",
        "previous.price AS previous_price",
        "datediff(dateoftransfer, previous.dateoftransfer) AS days_held",
        "this.price / previous.price AS price_ratio",
    )


def compute_repeat_sales_index(pairs: DataFrame) -> DataFrame:
    """Compute a yearly constant-quality index per county (first year = 100) by regression on log price ratios.

    Spark aggregates the pairs by county and year pair; each county's task then solves a linear system sized by its
    number of years.
    """
    year_pair_stats = (
        pairs.groupBy(
            "county",
            F.year("previous_date").alias("bought"),
            F.year("dateoftransfer").alias("sold"),
        )
        .agg(
            F.count("*").alias("pairs"), F.sum(F.log("price_ratio")).alias("log_growth")
        )
        .filter("bought < sold")
    )
    schema = "county string, sale_year int, price_index double, pair_count bigint"
    return year_pair_stats.groupBy("county").applyInArrow(solve_year_levels, schema)


def floor_area_changes(
    certificates: DataFrame, bounds: QualityBounds = QualityBounds()
) -> DataFrame:
    """Return certificates whose in-bounds floor area differs by more than 10% from the dwelling's previous inspection."""
    valid_certificates = (
        certificates.filter(F.col("tfarea").between(bounds.min_area, bounds.max_area))
        .withColumn("address_key", F.expr(ADDRESS_KEY))
        .filter("inspectiondate IS NOT NULL AND postcode <> '' AND address_key <> ''")
    )
    latest_lodged = F.max(F.struct("lodgementdate", "certificate_id", "tfarea"))
    return (
        _pair_with_previous(
            valid_certificates,
            ["postcode", "address_key"],
            "inspectiondate",
            latest_lodged,
        )
        .filter("10 * abs(this.tfarea - previous.tfarea) > previous.tfarea")
        .selectExpr(
            "this.certificate_id",
            "previous.certificate_id AS previous_id",
            "postcode",
            "inspectiondate",
            "previous.inspectiondate AS previous_date",
            "this.tfarea",
            "previous.tfarea AS previous_area",
            "this.tfarea / previous.tfarea AS area_ratio",
        )
    )


def cluster_dwellings(all_tier_matches: Matches) -> DataFrame:
    """Assign transitively matched records one ``dwelling_id``, the smallest certificate id in their cluster.

    Record pairs are never generated. Each key group is represented by its smallest certificate id, called its anchor.
    A record has at most one anchor per rule and connects its anchors, so connected components runs on the anchors only.
    """
    records = all_tier_matches.by_postcode(_get_anchored_records)
    roots = find_component_roots(
        records.selectExpr("node AS a", "explode(anchors) AS b")
    )

    # For most records the smallest anchor is already the root, so the Bloom filter lets them skip the join's shuffle.
    hashed_dfs = (
        df.withColumn("node_hash", F.xxhash64("node")) for df in (records, roots)
    )
    join_candidates, unchanged = split_by_bloom_filter(*hashed_dfs, "node_hash")
    with_roots = lookup(join_candidates, roots, ["node"]).unionByName(
        unchanged, allowMissingColumns=True
    )
    assignments = materialize_sized(
        with_roots.select(
            "side", "record_id", F.coalesce("root", "node").alias("dwelling_id")
        )
    )
    cluster_sizes = assignments.groupBy("dwelling_id").agg(
        F.expr("count_if(side = 'sale') AS sale_count"),
        F.expr("count_if(side = 'certificate') AS certificate_count"),
    )
    return lookup(assignments, cluster_sizes, ["dwelling_id"], "inner")


def _get_anchored_records(part: MatchSubset) -> DataFrame:
    """Return each matched sale and certificate with its ``anchors`` and the smallest of them as its ``node``."""
    anchors = (
        part.members()
        .groupBy(*KEY_GROUP_COLUMNS, "block")
        .agg(F.min("certificate_id").alias("anchor"))
    )

    def collect_anchors(df: DataFrame, id_columns: Sequence[str]) -> DataFrame:
        by_record = lookup_in_block(df, anchors, KEY_GROUP_COLUMNS).groupBy(
            *id_columns, "block"
        )
        return by_record.agg(
            F.min("anchor").alias("node"), F.collect_set("anchor").alias("anchors")
        )

    sales = part.per_sale(collect_anchors(part.address_hits(), ADDRESS_ID))
    certificates = collect_anchors(part.members(), ["certificate_id"])
    return sales.selectExpr(
        "'sale' AS side", "transaction_uid AS record_id", "node", "anchors"
    ).union(
        certificates.selectExpr(
            "'certificate'", "string(certificate_id)", "node", "anchors"
        )
    )

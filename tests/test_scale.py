"""Scalability and query plan tests for running the jobs on large, skewed data."""

import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from doorplate.analytics.comparables import value_by_comparables
from doorplate.analytics.link_reports import compute_rule_yield
from doorplate.operators import cascade, first_tier
from doorplate.operators.choice import SALE_ID, choose_from_links
from doorplate.operators.joins import lookup
from doorplate.operators.matching import (
    BLOCK_HASH_SQL,
    Matcher,
    build_block_bloom_filters,
)
from doorplate.operators.ordering import with_sequential_id
from doorplate.plans import linkage, preparation, prices
from doorplate.rules.book import GENERAL_RULES, UNIT_RULES
from doorplate.rules.model import Rule, build_key
from doorplate.session import materialize_all, tuned
from tests.support import (
    BASE_DATE,
    certificate,
    make_certificates_df,
    get_plan_nodes,
    rows,
    make_sale,
    make_sales_df,
)

SKEWED_ROW_COUNT = 100_000
LARGE_SCALE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "32",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "100k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "100k",
}


def get_plan_text(df, capsys):
    df.explain("formatted")
    return capsys.readouterr().out


def replicate_row(template_df, num_rows=SKEWED_ROW_COUNT, **column_exprs):
    columns = {
        name: F.lit(value) for name, value in template_df.first().asDict().items()
    }
    columns |= {name: F.expr(sql) for name, sql in column_exprs.items()}
    return template_df.sparkSession.range(num_rows).withColumns(columns).drop("id")


@pytest.fixture(scope="module")
def one_address(spark):
    """Return synthetic sales and certificates that share one address, so a naive join would yield ten billion pairs."""
    date_sql = "date_add(date'2012-01-01', int(id % 5000))"
    sales = replicate_row(
        make_sales_df(spark, [make_sale("")]),
        transaction_uid="string(id)",
        dateoftransfer=date_sql,
    )
    certificates = replicate_row(
        make_certificates_df(spark, [certificate(0)]),
        certificate_id="id",
        inspectiondate=date_sql,
    )
    return sales, certificates


def test_certificate_choice_avoids_join_explosion_on_a_skewed_address(one_address):
    choices_df = first_tier.choose(*one_address)
    assert (
        choices_df.filter(
            f"certificate_id = bigint(transaction_uid) % 5000 AND candidates = {SKEWED_ROW_COUNT}"
        ).count()
        == SKEWED_ROW_COUNT
    )


def test_rule_yield_avoids_join_explosion_on_a_skewed_address(one_address):
    rule_yield_df = compute_rule_yield(cascade.match(*one_address, GENERAL_RULES))
    assert rows(rule_yield_df.filter("links > 0")) == [
        (3, 1, SKEWED_ROW_COUNT * SKEWED_ROW_COUNT, SKEWED_ROW_COUNT, 100.0)
    ]


def test_rule_yield_avoids_join_explosion_when_distinct_addresses_share_a_join_key(
    spark,
):
    num_streets = 20_000
    sales = replicate_row(
        make_sales_df(spark, [make_sale("")]),
        num_streets,
        transaction_uid="string(id)",
        street="'LANE ' || id",
    )
    certificates = make_certificates_df(spark, [certificate(0, "12")])
    certificates = replicate_row(
        certificates, num_streets, certificate_id="id", add="'12 LANE ' || id"
    )
    rules = [
        Rule(1, 1, build_key("paon", "street"), build_key("add")),
        Rule(2, 1, build_key("paon"), build_key("add1")),
    ]
    rule_yield_df = compute_rule_yield(cascade.match(sales, certificates, rules))
    assert rows(rule_yield_df) == [
        (1, 1, num_streets, num_streets, 100.0),
        (2, 1, num_streets * (num_streets - 1), 0, 100.0),
    ]


def test_comparables_are_exact_in_a_dense_tile(spark):
    priced_df = spark.range(SKEWED_ROW_COUNT).selectExpr(
        "id AS transaction_uid",
        "string(id % 400) AS postcode",
        "date_add(date'2012-01-01', int(id % 3001)) AS dateoftransfer",
        "double(id * 7919 % 10007) AS priceper",
        "1D AS tfarea",
    )
    postcodes_df = spark.range(400).selectExpr(
        "string(id)", "id % 20 * 20", "id DIV 20 * 20"
    )
    postcodes_df = postcodes_df.toDF("postcode", "easting", "northing")
    actual = rows(
        value_by_comparables(priced_df, postcodes_df),
        "transaction_uid",
        "comparables",
        "median_priceper",
    )
    ids = np.arange(SKEWED_ROW_COUNT)
    (north, east), days, unit_prices = (
        np.divmod(ids % 400, 20),
        ids % 3001,
        ids * 7919 % 10007,
    )
    for n in range(1, SKEWED_ROW_COUNT, 997):
        is_comparable = (
            (20 * np.hypot(east - east[n], north - north[n]) <= 250)
            & (days < days[n])
            & (days >= days[n] - 365)
        )
        assert actual[n] == (
            n,
            is_comparable.sum(),
            np.median(unit_prices[is_comparable]) if is_comparable.any() else None,
        )


def test_cascade_uses_skew_join_and_avoids_join_explosion_on_a_skewed_address(
    spark, one_address, capsys
):
    matches = cascade.match(*one_address, GENERAL_RULES)
    assert (
        matches.choices(*one_address)
        .filter("certificate_id = bigint(transaction_uid) % 5000")
        .count()
        == SKEWED_ROW_COUNT
    )
    with tuned(spark, LARGE_SCALE_CONF):
        first_rules = matches.first_rules()
        assert rows(first_rules, "tier", "rule_no") == [(1, 3)] * SKEWED_ROW_COUNT
    assert "skew=true" in get_plan_text(first_rules, capsys)


def simulate_executor_loss(spark):
    """Discard all shuffle output and cached blocks, as Spark does when an executor is lost."""
    java_context = spark.sparkContext._jsc
    for cached_rdd in list(java_context.getPersistentRDDs().values()):
        cached_rdd.unpersist(True)
    spark_env = java_context.sc().env()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())


def test_ids_and_links_are_stable_after_executor_loss(spark, awkward_dir):
    sales, certificates = preparation.load_cleaned_tables(spark, awkward_dir)
    ids = with_sequential_id(sales, ["postcode", "transaction_uid"], "id").select(
        "transaction_uid", "id"
    )
    links = cascade.link(sales, certificates, GENERAL_RULES).join(
        ids, "transaction_uid"
    )
    rows_before_loss = rows(links)
    simulate_executor_loss(spark)
    assert rows_before_loss and rows(links) == rows_before_loss


def test_lookup_uses_skew_join_when_joining_a_hot_key_to_its_own_aggregate(
    spark, capsys
):
    skewed_df = spark.range(0, 90_000, 1, 12).selectExpr(
        "if(id % 3 = 0, 0, id) AS k", "sha2(string(id), 256) AS payload"
    )
    with tuned(spark, LARGE_SCALE_CONF):
        joined_df = lookup(skewed_df, skewed_df.groupBy("k").count(), ["k"])
        assert joined_df.toArrow().num_rows == 90_000
    assert "skew=true" in get_plan_text(joined_df, capsys)


def test_scans_use_predicate_pushdown_and_column_pruning(spark, sample_dir, capsys):
    plan = get_plan_text(prices.priced_sales(spark, sample_dir), capsys)
    pushed_filters = " ".join(re.findall("PushedFilters: .*", plan))
    assert (
        "Not(EqualTo(property_type,O))" in pushed_filters
        and "LessThan(date_of_transfer" in pushed_filters
    )
    assert "energy_rating" not in plan and "walls_description" not in plan


@pytest.mark.parametrize(
    ("job", "most_exchanges"),
    [
        (preparation.clean_sales, 1),
        (preparation.clean_certificates, 1),
        (linkage.link_first_tier, 4),
        (prices.priced_sales, 6),
    ],
)
def test_core_jobs_run_in_the_jvm_with_bounded_shuffle_count(
    spark, sample_dir, capsys, job, most_exchanges
):
    plan = get_plan_text(job(spark, sample_dir), capsys)
    assert not re.search("Python|Cartesian|NestedLoop|SinglePartition", plan)
    assert (
        len(re.findall(r"^\(\d+\) (?:Broadcast)?Exchange", plan, re.MULTILINE))
        <= most_exchanges
    )


def parse_input_columns(details):
    return set(re.findall(r"(\w+)#\d+", re.search(r"Input \[\d+\]: (.*)", details)[1]))


def test_sales_are_not_exploded_before_or_shuffled_after_the_as_of_join(
    spark, sample_dir
):
    with tuned(spark, LARGE_SCALE_CONF):
        node_names = [
            name for name, _ in get_plan_nodes(prices.priced_sales(spark, sample_dir))
        ]
    sale_nodes = node_names[: node_names.index("Scan", 1)]
    post_join_nodes = node_names[node_names.index("SortMergeJoin") + 1 :]
    assert "Generate" not in sale_nodes and sale_nodes.count("Exchange") == 2
    assert not re.search("Exchange|Aggregate|Sort|Join", " ".join(post_join_nodes))


def test_as_of_join_splits_skewed_sales_partitions(spark, one_address, capsys):
    with tuned(
        spark,
        LARGE_SCALE_CONF | {"spark.sql.adaptive.forceOptimizeSkewedJoin": "false"},
    ):
        choices_df = first_tier.choose(*materialize_all(*one_address)).select(
            "transaction_uid", "certificate_id"
        )
        assert choices_df.toArrow().num_rows == SKEWED_ROW_COUNT
    assert "skew=true" in get_plan_text(choices_df, capsys)


def test_links_are_resolved_by_a_hash_aggregate_and_only_ties_are_sorted(
    spark, sample_dir
):
    sales, certificates = materialize_all(
        *preparation.load_cleaned_tables(spark, sample_dir), sized=True
    )
    (links,) = materialize_all(first_tier.link(sales, certificates), sized=True)
    with tuned(spark, LARGE_SCALE_CONF | {"spark.sql.adaptive.enabled": "false"}):
        nodes = get_plan_nodes(choose_from_links(sales, links, certificates))
    node_names = [name for name, _ in nodes]
    hash_agg_index = node_names.index("HashAggregate")
    sort_agg_index = node_names.index("SortAggregate")
    assert (
        "partial_min(rank" in nodes[hash_agg_index][1]
        and "struct" not in nodes[hash_agg_index][1]
    )
    assert any(
        "Join type: LeftSemi" in details
        for _, details in nodes[hash_agg_index:sort_agg_index]
    )
    assert (
        parse_input_columns(nodes[sort_agg_index][1]) == {*SALE_ID, "facts"}
        and node_names.count("Scan") == 4
    )

    shuffle_inputs = [
        parse_input_columns(details) for name, details in nodes if name == "Exchange"
    ]
    sale_columns = set(sales.columns) - {"dateoftransfer"}
    assert [columns for columns in shuffle_inputs if columns & sale_columns] == [
        {*SALE_ID, *sales.columns}
    ]


def test_sale_with_many_tied_links_is_aggregated_before_the_shuffle(spark, one_address):
    sales = one_address[0].limit(1)
    certificates = one_address[1].withColumn("inspectiondate", F.lit(BASE_DATE))
    links = certificates.selectExpr("'0' AS transaction_uid", "certificate_id")
    choices_df = choose_from_links(sales, links, certificates)
    assert rows(choices_df, "certificate_id", "candidates", "outcome") == [
        (0, SKEWED_ROW_COUNT, "order")
    ]
    assert "Window" not in dict(get_plan_nodes(choices_df))


def test_sale_deduplication_sorts_by_content_hash_and_aggregates_before_the_shuffle(
    spark, sample_dir
):
    nodes = get_plan_nodes(preparation.clean_sales(spark, sample_dir))
    node_names = [name for name, _ in nodes]
    content_hash = re.search(
        r"xxhash64\(price.*? AS (\w+#\d+)", str(nodes[node_names.index("Sort") - 1])
    )[1]
    assert all(
        f"Arguments: [{content_hash}" in details
        for name, details in nodes
        if name == "Sort"
    )
    assert "partial_min" in nodes[node_names.index("Exchange") - 1][1]


@pytest.mark.parametrize(
    ("line", "keys", "values"),
    [("12, High Street", 4, 3), ("12, St. John's Road", 8, 6)],
)
def test_keys_differing_only_in_absent_punctuation_are_deduplicated_per_row(
    spark, line, keys, values
):
    certificates = cascade.Edits().certificate_versions(
        make_certificates_df(spark, [certificate(1, line)])
    )
    matcher = Matcher(GENERAL_RULES)
    exploded_df = matcher._keys(
        certificates, ["certificate_id"], matcher._certificate_keys
    )
    for actual_df, expected_count in (
        (exploded_df, keys),
        (matcher.certificate_values(certificates), values),
    ):
        bitmasks = [mask for (mask,) in rows(actual_df, "bits0")]
        assert (
            len(bitmasks) == expected_count
            and sum(bitmasks) == 2 ** len(GENERAL_RULES) - 1
        )


def test_bloom_filter_drops_most_certificate_values_without_false_negatives(
    spark, sample_dir
):
    (sales, certificates), edits, matcher = (
        preparation.load_cleaned_tables(spark, sample_dir),
        cascade.Edits(),
        Matcher(UNIT_RULES[:20]),
    )
    certificates = edits.certificate_versions(certificates)
    sale_values_df = matcher.sale_values(
        edits.sale_versions(cascade.with_routing_columns(sales)), ["transaction_uid"]
    )
    certificates_with_bloom = certificates.withColumn(
        "block", F.expr(BLOCK_HASH_SQL)
    ).join(build_block_bloom_filters(sale_values_df), "block")
    filtered_values, all_values = (
        set(rows(matcher.certificate_values(df)))
        for df in (certificates_with_bloom, certificates)
    )
    sale_hashes = set(rows(sale_values_df, "high", "low"))
    assert {
        value for value in all_values if value[1:3] in sale_hashes
    } <= filtered_values <= all_values and len(filtered_values) < len(all_values) / 2

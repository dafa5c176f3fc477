"""Tests that linkage jobs shuffle only input records and results, not their large intermediate datasets."""

import datetime as dt
import re

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from doorplate.analytics import contests, dwellings, run_settings
from doorplate.models import rule_mining
from doorplate.operators import blocks, cascade, choice, cleaning, first_tier, joins
from doorplate.plans import link_quality, linkage, maintenance, preparation, prices
from doorplate.rules.model import Rule, build_key
from doorplate.session import materialize_all, tuned
from doorplate.sources.store import Store
from doorplate.streaming import backfill
from tests.support import (
    certificate,
    make_certificates_df,
    make_df,
    get_plan_nodes,
    rows,
    make_sale,
    make_sales_df,
    update,
    write_tables,
)

RULES = [
    Rule(1, 1, build_key("paon", "street"), build_key("add", drop=",")),
    Rule(2, 2, build_key("paon"), build_key("add1")),
]


def get_shuffled_columns(df):
    exchange_inputs = (
        re.search(r"Input \[\d+\]: (.*)", text)[1]
        for name, text in get_plan_nodes(df)
        if name == "Exchange"
    )
    return [set(re.findall(r"(\w+)#\d+", columns)) for columns in exchange_inputs]


@pytest.fixture
def shuffles(spark, monkeypatch):
    """Record the columns of every shuffle upstream of a table write or checkpoint."""
    recorded_shuffles = []
    df_class = type(spark.range(0))
    original_parquet = DataFrameWriter.parquet
    original_save = DataFrameWriter.saveAsTable
    original_checkpoint = df_class.checkpoint

    def spy_parquet(writer, *args, **kwargs):
        recorded_shuffles.extend(get_shuffled_columns(writer._df))
        return original_parquet(writer, *args, **kwargs)

    def spy_save_as_table(writer, *args, **kwargs):
        recorded_shuffles.extend(get_shuffled_columns(writer._df))
        return original_save(writer, *args, **kwargs)

    def spy_checkpoint(df):
        recorded_shuffles.extend(get_shuffled_columns(df))
        return original_checkpoint(df)

    monkeypatch.setattr(DataFrameWriter, "parquet", spy_parquet)
    monkeypatch.setattr(DataFrameWriter, "saveAsTable", spy_save_as_table)
    monkeypatch.setattr(df_class, "checkpoint", spy_checkpoint)
    with tuned(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield recorded_shuffles


def filter_shuffles_by_column(shuffles, column):
    return [columns for columns in shuffles if column in columns]


@pytest.fixture(scope="module")
def street(spark):
    sales_df = make_sales_df(
        spark, [make_sale("a"), make_sale("b", paon="14"), make_sale("c", paon="16")]
    )
    return sales_df, make_certificates_df(
        spark, [certificate(1, "12", "High Street"), certificate(2, "14", "High St")]
    )


@pytest.fixture(scope="module")
def all_tiers(street):
    matches = cascade.match(*street, RULES, all_tiers=True)
    matches.members()
    return matches


def test_match_keys_of_unskewed_postcodes_are_not_shuffled(street, shuffles):
    assert rows(cascade.link(*street, RULES)) == [("a", 1, 1, 1), ("b", 2, 2, 2)]
    assert shuffles and not filter_shuffles_by_column(shuffles, "bits0")


def test_addresses_are_shuffled_once_when_edits_are_too_large_to_broadcast(
    spark, awkward_dir, shuffles
):
    tables = materialize_all(
        *preparation.load_cleaned_tables(spark, awkward_dir), sized=True
    )
    shuffles.clear()
    links_df = cascade.link(
        *tables, edits=linkage.edits(spark, awkward_dir), stored=True
    )
    all_shuffles = shuffles + get_shuffled_columns(links_df)
    # The first pass reads a single sales shuffle twice, and the query plan lists it once per consumer.
    assert (
        len(filter_shuffles_by_column(all_shuffles, "add2")),
        len(filter_shuffles_by_column(all_shuffles, "paon")),
    ) == (1, 2)
    assert rows(links_df) and not filter_shuffles_by_column(all_shuffles, "high")


def test_stored_blocks_preserve_partitioning_and_leave_catalog_unchanged(spark):
    records_df = spark.range(90).selectExpr(
        "id", "nullif(string(id % 9), '0') AS postcode"
    )
    partitioning = blocks.BlockPartitioning.of(records_df, crowded_above=100)
    tables_before = spark.catalog.listTables()
    block_sizes_df = (
        partitioning.stored(partitioning.dealt(records_df)).groupBy("block").count()
    )
    assert (
        not get_shuffled_columns(block_sizes_df)
        and rows(block_sizes_df, "count") == [(10,)] * 9
    )
    assert spark.catalog.listTables() == tables_before


def test_skew_handling_preserves_links_and_choices(spark, awkward_dir, monkeypatch):
    tables = materialize_all(
        *preparation.load_cleaned_tables(spark, awkward_dir), sized=True
    )
    block_sizes = rows(
        tables[0]
        .select("postcode")
        .union(tables[1].select("postcode"))
        .groupBy("postcode")
        .count(),
        "count",
    )
    results = []
    for skew_threshold in (block_sizes[-1][0], block_sizes[len(block_sizes) // 2][0]):
        monkeypatch.setattr(cascade, "CROWDED_ABOVE", skew_threshold)
        matches = cascade.match(
            *tables, edits=linkage.edits(spark, awkward_dir), stored=True
        )
        results.append(
            (
                rows(matches.links()),
                rows(matches.choices(*tables), "transaction_uid", "certificate_id"),
            )
        )
    assert len(matches._parts) == 2 and all(results[0]) and results[0] == results[1]


@pytest.mark.parametrize("words", [1, 1 << 19])
def test_prefiltered_deduplication_matches_full_deduplication(
    spark, monkeypatch, words
):
    monkeypatch.setattr(joins, "SIFTING_WORDS", words)
    area_expr = "CASE id % 4 WHEN 0 THEN double('NaN') WHEN 1 THEN double('-0.0') WHEN 2 THEN 0D END AS area"
    records_df = spark.range(600).selectExpr(
        "nullif(string(id), '7') AS uid", "nullif(id % 400, 3) AS line", area_expr
    )
    dedup_functions = cleaning.merge_copies, cleaning.merge_rare_copies
    expected, actual = (
        rows(deduplicate(records_df, ["line", "area"], "uid"))
        for deduplicate in dedup_functions
    )
    assert len(expected) == 400 and repr(actual) == repr(expected)


@pytest.mark.parametrize(
    "job",
    [
        prices.publish_with_archive,
        link_quality.match_rate_by_year,
        prices.publish_price_per_sqm,
        prices.publication_diagnostics,
        link_quality.rule_yield,
        linkage.link_sales_to_certificates,
        linkage.unmatched_sales,
        link_quality.evaluate_cascade,
        linkage.link_units,
    ],
)
def test_only_candidate_duplicates_are_shuffled_before_cascade(
    spark, awkward_dir, monkeypatch, job
):
    captured_dfs = []

    def capture_then_fail(writer, *args, **kwargs):
        captured_dfs.append(writer._df)
        raise InterruptedError

    monkeypatch.setattr(DataFrameWriter, "parquet", capture_then_fail)
    with pytest.raises(InterruptedError):
        job(spark, awkward_dir)
    (sales_df,) = (df for df in captured_dfs if "transaction_uid" in df.columns)
    node_names = [name for name, _ in get_plan_nodes(sales_df)]
    assert get_shuffled_columns(sales_df)[0] == {"_content", "count"}
    assert node_names.index("BroadcastHashJoin") < node_names.index("SortAggregate")


def test_partition_count_scales_with_input_and_isolates_skewed_postcode(
    spark, monkeypatch
):
    monkeypatch.setattr(blocks, "RECORDS_PER_TASK", 500)
    monkeypatch.setattr(blocks, "_MIN_RECORDS_PER_TASK", 100)
    for row_count in (6_000, 24_000):
        records_df = spark.range(row_count).selectExpr(
            "if(id % 3 = 0, '', string(id DIV 9)) AS postcode"
        )
        partitioning = blocks.BlockPartitioning.of(records_df, crowded_above=100)
        partition_sizes = [
            size
            for (size,) in rows(
                partitioning.dealt(records_df).groupBy(F.spark_partition_id()).count(),
                "count",
            )
        ]
        assert (
            max(partition_sizes) < 750
            and sum(partition_sizes)
            == 2 * partitioning.crowded(records_df).count()
            == 2 * row_count // 3
        )


def test_street_discrimination_does_not_reshuffle_matches(all_tiers, shuffles):
    rules_df = rule_mining._filter_street_discriminating_rules(all_tiers)
    assert (
        len(
            filter_shuffles_by_column(shuffles + get_shuffled_columns(rules_df), "high")
        )
        == 0
    )
    assert rows(rules_df) == [(1, 0.0), (2, 0.0)]


def test_compare_settings_does_not_shuffle_timelines(
    spark, street, shuffles, monkeypatch
):
    original_match = cascade.match
    monkeypatch.setattr(
        cascade,
        "match",
        lambda *tables, **kwargs: original_match(*tables, RULES, **kwargs),
    )
    sales_df = make_df(
        spark,
        "price_paid",
        [make_sale("a"), make_sale("c", paon="16"), make_sale("d", postcode="ZZ9 9ZZ")],
    )
    comparison_df = run_settings.compare_settings(
        sales_df, street[1], cascade.Edits(), {"default": run_settings.RunSettings()}
    )
    assert rows(comparison_df, "total", "matched") == [(2, 1)]
    assert not filter_shuffles_by_column(
        shuffles, "entries"
    ) and not filter_shuffles_by_column(shuffles, "met")


def test_joining_first_rules_to_choices_shuffles_neither_side(
    street, all_tiers, shuffles
):
    traced_df = all_tiers.by_postcode(
        lambda part: part.choices(*street).join(
            part.first_rules(), ["transaction_uid", "block"]
        )
    )
    assert rows(traced_df, "transaction_uid", "certificate_id", "rule_no") == [
        ("a", 1, 1),
        ("b", 2, 2),
    ]
    assert shuffles and not filter_shuffles_by_column(shuffles, "outcome")
    assert not filter_shuffles_by_column(
        filter_shuffles_by_column(shuffles, "tier"), "transaction_uid"
    )


def test_prices_are_traced_within_postcode_partitions(
    spark, awkward_dir, shuffles, monkeypatch
):
    original_match = cascade.match
    monkeypatch.setattr(
        cascade,
        "match",
        lambda *tables, **kwargs: original_match(*tables, RULES, **kwargs),
    )
    assert (1, 1) in rows(
        prices.traced_prices(spark, awkward_dir), "tier", "first_rule"
    )
    assert not filter_shuffles_by_column(
        shuffles, "priceper"
    ) and not filter_shuffles_by_column(shuffles, "first_rule")


def test_uncontested_links_are_filtered_out_before_ranking(spark, street, shuffles):
    links_df = spark.sql(
        "VALUES ('a', 1L, 1), ('b', 1L, 2), ('c', 2L, 1) AS t(transaction_uid, certificate_id, tier)"
    )
    contested_df = contests.find_contested_links(links_df, street[0])
    assert "BroadcastHashJoin" in dict(get_plan_nodes(contested_df))
    assert rows(contested_df, "transaction_uid", "standing") == [
        ("a", "leading"),
        ("b", "outranked"),
    ]


def test_cluster_anchors_are_resolved_within_postcode_partitions(all_tiers, shuffles):
    assert rows(dwellings.cluster_dwellings(all_tiers), "record_id", "dwelling_id") == [
        ("1", 1),
        ("2", 2),
        ("a", 1),
        ("b", 2),
    ]
    assert shuffles and not filter_shuffles_by_column(shuffles, "anchor")


def test_best_candidates_from_stored_links_are_not_shuffled(spark, street, shuffles):
    links_df = spark.sql(
        "VALUES ('a', 1L), ('a', 2L), ('b', 2L) AS t(transaction_uid, certificate_id)"
    )
    choices_df = choice.choose_from_links(
        *materialize_all(street[0], links_df, street[1], sized=True)
    )
    choice_shuffles = get_shuffled_columns(choices_df)
    assert not filter_shuffles_by_column(
        choice_shuffles, "shared_inspection"
    ) and not filter_shuffles_by_column(choice_shuffles, "_hash")
    assert rows(choices_df, "transaction_uid", "certificate_id", "outcome") == [
        ("a", 1, "order"),
        ("b", 2, "single"),
    ]


def test_diagnostics_are_stored_without_shuffling_choices_or_metrics(
    spark, street, shuffles
):
    store, (sales_df, certificates_df) = Store(spark), street
    links_df = spark.sql(
        "VALUES ('a', 1L), ('a', 2L), ('b', 2L) AS t(transaction_uid, certificate_id)"
    )
    store.write_all(
        {"sales": sales_df, "certificates": certificates_df, "links": links_df}
    )
    prices.publish_stored_tables(store)
    assert (
        shuffles
        and not filter_shuffles_by_column(shuffles, "shared_inspection")
        and not filter_shuffles_by_column(shuffles, "floorper")
    )
    assert rows(store.read("diagnostics"), "records") == [(2,)] * 20


def test_publish_scales_shuffle_partitions_with_link_count(spark, street, monkeypatch):
    store, (sales_df, certificates_df), partition_counts = Store(spark), street, []
    links_df = spark.range(40).selectExpr(
        "'a' AS transaction_uid", "id AS certificate_id"
    )
    store.write_all(
        {"sales": sales_df, "certificates": certificates_df, "links": links_df}
    )
    monkeypatch.setattr(blocks, "RECORDS_PER_TASK", 2)
    conf_key = "spark.sql.shuffle.partitions"
    monkeypatch.setattr(
        prices,
        "write_prices",
        lambda *_: partition_counts.append(spark.conf.get(conf_key)),
    )
    prices.publish_stored_tables(store)
    assert partition_counts == ["21"] and spark.conf.get(conf_key) == "8"


@pytest.mark.parametrize(("buckets", "is_shuffled"), [(16, False), (64, True)])
def test_write_skips_shuffle_for_low_bucket_count(
    spark, shuffles, buckets, is_shuffled
):
    store = Store(spark, buckets=buckets)
    homes_df = spark.range(0, 200, 1, 2).selectExpr("id", "id % 50 AS postcode")
    store.write("homes", homes_df, bucket_by="postcode")
    assert bool(shuffles) == is_shuffled
    assert rows(
        store.read_matching("homes", spark.sql("SELECT 7L AS postcode")), "id"
    ) == [(7,), (57,), (107,), (157,)]


@pytest.mark.parametrize("words", [1, 1 << 19])
def test_semi_and_anti_joins_are_exact_regardless_of_bloom_filter_saturation(
    spark, monkeypatch, words
):
    monkeypatch.setattr(joins, "SIFTING_WORDS", words)
    homes_df = spark.range(900).selectExpr("id", "nullif(id % 300, 3) AS k")
    keys_df = spark.range(200).selectExpr("nullif(id % 100 * 3, 3) AS k")
    assert rows(joins.selective_semi_join(homes_df, keys_df)) == rows(
        homes_df.filter("id % 3 = 0")
    )
    assert rows(joins.bloom_anti_join(homes_df, keys_df, ["k"])) == rows(
        homes_df.filter("id % 3 > 0 OR k IS NULL")
    )


def test_choose_by_postcode_matches_choose_for_skewed_and_unskewed_postcodes(
    spark, awkward_dir, monkeypatch
):
    tables = materialize_all(
        *preparation.load_cleaned_tables(spark, awkward_dir), sized=True
    )
    block_sizes = rows(
        tables[0]
        .select("postcode")
        .union(tables[1].select("postcode"))
        .groupBy("postcode")
        .count(),
        "count",
    )
    monkeypatch.setattr(first_tier, "CROWDED_ABOVE", block_sizes[-1][0] - 1)
    expected = rows(first_tier.choose(*tables))
    assert (
        expected
        and rows(first_tier.choose_by_postcode(*tables, lambda choices_df: choices_df))
        == expected
    )


def test_choice_refresh_does_not_shuffle_full_tables_or_timelines(
    spark, tmp_path, shuffles
):
    new_certificate = certificate(
        2, "14, High Street", lodgement_date=dt.date(2025, 1, 1)
    )
    sales = [make_sale("a"), make_sale("b", paon="14")]
    data_dir = write_tables(
        tmp_path, price_paid=sales, certificates=[certificate(1), new_certificate]
    )
    assert rows(maintenance.refresh_choice_for_new_certificates(spark, data_dir)) == [
        ("b", "gained", None, 2)
    ]
    assert shuffles and not any(
        filter_shuffles_by_column(shuffles, column)
        for column in ("_bucket", "entries", "_key1")
    )


def test_price_refresh_promotes_duplicate_without_shuffling_timelines(
    spark, tmp_path, shuffles
):
    updates = [update(1, "a", "D")]
    data_dir = write_tables(
        tmp_path,
        price_paid=[make_sale("a"), make_sale("b")],
        certificates=[certificate(1)],
        price_paid_updates=updates,
    )
    changes_df = maintenance.refresh_prices_after_updates(spark, data_dir)
    assert rows(changes_df, "transaction_uid", "change") == [
        ("a", "delete"),
        ("b", "insert"),
    ]
    assert shuffles and not any(
        filter_shuffles_by_column(shuffles, column)
        for column in ("_bucket", "entries", "_key1")
    )


def test_feeds_are_split_into_batches_and_stored_without_shuffle(
    spark, tmp_path, shuffles
):
    certificates = [certificate(1), certificate(1), certificate(2)]
    data_dir = write_tables(
        tmp_path,
        price_paid=[make_sale(uid) for uid in "abc"],
        certificates=certificates,
    )
    store = Store(spark)
    links_df = backfill.stream_link_both_feeds(spark, data_dir, store.root)
    assert rows(links_df) == [
        (uid, certificate_id, 3) for uid in "abc" for certificate_id in (1, 2)
    ]
    assert store.tag("streamed_links") == "batch 2"
    assert shuffles and not any(
        filter_shuffles_by_column(shuffles, column)
        for column in ("price", "address1", "_bucket", "_key1")
    )

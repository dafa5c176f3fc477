"""Check that stored tables reach the same state regardless of batching, reruns or interruptions."""

import pytest
from pyspark.sql import functions as F

from doorplate.definitions import build_job_sql
from doorplate.operators import merging
from doorplate.operators.cascade import Edits
from doorplate.plans import linkage, maintenance, prices
from doorplate.plans.preparation import load_cleaned_tables
from doorplate.rules.book import FIRST_TIER_RULES
from doorplate.sources.store import Store
from doorplate.sources.tables import read_table
from tests.support import (
    assert_same_rows,
    certificate,
    make_df,
    record_bucket_reads,
    rows,
    run_sql,
    make_sale,
    interrupt_before_upsert,
    update,
    write_tables,
)


@pytest.fixture
def store(spark, tmp_path):
    return Store(spark, str(tmp_path))


def test_merge_handles_out_of_order_and_replayed_monthly_updates(
    spark, awkward_dir, store
):
    store.write(
        "register", merging.init_register(read_table(spark, awkward_dir, "price_paid"))
    )
    updates_df = read_table(spark, awkward_dir, "price_paid_updates")
    for month in (9, 8, 7, 8):
        maintenance.merge_updates(
            store, updates_df.filter(F.month("published_at") == month)
        )
    single_batch_result = run_sql(awkward_dir, build_job_sql("merge_monthly_updates"))
    assert_same_rows(
        merging.get_active_sales(store.read("register")), single_batch_result
    )
    invalid_status_sql = "SELECT DISTINCT * FROM price_paid_updates WHERE record_status IS NULL OR record_status = 'd'"
    assert_same_rows(
        store.read("quarantined_updates"), run_sql(awkward_dir, invalid_status_sql)
    )


def test_certificate_archive_merge_is_idempotent(spark, awkward_dir, store):
    first_result = rows(
        maintenance.merge_certificate_archive(spark, awkward_dir, store.root)
    )
    assert_same_rows(
        maintenance.merge_certificate_archive(spark, awkward_dir, store.root),
        first_result,
    )


def test_price_refresh_recovers_from_interruption_and_is_idempotent(
    spark, awkward_dir, store
):
    with interrupt_before_upsert("register"), pytest.raises(InterruptedError):
        maintenance.refresh_prices_after_updates(spark, awkward_dir, store.root)
    expected_changes = run_sql(
        awkward_dir, build_job_sql("refresh_prices_after_updates")
    )
    assert_same_rows(
        maintenance.refresh_prices_after_updates(spark, awkward_dir, store.root),
        expected_changes,
    )
    assert maintenance.refresh_prices_after_updates(
        spark, awkward_dir, store.root
    ).isEmpty()
    full_rebuild = run_sql(
        awkward_dir, build_job_sql("priced_sales", price_paid="updated_sales")
    )
    assert_same_rows(store.read("priced_sales"), full_rebuild)


def test_choice_refresh_recovers_from_interruption_and_is_idempotent(
    spark, awkward_dir, store
):
    refresh = maintenance.refresh_choice_for_new_certificates
    with interrupt_before_upsert("choices"), pytest.raises(InterruptedError):
        refresh(spark, awkward_dir, store.root)
    assert_same_rows(
        refresh(spark, awkward_dir, store.root),
        run_sql(awkward_dir, build_job_sql(refresh.__name__)),
    )
    assert refresh(spark, awkward_dir, store.root).isEmpty()
    assert_same_rows(
        store.read("first_tier_links"),
        run_sql(awkward_dir, build_job_sql("link_first_tier")),
    )
    assert_same_rows(
        store.read("choices"),
        run_sql(awkward_dir, build_job_sql("choose_certificate")).select([0, 1]),
    )


def test_each_route_stores_only_certificates_matching_its_postcodes(
    spark, awkward_dir, store
):
    route_postcodes = set(
        rows(
            linkage.route_unmatched_sales(spark, awkward_dir, store.root),
            "route",
            "postcode",
        )
    )
    certificates = rows(
        run_sql(awkward_dir, build_job_sql("clean_certificates")),
        "certificate_id",
        "postcode",
    )
    expected = sorted(
        (route, cert_id)
        for route, postcode in route_postcodes
        for cert_id, cert_postcode in certificates
        if cert_postcode == postcode
    )
    assert (
        rows(store.read("routed_certificates"), "route", "certificate_id") == expected
    )


def test_linking_and_publishing_run_standalone_from_stored_tables(
    spark, awkward_dir, store
):
    store.write_all(
        dict(zip(("sales", "certificates"), load_cleaned_tables(spark, awkward_dir)))
    )
    linkage.link_stored_tables(store, Edits(), FIRST_TIER_RULES[:1])
    linkage.link_stored_tables(store, Edits(), FIRST_TIER_RULES)
    published_df = prices.publish_stored_tables(store)
    assert_same_rows(
        published_df,
        run_sql(awkward_dir, build_job_sql("priced_sales")).select(
            published_df.columns
        ),
    )
    exported_df = spark.read.csv(
        store.path("prices"),
        published_df.schema,
        header=True,
        escape='"',
        nullValue="NA",
    )
    assert_same_rows(exported_df.drop("county").fillna(""), published_df.drop("county"))


def test_single_postcode_update_reads_one_bucket_per_table(
    spark, tmp_path_factory, store
):
    data_dir = write_tables(
        tmp_path_factory.mktemp("homes"),
        price_paid=[make_sale(str(n), postcode=f"P{n}") for n in range(40)],
        certificates=[certificate(n, postcode=f"P{n}") for n in range(40)],
        price_paid_updates=[
            update(n, str(n), "C", postcode=f"P{n + 1}", price=160_000)
            for n in range(10)
        ],
    )
    assert (
        maintenance.refresh_prices_after_updates(spark, data_dir, store.root).count()
        == 10
    )
    price_update_df = make_df(
        spark,
        "price_paid_updates",
        [update(99, "7", "C", month=8, postcode="P8", price=80_000)],
    )
    with record_bucket_reads(bucket_reads := {}):
        assert rows(maintenance.refresh_prices(store, price_update_df)) == [
            ("7", "update", 8, 80_000, 1000, 2000)
        ]
    assert set(bucket_reads) == {
        "register",
        "register_by_postcode",
        "certificates",
        "priced_sales",
    }
    assert all(
        len(buckets) == 1 and None not in buckets for buckets in bucket_reads.values()
    )
    assert rows(store.read("priced_sales"), "certificate_id") == sorted(
        (n + (n < 10),) for n in range(40)
    )

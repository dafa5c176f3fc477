"""Select a certificate per sale, then compute, validate and publish unit prices."""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from doorplate.analytics import contests, diagnostics, run_settings
from doorplate.analytics.run_settings import RunSettings
from doorplate.operators import cascade, first_tier, merging, pricing
from doorplate.operators.blocks import shuffle_tuning, with_block
from doorplate.operators.choice import choose_from_links
from doorplate.operators.joins import lookup, semi_join, bloom_prefilter
from doorplate.operators.ordering import uniform_sample
from doorplate.operators.pricing import QualityBounds
from doorplate.plans.linkage import (
    edits,
    link_sales_to_certificates,
    link_stored_tables,
)
from doorplate.plans.preparation import (
    load_cleaned_tables,
    load_cleaned_tables_low_shuffle,
)
from doorplate.session import run_concurrently, materialize_all, materialize_sized
from doorplate.sources.exports import PUBLISHED_HEADERS, write_prices
from doorplate.sources.store import Store
from doorplate.sources.tables import read_table


def _compute_choices(spark: SparkSession, data_dir: str) -> DataFrame:
    return first_tier.choose(*load_cleaned_tables(spark, data_dir))


def choose_certificate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return at most one certificate for each sale with first-tier links, along with the deciding selection step."""
    return _compute_choices(spark, data_dir).select(
        "transaction_uid", "certificate_id", "candidates", "outcome"
    )


def priced_sales(
    spark: SparkSession, data_dir: str, bounds: QualityBounds = QualityBounds()
) -> DataFrame:
    """Return unit prices for first-tier links within the quality bounds, as input to the market analyses."""
    return pricing.price(_compute_choices(spark, data_dir), bounds)


def quality_rejects(
    spark: SparkSession,
    data_dir: str,
    workspace: str | None = None,
    bounds: QualityBounds = QualityBounds(),
) -> DataFrame:
    """Quarantine linked sales that violate the quality bounds, recording every violation."""
    rejected = pricing.find_rejected_sales(_compute_choices(spark, data_dir), bounds)
    columns = [
        "transaction_uid",
        "certificate_id",
        "price",
        "tfarea",
        "numberrooms",
        "reasons",
    ]
    return Store(spark, workspace).write("quarantined_sales", rejected.select(*columns))


def _choose_from_stored_links(store: Store) -> DataFrame:
    return choose_from_links(
        store.read("sales"), store.read("links"), store.read("certificates")
    )


def publish_stored_tables(
    store: Store, bounds: QualityBounds = QualityBounds()
) -> DataFrame:
    """Compute unit prices for the stored linked sales and overwrite the ``prices`` CSV and ``diagnostics`` table.

    Returns the exported rows.
    """
    sale_metrics = pricing.compute_sale_metrics(_choose_from_stored_links(store))
    with shuffle_tuning(
        store.spark, max(store.read(name).count() for name in ("sales", "links"))
    ):
        sale_metrics = materialize_sized(
            sale_metrics.select(*PUBLISHED_HEADERS, "numberrooms", "floorper")
        )
        prices = sale_metrics.filter(bounds.passed()).select(*PUBLISHED_HEADERS)
        run_concurrently(
            store.spark,
            lambda: store.export("prices", partial(write_prices, prices)),
            lambda: store.write(
                "diagnostics", diagnostics.compute_pair_plot(sale_metrics, bounds)
            ),
        )
    return prices


def publish_price_per_sqm(
    spark: SparkSession,
    data_dir: str,
    workspace: str | None = None,
    bounds: QualityBounds = QualityBounds(),
) -> DataFrame:
    """Run the full matching cascade, select one certificate per sale, apply the quality filter and export."""
    store = Store(spark, workspace)
    link_sales_to_certificates(spark, data_dir, store.root)
    return publish_stored_tables(store, bounds)


def publication_diagnostics(
    spark: SparkSession,
    data_dir: str,
    workspace: str | None = None,
    bounds: QualityBounds = QualityBounds(),
) -> DataFrame:
    """Publish prices and return the stored diagnostics: joint distributions and correlations of the metrics."""
    store = Store(spark, workspace)
    publish_price_per_sqm(spark, data_dir, store.root, bounds)
    return store.read("diagnostics")


def publish_with_archive(
    spark: SparkSession,
    data_dir: str,
    workspace: str | None = None,
    bounds: QualityBounds = QualityBounds(),
) -> DataFrame:
    """Link sales to both current and archived certificates, select one per sale, then filter and export prices."""
    store = Store(spark, workspace)
    sales, current = load_cleaned_tables_low_shuffle(spark, data_dir)
    prepared_current = merging.prepare_current_certificates(
        read_table(spark, data_dir, "certificates")
    )
    archive_only = merging.find_archive_only_certificates(
        prepared_current, read_table(spark, data_dir, "certificate_archive")
    )
    _, certificates = store.write_all(
        {
            "sales": sales,
            "certificates": merging.append_archived_certificates(current, archive_only),
        }
    )
    link_stored_tables(store, edits(spark, data_dir))
    certificate_metadata = certificates.select(
        "certificate_id", "origin", "record_id", "inspectiondate"
    )
    prices = lookup(
        pricing.price(_choose_from_stored_links(store), bounds),
        certificate_metadata,
        ["certificate_id"],
        "inner",
    )
    columns = [
        "transaction_uid",
        "origin",
        "record_id",
        "inspectiondate",
        *PUBLISHED_HEADERS,
    ]
    prices = materialize_sized(prices.select(*columns))
    store.export("prices", partial(write_prices, prices))
    return prices


def compare_run_settings(
    spark: SparkSession,
    data_dir: str,
    settings: Mapping[str, RunSettings] = run_settings.SENSITIVITY_SETTINGS,
) -> DataFrame:
    """Compare yearly match counts and median unit prices across alternative filters and bounds."""
    raw_sales, (_, certificates) = read_table(
        spark, data_dir, "price_paid"
    ), load_cleaned_tables_low_shuffle(spark, data_dir)
    return run_settings.compare_settings(
        raw_sales, certificates, edits(spark, data_dir), settings
    )


def traced_prices(
    spark: SparkSession, data_dir: str, bounds: QualityBounds = QualityBounds()
) -> DataFrame:
    """Return published prices with lineage (sale, certificate, tier, first rule) to audit or drop weak links.

    Unlike the export, this does not store linked pairs, so it scales linearly even when both tables are skewed
    towards one address.
    """
    sales, certificates = materialize_all(
        *load_cleaned_tables_low_shuffle(spark, data_dir), sized=True
    )
    matches = cascade.match(
        sales, certificates, edits=edits(spark, data_dir), stored=True
    )

    def compute_prices_with_lineage(subset: cascade.MatchSubset) -> DataFrame:
        join_keys = ["transaction_uid", "block"]
        rules = subset.first_rules().selectExpr(
            *join_keys, "tier", "int(rule_no) AS first_rule"
        )
        return (
            pricing.price(subset.choices(sales, certificates), bounds)
            .transform(with_block)
            .join(rules, join_keys)
        )

    return matches.by_postcode(compute_prices_with_lineage)


def audit_contested_links(
    spark: SparkSession,
    data_dir: str,
    workspace: str | None = None,
    bounds: QualityBounds = QualityBounds(),
) -> DataFrame:
    """Return links whose certificate matches differently numbered homes, flagging those that are published."""
    store = Store(spark, workspace)
    link_keys = ["transaction_uid", "certificate_id"]
    links, sales = link_sales_to_certificates(spark, data_dir, store.root), store.read(
        "sales"
    )
    contested = materialize_sized(contests.find_contested_links(links, sales))
    sales, links = (
        bloom_prefilter(df, contested, link_keys[:1]) for df in (sales, links)
    )
    choices = choose_from_links(
        sales, semi_join(links, contested, link_keys[:1]), store.read("certificates")
    )
    published = pricing.price(choices, bounds).selectExpr(
        *link_keys, "true AS published"
    )
    return contested.join(published, link_keys, "left").fillna({"published": False})


def metric_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate rooms, area per room, unit price and floor area, before and after the quality filter."""
    return diagnostics.compute_correlations(
        pricing.compute_sale_metrics(_compute_choices(spark, data_dir))
    )


def metric_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute histograms of rooms, area per room, unit price and floor area, before and after the quality filter."""
    sale_metrics = pricing.compute_sale_metrics(
        _compute_choices(spark, data_dir)
    ).select(*diagnostics.METRICS)
    return diagnostics.compute_histograms(materialize_sized(sale_metrics))


def diagnostic_sample(
    spark: SparkSession, data_dir: str, size: int = 100_000
) -> DataFrame:
    """Return a deterministic uniform sample of the unfiltered sales that have a certificate, for plotting."""
    sale_metrics = pricing.compute_sale_metrics(
        _compute_choices(spark, data_dir)
    ).select("transaction_uid", "sale_year", *diagnostics.METRICS)
    return uniform_sample(sale_metrics, "transaction_uid", size)

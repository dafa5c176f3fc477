"""Structured Streaming queries. Each takes streaming DataFrames and returns a writer for the caller to start.

Records can arrive years late, so there are no watermarks and state is retained indefinitely. State is kept in RocksDB
unless the session configures another state store. Checkpoints are written to the table store's workspace, so a query
restarted on the same workspace resumes without losing or duplicating rows. The caller sets the trigger.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from doorplate.functions.addresses import ADDRESS_KEY
from doorplate.operators import choice, cleaning, first_tier, merging, pricing
from doorplate.operators.cleaning import (
    CERTIFICATE_CONTENT_COLUMNS,
    SALE_CONTENT_COLUMNS,
    SaleScope,
)
from doorplate.operators.joins import bloom_anti_join, lookup
from doorplate.operators.pricing import QualityBounds
from doorplate.plans.maintenance import (
    SALE_KEY_COLUMNS,
    get_outdated_and_pending_rows,
    quarantine_updates,
)
from doorplate.session import (
    run_concurrently,
    materialize_sized,
    create_small_dataframe,
)
from doorplate.sources.exports import PUBLISHED_HEADERS
from doorplate.sources.store import Store

ROCKSDB_STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def _checkpointed_writer(
    stream: DataFrame, store: Store, table: str
) -> DataStreamWriter:
    conf = stream.sparkSession.conf
    for key, value in ROCKSDB_STATE_STORE_CONF.items():
        conf.set(key, conf.get(key, value))
    return stream.writeStream.option(
        "checkpointLocation", f"{store.root}/progress/{table}"
    )


def _idempotent_batch_writer(
    stream: DataFrame,
    store: Store,
    table: str,
    write_batch: Callable[[DataFrame, str], object],
) -> DataStreamWriter:
    """Return a writer that calls ``write_batch(batch_df, tag)`` for each micro-batch not already written.

    ``write_batch`` must tag the table so that replays can be detected. Stateful queries run without adaptive query
    execution, so the batch is materialized in the store's session, where skewed joins are split.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        # A replayed batch must still be evaluated, because that is what commits its state.
        materialized_df = materialize_sized(batch_df, store.spark)
        tag = f"batch {batch_id}"
        if store.tag(table) != tag:
            write_batch(materialized_df, tag)

    return (
        _checkpointed_writer(stream, store, table)
        .outputMode("update")
        .foreachBatch(process_batch)
    )


def _add_to_totals(
    store: Store, table: str, deltas: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Return the per-group sum of ``deltas`` and the stored totals, if any."""
    if store.exists(table):
        deltas = deltas.unionByName(store.read(table).select(*deltas.columns))
    return deltas.groupBy(*group_cols).agg(
        *(F.sum(col).alias(col) for col in deltas.columns if col not in group_cols)
    )


def deduplicate_stream(
    stream: DataFrame, content_cols: Sequence[str], id_col: str
) -> DataFrame:
    """Deduplicate on ``content_cols``, emitting each record in the first batch that contains it. Use in update mode.

    Unlike ``dropDuplicates``, this aggregates before the shuffle, so heavily duplicated records do not skew one task.
    A record counts as new as long as all its occurrences share one batch timestamp.
    """
    return (
        stream.withColumn("_arrived", F.current_timestamp())
        .groupBy(*content_cols)
        .agg(
            F.min(id_col).alias(id_col),
            (F.min("_arrived") == F.max("_arrived")).alias("_new"),
        )
        .filter("_new")
        .drop("_new")
    )


def _conform_new_sales(raw_sales: DataFrame, scope: SaleScope) -> DataFrame:
    return cleaning.conform_sales(
        deduplicate_stream(
            scope.apply(raw_sales), SALE_CONTENT_COLUMNS, "transaction_uid"
        )
    )


def ingest_certificates(raw_certificates: DataFrame, store: Store) -> DataStreamWriter:
    """Deduplicate and clean incoming certificates, then append them to ``ingested_certificates``."""
    table = "ingested_certificates"
    deduped = deduplicate_stream(
        raw_certificates, CERTIFICATE_CONTENT_COLUMNS, "certificate_id"
    ).drop("certificate_id")
    return _idempotent_batch_writer(
        cleaning.standardise_certificates(deduped),
        store,
        table,
        partial(store.append, table),
    )


def link_feeds(
    raw_sales: DataFrame,
    raw_certificates: DataFrame,
    store: Store,
    scope: SaleScope = SaleScope(),
) -> DataStreamWriter:
    """Append each first-tier link to ``streamed_links`` once both its sale and its certificate have arrived.

    Earlier records are kept in two tables, because stream-stream join state would put a hot address in one partition.
    Each batch reads only the buckets for its postcodes. Links are written first, so a replayed batch that has not yet
    written them sees both tables unchanged.
    """
    sales = cleaning.conform_sales(scope.apply(raw_sales)).select(
        *SALE_KEY_COLUMNS, *first_tier.SALE_ADDRESS
    )
    certificates = cleaning.standardise_certificates(raw_certificates).select(
        "certificate_id", "postcode", "add"
    )
    streams = {"arrived_sales": sales, "arrived_certificates": certificates}

    def append_idempotently(table: str, df: DataFrame, tag: str) -> None:
        if store.tag(table) != tag:
            store.append(table, df, tag)

    def link_batch(batch_df: DataFrame, tag: str) -> None:
        postcodes = materialize_sized(batch_df.select("postcode").distinct())
        lookups = (partial(store.read_matching, table, postcodes) for table in streams)
        old_sales, old_certificates = run_concurrently(store.spark, *lookups)
        new_sales = batch_df.filter("transaction_uid IS NOT NULL").select(
            *sales.columns
        )
        incoming = batch_df.filter("certificate_id IS NOT NULL").select(
            *certificates.columns
        )
        # Find the duplicate ids first so a small batch can be broadcast, avoiding a shuffle of all stored ids.
        seen_ids = old_certificates.select("certificate_id").intersect(
            incoming.select("certificate_id").distinct()
        )
        unseen = bloom_anti_join(
            incoming, materialize_sized(seen_ids), ["certificate_id"]
        )
        new_certificates = materialize_sized(unseen.distinct())
        new_sale_links = first_tier.link(
            new_sales, old_certificates.unionByName(new_certificates)
        )
        append_idempotently(
            "streamed_links",
            new_sale_links.unionByName(first_tier.link(old_sales, new_certificates)),
            tag,
        )
        append_idempotently("arrived_sales", new_sales, tag)
        store.append("arrived_certificates", new_certificates, tag)

    empty_tables = {
        table: create_small_dataframe(store.spark, [], df.schema.toDDL())
        for table, df in streams.items()
    }
    store.write_missing(empty_tables, dict.fromkeys(streams, "postcode"))
    combined_stream = sales.unionByName(certificates, allowMissingColumns=True)
    return _idempotent_batch_writer(
        combined_stream, store, "arrived_certificates", link_batch
    )


def price_sales(
    raw_sales: DataFrame,
    certificates: DataFrame,
    store: Store,
    scope: SaleScope = SaleScope(),
    bounds: QualityBounds = QualityBounds(),
) -> DataStreamWriter:
    """Price each new sale against the static, cleaned certificates and append it to ``streamed_prices``."""
    store.write_all(
        {"timelines": first_tier.timelines(certificates)},
        bucket_by={"timelines": "place"},
    )

    def append_prices(sales: DataFrame, tag: str) -> None:
        timelines = store.read_matching(
            "timelines", first_tier.get_timeline_lookup_keys(sales)
        )
        priced = pricing.price(first_tier.choose_on_timelines(sales, timelines), bounds)
        store.append("streamed_prices", priced.select(*PUBLISHED_HEADERS), tag)

    return _idempotent_batch_writer(
        _conform_new_sales(raw_sales, scope), store, "streamed_prices", append_prices
    )


def monitor_match_rate(
    raw_sales: DataFrame,
    certificates: DataFrame,
    store: Store,
    scope: SaleScope = SaleScope(),
) -> DataStreamWriter:
    """Maintain the first-tier match rate by sale month and property type in ``monthly_match_rate``."""
    lookup_tables = {
        "address_sizes": first_tier.address_sizes(certificates),
        "certified_postcodes": certificates.select("postcode").distinct(),
    }
    store.write_all(lookup_tables, bucket_by=dict.fromkeys(lookup_tables, "postcode"))
    table = "monthly_match_rate"
    group_cols = ["month_start", "propertytype"]

    def update_match_rate(sales: DataFrame, tag: str) -> None:
        address_sizes, postcodes = (
            store.read_matching(name, sales.select("postcode"))
            for name in lookup_tables
        )
        linkable_sales = lookup(sales, postcodes, ["postcode"], "left_semi")
        sales_with_month = linkable_sales.withColumn(
            "month_start", F.trunc("dateoftransfer", "month")
        )
        link_counts = first_tier.count_links(
            sales_with_month, address_sizes, group_cols
        )
        deltas = link_counts.selectExpr(
            *group_cols, "1L AS total", "least(links, 1) AS linked"
        )
        totals = _add_to_totals(store, table, deltas, group_cols)
        store.write(
            table, totals.withColumn("pct", F.col("linked") / F.col("total") * 100), tag
        )

    return _idempotent_batch_writer(
        _conform_new_sales(raw_sales, scope), store, table, update_match_rate
    )


def track_latest_certificates(
    raw_certificates: DataFrame, store: Store
) -> DataStreamWriter:
    """Upsert the latest usable inspection for each address into ``latest_certificates``, writing only changes."""
    key_cols = ["postcode", "address_key"]
    recency = F.struct(
        "inspectiondate", "lodgementdate", "certificate_id", "tfarea", "numberrooms"
    )
    latest = (
        cleaning.standardise_certificates(raw_certificates)
        .withColumn("address_key", F.expr(ADDRESS_KEY))
        .filter(f"postcode <> '' AND address_key <> '' AND {choice.IS_USABLE_SQL}")
        .groupBy(*key_cols)
        .agg(F.max(recency).alias("latest"))
        .select(
            *key_cols,
            "latest.certificate_id",
            "latest.inspectiondate",
            "latest.tfarea",
            "latest.numberrooms",
        )
    )
    writer = _checkpointed_writer(latest, store, "latest_certificates").outputMode(
        "update"
    )
    return writer.foreachBatch(
        lambda batch_df, _: store.upsert("latest_certificates", batch_df, key_cols)
    )


def maintain_turnover(
    updates: DataFrame, raw_sales: DataFrame, store: Store
) -> DataStreamWriter:
    """Apply sale updates to ``turnover`` (totals by district and year) and to its underlying register.

    Each batch subtracts the rows it supersedes from the totals and adds their replacements. The totals are written
    before the register, so a replayed batch still sees its updates as pending, and the tag prevents double counting.
    """
    register_table = "turnover_register"
    group_cols = ["district", "sale_year"]

    def compute_deltas(df: DataFrame, sign: int) -> DataFrame:
        return merging.get_active_sales(df).selectExpr(
            "district",
            "year(date_of_transfer) AS sale_year",
            f"{sign}L AS sale_count",
            f"{sign}L * coalesce(price, 0) AS total_price",
        )

    def apply_updates(batch_df: DataFrame, batch_id: int) -> None:
        (outdated, pending), _ = run_concurrently(
            store.spark,
            lambda: get_outdated_and_pending_rows(store, register_table, batch_df),
            lambda: quarantine_updates(store, batch_df),
        )
        if store.tag("turnover") != (tag := f"batch {batch_id}"):
            deltas = compute_deltas(outdated, -1).unionByName(
                compute_deltas(pending, 1)
            )
            store.write(
                "turnover",
                _add_to_totals(store, "turnover", deltas, group_cols).filter(
                    "sale_count > 0"
                ),
                tag,
            )
        store.upsert(register_table, pending, SALE_KEY_COLUMNS)

    initial_register = merging.init_register(raw_sales)
    totals = _add_to_totals(
        store, "turnover", compute_deltas(initial_register, 1), group_cols
    )
    store.write_missing(
        {register_table: initial_register, "turnover": totals},
        {register_table: "transaction_uid"},
    )
    return _checkpointed_writer(updates, store, "turnover").foreachBatch(apply_updates)

"""Update stored tables incrementally. Every job can be interrupted at any point and safely rerun.

Each table is bucketed by its lookup key, so the cost of an update scales with the size of the update.
"""

from __future__ import annotations

import datetime as dt
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from doorplate.operators import cleaning, first_tier, merging, pricing
from doorplate.operators.choice import choose_from_links
from doorplate.operators.joins import bloom_anti_join, bloom_prefilter
from doorplate.plans.preparation import load_cleaned_tables_low_shuffle
from doorplate.session import run_concurrently, materialize, materialize_sized
from doorplate.sources.deliveries import checksum
from doorplate.sources.store import Store
from doorplate.sources.tables import read_table

SALE_KEY_COLUMNS = ["transaction_uid"]
_CHOICE_INPUT_COLUMNS = [*SALE_KEY_COLUMNS, "dateoftransfer", *first_tier.SALE_ADDRESS]

# Updates are keyed by sale ID but prices are computed per postcode, so the price refresh maintains a copy of the
# register bucketed by postcode.
_POSTCODE_REGISTER_TABLE = "register_by_postcode"
BUCKET_BY = {
    **dict.fromkeys(["register", "first_tier_links", "choices"], "transaction_uid"),
    **dict.fromkeys(["sales", "certificates", "priced_sales"], "postcode"),
    _POSTCODE_REGISTER_TABLE: "block",
}


def get_outdated_and_pending_rows(
    store: Store, register: str, updates: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the stored register rows superseded by the updates, and the pending rows to upsert."""
    existing_df = materialize_sized(
        store.read_matching(register, updates.select(*SALE_KEY_COLUMNS))
    )
    pending_df = materialize_sized(
        merging.get_pending_updates(existing_df, updates), store.spark
    )
    return existing_df.join(pending_df, SALE_KEY_COLUMNS, "left_semi"), pending_df


def _with_block_column(register_df: DataFrame) -> DataFrame:
    return register_df.withColumn("block", F.coalesce("postcode", F.lit("")))


def _update_register(
    store: Store, outdated_df: DataFrame, pending_df: DataFrame
) -> None:
    if store.exists(_POSTCODE_REGISTER_TABLE):
        store.exchange(
            _POSTCODE_REGISTER_TABLE,
            _with_block_column(outdated_df),
            _with_block_column(pending_df),
            [*SALE_KEY_COLUMNS, "block"],
        )
    store.upsert("register", pending_df, SALE_KEY_COLUMNS)


def merge_updates(store: Store, updates: DataFrame) -> None:
    """Merge a batch of updates into the ``register`` table, quarantining those with an unknown status."""
    run_concurrently(
        store.spark,
        lambda: quarantine_updates(store, updates),
        lambda: _update_register(
            store, *get_outdated_and_pending_rows(store, "register", updates)
        ),
    )


def quarantine_updates(store: Store, updates: DataFrame) -> None:
    store.upsert(
        "quarantined_updates",
        updates.filter(f"NOT {merging.IS_KNOWN_STATUS_SQL}").distinct(),
        ["update_id"],
    )


def merge_monthly_updates(
    spark: SparkSession, data_dir: str, workspace: str | None = None
) -> DataFrame:
    """Merge the monthly inserts, updates and deletes into the stored sales register and return its active sales."""
    store = Store(spark, workspace)
    store.write_missing(
        {"register": merging.init_register(read_table(spark, data_dir, "price_paid"))},
        BUCKET_BY,
    )
    merge_updates(store, read_table(spark, data_dir, "price_paid_updates"))
    return merging.get_active_sales(store.read("register"))


def merge_certificate_archive(
    spark: SparkSession, data_dir: str, workspace: str | None = None
) -> DataFrame:
    """Backfill the stored certificates from an older export, skipping records that are already present."""
    store = Store(spark, workspace)
    table_name = "all_certificates"
    store.write_missing(
        {
            table_name: merging.prepare_current_certificates(
                read_table(spark, data_dir, "certificates")
            )
        }
    )
    archive = read_table(spark, data_dir, "certificate_archive")
    store.append(
        table_name,
        merging.find_archive_only_certificates(store.read(table_name), archive),
    )
    return store.read(table_name).drop("address1", "address2", "address3")


def _price_register(register: DataFrame, certificates: DataFrame) -> DataFrame:
    sales = cleaning.clean_sales(
        merging.get_active_sales(register), merge=cleaning.merge_rare_copies
    )
    required_columns = [
        name
        for name in sales.columns
        if name in (*pricing.PRICED_COLUMNS, *first_tier.SALE_ADDRESS)
    ]
    return first_tier.choose_by_postcode(
        materialize_sized(sales.select(*required_columns)), certificates, pricing.price
    )


def _compute_price_changes(
    store: Store, outdated_df: DataFrame, pending_df: DataFrame
) -> DataFrame:
    """Reprice the updated sales' old and new postcodes and return the diff. Duplicates and links never span postcodes."""
    affected_blocks = materialize_sized(
        _with_block_column(outdated_df.unionByName(pending_df))
        .select("block")
        .distinct()
    )
    register, certificates, old_prices = run_concurrently(
        store.spark,
        lambda: store.read_matching(_POSTCODE_REGISTER_TABLE, affected_blocks).drop(
            "block"
        ),
        *(
            partial(store.read_matching, table_name, affected_blocks.toDF("postcode"))
            for table_name in ("certificates", "priced_sales")
        ),
    )
    new_prices = _price_register(
        bloom_anti_join(register, pending_df, SALE_KEY_COLUMNS).unionByName(pending_df),
        certificates,
    )
    return merging.diff_tables(old_prices, new_prices, SALE_KEY_COLUMNS)


def refresh_prices(store: Store, updates: DataFrame) -> DataFrame:
    """Apply updates to the ``priced_sales`` and ``register`` tables and return the priced rows that changed.

    The changes are written to ``price_changes`` first and the register is updated last. If the job fails in between,
    a rerun finds the same pending updates and reuses the stored changes.
    """
    store.write_missing(
        {_POSTCODE_REGISTER_TABLE: _with_block_column(store.read("register"))},
        BUCKET_BY,
    )
    outdated_df, pending_df = get_outdated_and_pending_rows(store, "register", updates)
    if store.tag("price_changes") != (tag := checksum(pending_df)):
        store.write(
            "price_changes", _compute_price_changes(store, outdated_df, pending_df), tag
        )
    changes = store.read("price_changes")
    old_prices, new_prices = (
        changes.filter(f"{side} IS NOT NULL").select(*SALE_KEY_COLUMNS, f"{side}.*")
        for side in ("old", "new")
    )
    store.exchange(
        "priced_sales", old_prices, new_prices, [*SALE_KEY_COLUMNS, "postcode"]
    )
    _update_register(store, outdated_df, pending_df)
    return changes.selectExpr(
        *SALE_KEY_COLUMNS,
        "CASE WHEN old IS NULL THEN 'insert' WHEN new IS NULL THEN 'delete' ELSE 'update' END AS change",
        "new.certificate_id",
        "new.price",
        "new.priceper",
        "old.priceper AS old_priceper",
    )


def refresh_prices_after_updates(
    spark: SparkSession, data_dir: str, workspace: str | None = None
) -> DataFrame:
    """Refresh the stored unit prices from the monthly sale updates and return the changes."""
    store = Store(spark, workspace)
    register = merging.init_register(read_table(spark, data_dir, "price_paid"))
    _, certificates = load_cleaned_tables_low_shuffle(spark, data_dir)
    store.write_missing({"register": register, "certificates": certificates}, BUCKET_BY)
    derived_tables = {
        _POSTCODE_REGISTER_TABLE: _with_block_column(store.read("register"))
    }
    if not store.exists("priced_sales"):
        derived_tables["priced_sales"] = _price_register(
            store.read("register"), store.read("certificates")
        )
    store.write_missing(derived_tables, BUCKET_BY)
    return refresh_prices(store, read_table(spark, data_dir, "price_paid_updates"))


def refresh_choices(store: Store, raw_certificates: DataFrame) -> DataFrame:
    """Apply new certificates to ``certificates``, ``first_tier_links`` and ``choices``; return the changed choices.

    Only the new certificates are linked, and selection is rerun only for the sales they match. All writes are upserts.
    """
    new_certificates = materialize_sized(cleaning.clean_certificates(raw_certificates))
    postcodes = materialize_sized(new_certificates.select("postcode").distinct())
    candidate_sales = store.read_matching("sales", postcodes).select(
        *_CHOICE_INPUT_COLUMNS
    )
    sales = materialize_sized(
        first_tier.prefilter_linked_sales(candidate_sales, new_certificates)
    )
    new_links = materialize_sized(first_tier.link(sales, new_certificates))
    run_concurrently(
        store.spark,
        lambda: store.upsert("certificates", new_certificates, ["certificate_id"]),
        lambda: store.upsert(
            "first_tier_links", new_links, [*SALE_KEY_COLUMNS, "certificate_id"]
        ),
    )

    links, old_choices, certificates = run_concurrently(
        store.spark,
        *(
            partial(
                store.read_matching, table_name, new_links.select(*SALE_KEY_COLUMNS)
            )
            for table_name in ("first_tier_links", "choices")
        ),
        lambda: store.read_matching("certificates", postcodes),
    )
    links = materialize_sized(links)
    certificates = bloom_prefilter(certificates, links, ["certificate_id"])
    new_choices = choose_from_links(sales, links, certificates).select(
        *SALE_KEY_COLUMNS, "certificate_id"
    )
    changes = materialize(
        merging.diff_tables(old_choices, new_choices, SALE_KEY_COLUMNS)
    )
    store.upsert(
        "choices", changes.select(*SALE_KEY_COLUMNS, "new.*"), SALE_KEY_COLUMNS
    )
    return changes.filter("NOT old.certificate_id <=> new.certificate_id").selectExpr(
        *SALE_KEY_COLUMNS,
        """CASE WHEN old.certificate_id IS NULL THEN 'gained' WHEN new.certificate_id IS NULL THEN 'lost'
                ELSE 'replaced' END AS change""",
        "old.certificate_id AS old_certificate_id",
        "new.certificate_id AS new_certificate_id",
    )


def refresh_choice_for_new_certificates(
    spark: SparkSession,
    data_dir: str,
    workspace: str | None = None,
    lodged_from: dt.date = dt.date(2025, 1, 1),
) -> DataFrame:
    """Refresh the stored choices with certificates lodged on or after ``lodged_from`` and return the changes."""
    store = Store(spark, workspace)
    raw_certificates = read_table(spark, data_dir, "certificates")
    is_new = (F.col("lodgement_date") >= lodged_from).eqNullSafe(True)
    sales, _ = load_cleaned_tables_low_shuffle(spark, data_dir)
    baseline_certificates = cleaning.clean_certificates(
        raw_certificates.filter(~is_new), cleaning.merge_rare_copies
    )
    store.write_missing(
        {"sales": sales, "certificates": baseline_certificates}, BUCKET_BY
    )
    stored_inputs = store.read("sales").select(*_CHOICE_INPUT_COLUMNS), store.read(
        "certificates"
    )
    derived_tables = {"first_tier_links": first_tier.link(*stored_inputs)}
    if not store.exists("choices"):
        derived_tables["choices"] = first_tier.choose_by_postcode(
            *stored_inputs, lambda df: df.select(*SALE_KEY_COLUMNS, "certificate_id")
        )
    store.write_missing(derived_tables, BUCKET_BY)
    return refresh_choices(store, raw_certificates.filter(is_new))

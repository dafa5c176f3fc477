"""Backfill stored tables by running the streaming queries over the input tables before switching to live feeds."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from doorplate.operators.cleaning import clean_certificates
from doorplate.sources.deliveries import checksum, describe_files
from doorplate.sources.store import Store
from doorplate.sources.tables import read_table, table_path
from doorplate.streaming import queries


def _read_verified_table(store: Store, data_dir: str, table_name: str) -> DataFrame:
    """Read an input table, raising if its files changed since the backfill began, as resuming needs the same input."""
    files_df = describe_files(store.spark, table_path(data_dir, table_name))
    metadata_table = f"{table_name}_files"
    files_checksum = checksum(files_df)
    if not store.exists(metadata_table):
        store.write(metadata_table, files_df, files_checksum)
    elif store.tag(metadata_table) != files_checksum:
        raise RuntimeError(
            f"The table {table_name} has changed since the backfill in {store.root} began. "
            "Use a new workspace, or send the new rows through the streaming query."
        )
    return read_table(store.spark, data_dir, table_name)


def _load_certificates(store: Store, data_dir: str) -> DataFrame:
    return clean_certificates(_read_verified_table(store, data_dir, "certificates"))


def replay_as_stream(
    store: Store, data_dir: str, table_name: str, num_batches: int = 3
) -> DataFrame:
    """Replay the table as a stream of a few micro-batches, each a recovery point. Rows are staged to files once.

    Each input split is distributed round-robin into one file per batch, which costs a scan per batch but no shuffle.
    """
    source_df = _read_verified_table(store, data_dir, table_name)
    staging_table = f"{table_name}_feed"
    batch_dfs = (
        source_df.filter(f"_metadata.row_index % {num_batches} = {index}")
        for index in range(num_batches)
    )
    store.write_missing({staging_table: reduce(DataFrame.union, batch_dfs)})
    files_per_batch = max(len(store.read(staging_table).inputFiles()) // num_batches, 1)
    reader = store.spark.readStream.schema(source_df.schema).option(
        "maxFilesPerTrigger", files_per_batch
    )
    return reader.parquet(store.path(staging_table))


def run_until_caught_up(writer: DataStreamWriter) -> None:
    """Run the streaming query until all available data has been processed."""
    query = writer.trigger(availableNow=True).start()
    try:
        query.awaitTermination()
    finally:
        query.stop()


def stream_certificate_ingest(
    spark: SparkSession, data_dir: str, workspace: str | None = None
) -> DataFrame:
    """Ingest certificates into a cleaned table, dropping duplicates regardless of how late they arrive."""
    store = Store(spark, workspace)
    run_until_caught_up(
        queries.ingest_certificates(
            replay_as_stream(store, data_dir, "certificates"), store
        )
    )
    return store.read("ingested_certificates")


def stream_link_both_feeds(
    spark: SparkSession, data_dir: str, workspace: str | None = None
) -> DataFrame:
    """Link the sale and certificate streams, regardless of arrival order or the delay between matching records."""
    store = Store(spark, workspace)
    run_until_caught_up(
        queries.link_feeds(
            replay_as_stream(store, data_dir, "price_paid"),
            replay_as_stream(store, data_dir, "certificates"),
            store,
        )
    )
    return store.read("streamed_links")


def stream_price_sales(
    spark: SparkSession, data_dir: str, workspace: str | None = None
) -> DataFrame:
    """Clean, link, price and validate each sale as it is registered."""
    store = Store(spark, workspace)
    run_until_caught_up(
        queries.price_sales(
            replay_as_stream(store, data_dir, "price_paid"),
            _load_certificates(store, data_dir),
            store,
        )
    )
    return store.read("streamed_prices")


def stream_match_rate(
    spark: SparkSession, data_dir: str, workspace: str | None = None
) -> DataFrame:
    """Monitor the match rate by month of sale to detect drift in address quality."""
    store = Store(spark, workspace)
    run_until_caught_up(
        queries.monitor_match_rate(
            replay_as_stream(store, data_dir, "price_paid"),
            _load_certificates(store, data_dir),
            store,
        )
    )
    return store.read("monthly_match_rate")


def stream_latest_certificate(
    spark: SparkSession, data_dir: str, workspace: str | None = None
) -> DataFrame:
    """Track the latest floor area for each address, handling out-of-order certificates."""
    store = Store(spark, workspace)
    run_until_caught_up(
        queries.track_latest_certificates(
            replay_as_stream(store, data_dir, "certificates"), store
        )
    )
    return store.read("latest_certificates")


def stream_sale_updates(
    spark: SparkSession, data_dir: str, workspace: str | None = None
) -> DataFrame:
    """Maintain sale counts and turnover per district and year, handling out-of-order updates."""
    store = Store(spark, workspace)
    updates_stream = replay_as_stream(store, data_dir, "price_paid_updates")
    run_until_caught_up(
        queries.maintain_turnover(
            updates_stream, _read_verified_table(store, data_dir, "price_paid"), store
        )
    )
    return store.read("turnover")

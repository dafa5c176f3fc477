"""Tests for streaming queries across micro-batches, failures and restarts."""

import itertools

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from doorplate.session import tuned
from doorplate.sources.store import Store
from doorplate.sources.tables import SCHEMAS
from doorplate.streaming import queries
from doorplate.streaming.backfill import run_until_caught_up, stream_certificate_ingest
from tests.support import (
    BASE_DATE,
    make_arrow_table,
    certificate,
    make_certificates_df,
    date_at_offset,
    make_df,
    midnight_at_offset,
    record_bucket_reads,
    rows,
    make_sale,
    interrupt_before_upsert,
    update,
    write_tables,
)


class FileStreamSource:
    def __init__(self, spark, folder, table):
        self.folder = folder / table
        self.table = table
        self.numbers = itertools.count()
        self.folder.mkdir()
        self.stream = spark.readStream.schema(SCHEMAS[table]).parquet(str(self.folder))

    def deliver(self, *records):
        pq.write_table(
            make_arrow_table(self.table, records),
            self.folder / f"{next(self.numbers)}.parquet",
        )


@pytest.fixture
def store(spark, tmp_path):
    with tuned(spark, {"spark.sql.shuffle.partitions": "2"}):
        yield Store(spark, str(tmp_path / "work"))


def run_batch_and_fail_before_commit(monkeypatch, method_name, writer, table=None):
    """Run a batch that fails after writing ``table`` (default: its first table), before Spark commits the batch."""
    original_method = getattr(Store, method_name)

    def write_then_fail(store, name, *args):
        original_method(store, name, *args)
        if table in (None, name):
            raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(Store, method_name, write_then_fail)
        run_until_caught_up(writer)


def test_ingest_deduplicates_across_restarts(spark, tmp_path, store):
    source = FileStreamSource(spark, tmp_path, "certificates")
    second_batch = [
        certificate(2),
        certificate(3, "12, HIGH STREET"),
        certificate(4, "Elsewhere"),
    ]
    for batch in ([certificate(1)], second_batch):
        source.deliver(*batch)
        run_until_caught_up(queries.ingest_certificates(source.stream, store))
    ingested_df = store.read("ingested_certificates")
    assert rows(ingested_df, "add") == [
        ("12, HIGH STREET",),
        ("12, HIGH STREET",),
        ("ELSEWHERE",),
    ]


def test_links_records_regardless_of_arrival_order(spark, tmp_path, store):
    sales = FileStreamSource(spark, tmp_path, "price_paid")
    certificates = FileStreamSource(spark, tmp_path, "certificates")
    sales.deliver(make_sale("early", date_of_transfer=midnight_at_offset(-9000)))
    certificates.deliver(certificate(1, "14, High Street"))
    run_until_caught_up(queries.link_feeds(sales.stream, certificates.stream, store))
    sales.deliver(make_sale("late", paon="14"))
    certificates.deliver(
        certificate(1, "14, High Street"), certificate(2), certificate(2)
    )
    run_until_caught_up(queries.link_feeds(sales.stream, certificates.stream, store))
    assert rows(store.read("streamed_links")) == [("early", 2, 3), ("late", 1, 3)]


def test_batch_prunes_buckets_when_reading_stored_addresses(spark, tmp_path, store):
    sales = FileStreamSource(spark, tmp_path, "price_paid")
    certificates = FileStreamSource(spark, tmp_path, "certificates")
    sales.deliver(*(make_sale(str(n), postcode=f"P{n}") for n in range(20)))
    certificates.deliver(
        *(certificate(n, "Elsewhere", postcode=f"P{n}") for n in range(20))
    )
    run_until_caught_up(queries.link_feeds(sales.stream, certificates.stream, store))
    certificates.deliver(certificate(99, postcode="P7"))
    with record_bucket_reads(bucket_reads := {}):
        run_until_caught_up(
            queries.link_feeds(sales.stream, certificates.stream, store)
        )
    assert [len(buckets) for buckets in bucket_reads.values()] == [1, 1]
    assert rows(store.read("streamed_links")) == [("7", 99, 3)]


@pytest.mark.parametrize(
    "last_written", ["streamed_links", "arrived_sales", "arrived_certificates"]
)
def test_links_are_written_exactly_once_despite_failure_after_any_write(
    spark, tmp_path, store, monkeypatch, last_written
):
    sales = FileStreamSource(spark, tmp_path, "price_paid")
    certificates = FileStreamSource(spark, tmp_path, "certificates")
    sales.deliver(make_sale("a"))
    certificates.deliver(certificate(1))
    writer = queries.link_feeds(sales.stream, certificates.stream, store)
    run_batch_and_fail_before_commit(monkeypatch, "append", writer, last_written)
    sales.deliver(make_sale("b"))
    certificates.deliver(certificate(1), certificate(2))
    run_until_caught_up(queries.link_feeds(sales.stream, certificates.stream, store))
    assert rows(store.read("streamed_links")) == [
        ("a", 1, 3),
        ("a", 2, 3),
        ("b", 1, 3),
        ("b", 2, 3),
    ]


def test_joins_after_stateful_operator_use_adaptive_execution(
    spark, tmp_path, store, monkeypatch, capsys
):
    source = FileStreamSource(spark, tmp_path, "price_paid")
    certificates_df = make_certificates_df(spark, [certificate(1)])
    source.deliver(make_sale("a"))
    monkeypatch.setattr(
        Store, "append", lambda _store, _table, prices_df, _tag: prices_df.explain()
    )
    run_until_caught_up(queries.price_sales(source.stream, certificates_df, store))
    assert "AdaptiveSparkPlan" in capsys.readouterr().out


def test_replayed_batch_does_not_duplicate_prices(spark, tmp_path, store, monkeypatch):
    source = FileStreamSource(spark, tmp_path, "price_paid")
    certificates_df = make_certificates_df(spark, [certificate(1)])
    source.deliver(make_sale("a"))
    run_batch_and_fail_before_commit(
        monkeypatch,
        "append",
        queries.price_sales(source.stream, certificates_df, store),
    )
    source.deliver(make_sale("copy of a"), make_sale("b", price=80_000))
    run_until_caught_up(queries.price_sales(source.stream, certificates_df, store))
    assert rows(store.read("streamed_prices"), "priceper") == [(1000.0,), (2500.0,)]


def test_replayed_batch_does_not_double_count_sales(
    spark, tmp_path, store, monkeypatch
):
    source = FileStreamSource(spark, tmp_path, "price_paid")
    certificates_df = make_certificates_df(spark, [certificate(1)])
    source.deliver(make_sale("a"))
    run_batch_and_fail_before_commit(
        monkeypatch,
        "write",
        queries.monitor_match_rate(source.stream, certificates_df, store),
    )
    assert rows(store.read("monthly_match_rate")) == [
        (BASE_DATE.replace(day=1), "D", 1, 1, 100.0)
    ]
    source.deliver(
        make_sale("copy of a"),
        make_sale("unlinked", paon="99"),
        make_sale("no certificates", postcode="ZZ9 9ZZ"),
    )
    run_until_caught_up(
        queries.monitor_match_rate(source.stream, certificates_df, store)
    )
    assert rows(store.read("monthly_match_rate")) == [
        (BASE_DATE.replace(day=1), "D", 2, 1, 50.0)
    ]


def test_late_arriving_older_certificate_does_not_replace_latest(
    spark, tmp_path, store
):
    source = FileStreamSource(spark, tmp_path, "certificates")
    for certificate_id, offset_days, expected_id in [
        (1, 0, 1),
        (2, -50, 1),
        (3, 50, 3),
    ]:
        source.deliver(
            certificate(certificate_id, inspection_date=date_at_offset(offset_days))
        )
        run_until_caught_up(queries.track_latest_certificates(source.stream, store))
        assert rows(
            store.read("latest_certificates"), "address_key", "certificate_id"
        ) == [("12HIGHSTREET", expected_id)]


def test_turnover_recovers_from_failure_between_writes(spark, tmp_path, store):
    source = FileStreamSource(spark, tmp_path, "price_paid_updates")
    snapshot_df = make_df(
        spark,
        "price_paid",
        [
            make_sale("moved", price=1),
            make_sale("deleted", price=10),
            make_sale("kept", price=100),
        ],
    )
    source.deliver(
        update(5, "moved", "C", district=None, price=2),
        update(6, "deleted", "D", month=9),
    )
    with interrupt_before_upsert("turnover_register"), pytest.raises(
        StreamingQueryException
    ):
        run_until_caught_up(
            queries.maintain_turnover(source.stream, snapshot_df, store)
        )
    source.deliver(
        update(7, "deleted", "A", month=8),
        update(4, "moved", "D"),
        update(8, "kept", "?"),
    )
    run_until_caught_up(queries.maintain_turnover(source.stream, snapshot_df, store))
    assert rows(store.read("turnover")) == [("NORTH", 2020, 1, 100), (None, 2020, 1, 2)]
    assert rows(store.read("quarantined_updates"), "update_id") == [(8,)]


def test_backfill_resumes_on_same_input_and_rejects_changed_input(
    spark, tmp_path, store
):
    data_dir = write_tables(tmp_path, certificates=[certificate(1)])
    assert [
        stream_certificate_ingest(spark, data_dir, store.root).count() for _ in range(2)
    ] == [1, 1]
    assert (
        "RocksDB"
        in (tmp_path / "work/progress/ingested_certificates/offsets/0").read_text()
    )
    write_tables(
        tmp_path, certificates=[certificate(1), certificate(2, "14, High Street")]
    )
    with pytest.raises(
        RuntimeError, match="certificates has changed since the backfill"
    ):
        stream_certificate_ingest(spark, data_dir, store.root)

from pathlib import Path
from types import SimpleNamespace

import pytest

from doorplate.session import get_shared_folder, create_small_dataframe
from doorplate.sources.store import MAX_CHANGE_SETS, Store
from tests.support import get_scanned_buckets, rows


@pytest.fixture
def store(spark, tmp_path):
    return Store(spark, str(tmp_path))


def test_write_replaces_table_and_retains_previous_version(spark, store):
    first_version_df = store.write("t", spark.range(3), "one")
    store.write("t", spark.range(5, 6), "two")
    assert (rows(store.read("t")), store.tag("t")) == ([(5,)], "two")
    assert first_version_df.count() == 3


def test_interrupted_write_leaves_previous_version_readable(spark, store):
    def write_then_fail(folder):
        spark.range(9).write.parquet(folder)
        raise InterruptedError

    store.write("t", spark.range(2))
    with pytest.raises(InterruptedError):
        store.export("t", write_then_fail)
    assert rows(store.read("t")) == [(0,), (1,)]
    store.append("t", spark.range(2, 3))
    assert rows(store.read("t")) == [(0,), (1,), (2,)]


def test_compaction_preserves_upserts_and_deletes(spark, store):
    expected = {}
    for step in range(MAX_CHANGE_SETS + 3):
        changes = [
            (step % 4, step, False),
            (10 + step, step, False),
            ((step + 2) % 4, None, True),
        ]
        store.upsert(
            "t",
            create_small_dataframe(spark, changes, "k int, v int, _deleted boolean"),
            ["k"],
        )
        expected = {
            k: v
            for k, v in (expected | {k: v for k, v, _ in changes}).items()
            if v is not None
        }
        if step % 5 == 0:
            assert rows(store.read("t")) == sorted(expected.items())


def test_empty_and_partitioned_tables_preserve_schema(spark, store):
    df = spark.range(4).selectExpr("string(id % 2) AS part", "id")
    assert rows(store.write("t", df, partition_by=["part"])) == rows(df)
    assert {path.name for path in Path(store.path("t")).glob("part=*")} == {
        "part=0",
        "part=1",
    }
    assert store.write("t", df.limit(0), partition_by=["part"]).dtypes == df.dtypes


def test_read_missing_table_raises_with_table_name(store):
    with pytest.raises(FileNotFoundError, match="absent"):
        store.read("absent")


def make_fake_cluster_session(settings):
    context = SimpleNamespace(
        master="yarn",
        getCheckpointDir=lambda: None,
        setCheckpointDir=lambda folder: None,
    )
    return SimpleNamespace(sparkContext=context, conf=settings)


def test_cluster_requires_configured_shared_folder():
    assert (
        get_shared_folder(
            make_fake_cluster_session({"spark.checkpoint.dir": "hdfs:///shared/"})
        )
        == "hdfs:///shared"
    )
    assert (
        get_shared_folder(
            make_fake_cluster_session({"spark.sql.warehouse.dir": "hdfs:///data"})
        )
        == "hdfs:///data/_checkpoints"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(
            make_fake_cluster_session(
                {"spark.sql.warehouse.dir": "file:/home/me/spark-warehouse"}
            )
        )


def test_compaction_preserves_appended_rows(spark, store, monkeypatch):
    monkeypatch.setattr("doorplate.sources.store.MAX_PARTS", 2)
    for batch_id in range(4):
        store.append(
            "t",
            spark.range(batch_id, batch_id + 1, numPartitions=1),
            f"batch {batch_id}",
        )
    assert (rows(store.read("t")), store.tag("t")) == (
        [(0,), (1,), (2,), (3,)],
        "batch 3",
    )
    assert len({file.rpartition("/")[0] for file in store.read("t").inputFiles()}) == 2


def make_homes_df(spark, *records):
    return create_small_dataframe(spark, records, "id int, postcode string")


def read_by_postcodes(store, *postcodes):
    return store.read_matching(
        "t",
        create_small_dataframe(
            store.spark, [(postcode,) for postcode in postcodes], "postcode string"
        ),
    )


def test_lookup_prunes_buckets_after_appends_and_compaction(spark, store, monkeypatch):
    monkeypatch.setattr("doorplate.sources.store.MAX_PARTS", 2)
    store.write(
        "t",
        make_homes_df(spark, *((n, f"P{n % 40}") for n in range(80)), (80, None)),
        bucket_by="postcode",
    )
    reopened_store = Store(spark, store.root, buckets=3)
    for appended_ids in ([100], [100, 101], [100, 101, 102]):
        reopened_store.append(
            "t", make_homes_df(spark, (appended_ids[-1], "P7"), (-1, "P8"), (-1, "P9"))
        )
        matched_df = read_by_postcodes(reopened_store, "P7")
        assert (
            rows(matched_df, "id") == [(n,) for n in (7, 47, *appended_ids)]
            and len(get_scanned_buckets(matched_df)) == 1
        )
    assert (
        len(get_scanned_buckets(store.read("t"))) > 10 and store.read("t").count() == 90
    )
    assert (
        rows(read_by_postcodes(store, None, "unknown")) == [(80, None)]
        and rows(read_by_postcodes(store)) == []
    )


@pytest.mark.parametrize("keys", [["id"], ["id", "postcode"]])
def test_bucket_key_change_removes_row_from_old_bucket(spark, store, keys):
    store.write(
        "t", make_homes_df(spark, (1, "A"), (2, "A"), (3, "B")), bucket_by="postcode"
    )
    assert get_scanned_buckets(read_by_postcodes(store, "A")) != get_scanned_buckets(
        read_by_postcodes(store, "B")
    )
    store.exchange(
        "t", make_homes_df(spark, (1, "A")), make_homes_df(spark, (1, "B")), keys
    )
    assert rows(read_by_postcodes(store, "A")) == [(2, "A")] and rows(
        read_by_postcodes(store, "B")
    ) == [(1, "B"), (3, "B")]
    assert (None in get_scanned_buckets(read_by_postcodes(store, "A"))) == (
        keys == ["id"]
    )
    store.upsert("t", make_homes_df(spark, (3, "A")), ["id"])
    assert rows(read_by_postcodes(store, "B")) == [(1, "B")] and rows(
        store.read("t")
    ) == [(1, "B"), (2, "A"), (3, "A")]


def test_lookup_on_unbucketed_table_returns_matching_rows(spark, store):
    store.write("t", make_homes_df(spark, (1, "A"), (2, "B")))
    assert rows(read_by_postcodes(store, "B", "B")) == [(2, "B")]

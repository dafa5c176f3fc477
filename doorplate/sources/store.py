"""Versioned Parquet tables and file exports in a workspace folder, with atomic commits in case a job fails.

Each write goes to a new folder ``<name>/v<number>`` and commits by creating a small manifest there. Readers use the
latest manifest, so they see the previous version until the new one is committed. Nothing is ever deleted; the
workspace owner can expire folders that the latest manifest does not reference.

A table may be *bucketed*: partitioned into folders by a hash of one column, such as the postcode. A job that needs only
a few values of that column then lists and reads only their buckets, regardless of table size.
"""

from __future__ import annotations

import json
import re
from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import asdict, dataclass, field, replace
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from doorplate.operators.joins import bloom_anti_join, selective_semi_join
from doorplate.session import (
    COMPRESSION,
    run_concurrently,
    collect_metrics,
    new_workspace_path,
    create_small_dataframe,
    tuned,
)
from doorplate.sources.files import FileSystemClient

DELETED_COLUMN = "_deleted"
MAX_CHANGE_SETS = 8
MAX_PARTS = 64
MIN_BUCKETS = 16
MAX_OPEN_BUCKETS = 32
_BUCKET_COLUMN = "_bucket"
_MANIFEST_FILENAME = "_manifest.json"


@dataclass(frozen=True)
class _Manifest:
    """Metadata for a table version: ``parts`` folders hold base rows, and ``changes`` override them by ``keys``."""

    tag: str | None = None
    schema: dict | None = None
    parts: list[str] = field(default_factory=list)
    changes: list[str] = field(default_factory=list)
    keys: list[str] = field(default_factory=list)
    bucket_by: str | None = None
    buckets: int = 0

    def bucket(self) -> Column:
        return F.pmod(
            F.xxhash64(F.col(self.bucket_by).cast("string")), F.lit(self.buckets)
        )

    def of_changes(self) -> _Manifest:
        """Return the layout for change sets, which are bucketed only if the bucket column is one of the keys.

        Otherwise a change could move a row between buckets, and must be visible to readers of both.
        """
        return self if self.bucket_by in self.keys else replace(self, bucket_by=None)


class Store:
    """Manages the tables in a workspace, by default a new path in the shared folder. Supports one writer per table.

    A write may carry a ``tag`` identifying its inputs; a restarted job compares tags to detect completed work.
    ``buckets`` sets the bucket count of new tables, by default one per cluster core, and is fixed at table creation.
    """

    def __init__(
        self,
        spark: SparkSession,
        workspace: str | None = None,
        buckets: int | None = None,
    ):
        self.spark = spark
        self.root = (workspace or new_workspace_path(spark, "workspace")).rstrip("/")
        self.buckets = buckets or max(
            spark.sparkContext.defaultParallelism, MIN_BUCKETS
        )
        self._files = FileSystemClient(spark)

    def exists(self, name: str) -> bool:
        return self._manifest(name) is not None

    def tag(self, name: str) -> str | None:
        return (self._manifest(name) or _Manifest()).tag

    def path(self, name: str) -> str:
        """Return the folder of the latest committed version."""
        manifest = self._existing(name)
        return f"{self.root}/{name}/{max(manifest.parts + manifest.changes)}"

    def read(self, name: str) -> DataFrame:
        return self._read(name, self._existing(name))

    def read_matching(self, name: str, keys_df: DataFrame) -> DataFrame:
        """Semi-join the table on all columns of ``keys_df``, pruning buckets if they include the bucket column."""
        manifest, buckets = self._existing(name), None
        if manifest.bucket_by in keys_df.columns:
            buckets = collect_metrics(
                keys_df.select(manifest.bucket().alias("n")), numbers="collect_set(n)"
            )["numbers"]
        return selective_semi_join(self._read(name, manifest, buckets), keys_df)

    def export(
        self, name: str, write_fn: Callable[[str], None], tag: str | None = None
    ) -> str:
        """Overwrite a file export of any format by calling ``write_fn`` with a new version folder. Return its path."""
        version = self._next_version(name)
        write_fn(f"{self.root}/{name}/{version}")
        self._commit(name, version, _Manifest(tag, parts=[version]))
        return f"{self.root}/{name}/{version}"

    def write(
        self,
        name: str,
        rows: DataFrame,
        tag: str | None = None,
        partition_by: Sequence[str] = (),
        bucket_by: str | None = None,
    ) -> DataFrame:
        """Overwrite the table and read it back. Later appends and upserts keep its ``bucket_by``."""
        if partition_by and bucket_by:
            raise ValueError("A table is partitioned either by columns or by buckets.")
        return self._replace(
            name,
            rows,
            _Manifest(tag, bucket_by=bucket_by, buckets=self.buckets),
            partition_by,
        )

    def write_all(
        self,
        tables: Mapping[str, DataFrame],
        tag: str | None = None,
        bucket_by: Mapping[str, str] | None = None,
    ) -> list[DataFrame]:
        """Overwrite several tables concurrently. ``bucket_by`` maps each bucketed table to its bucket column."""
        bucket_columns = bucket_by or {}
        writes = (
            partial(self.write, name, df, tag, (), bucket_columns.get(name))
            for name, df in tables.items()
        )
        return run_concurrently(self.spark, *writes)

    def write_missing(
        self,
        tables: Mapping[str, DataFrame],
        bucket_by: Mapping[str, str] | None = None,
    ) -> None:
        """Create the tables that do not exist yet, leaving existing ones unchanged."""
        self.write_all(
            {name: df for name, df in tables.items() if not self.exists(name)},
            None,
            bucket_by,
        )

    def append(self, name: str, rows: DataFrame, tag: str | None = None) -> None:
        """Append to an unpartitioned or bucketed table, creating it if needed. Compacts beyond ``MAX_PARTS`` parts."""
        manifest = replace(
            self._manifest(name) or _Manifest(schema=rows.schema.jsonValue()), tag=tag
        )
        if len(manifest.parts) >= MAX_PARTS:
            self._replace(name, self._read(name, manifest).unionByName(rows), manifest)
            return
        version = self._write_rows(name, rows, manifest)
        self._commit(name, version, replace(manifest, parts=[*manifest.parts, version]))

    def upsert(self, name: str, changes_df: DataFrame, keys: Sequence[str]) -> None:
        """Upsert rows by their unique, non-null keys; rows with ``_deleted`` set are deleted.

        Only the changes are written (merge-on-read). The table is compacted at ``MAX_CHANGE_SETS`` change sets.
        """
        if DELETED_COLUMN not in changes_df.columns:
            changes_df = changes_df.withColumn(DELETED_COLUMN, F.lit(False))
        manifest = self._manifest(name)
        if manifest is None:
            self.write(
                name, changes_df.filter(~F.col(DELETED_COLUMN)).drop(DELETED_COLUMN)
            )
            return
        if manifest.changes and manifest.keys != list(keys):
            manifest = self._folded(name, manifest)
        manifest = replace(manifest, keys=list(keys))
        version = self._write_rows(name, changes_df, manifest.of_changes())
        self._commit(
            name,
            version,
            manifest := replace(manifest, changes=[*manifest.changes, version]),
        )
        if len(manifest.changes) >= MAX_CHANGE_SETS:
            self._folded(name, manifest)

    def exchange(
        self, name: str, old_df: DataFrame, new_df: DataFrame, keys: Sequence[str]
    ) -> None:
        """Replace the rows in ``old_df`` with those in ``new_df`` in a single upsert.

        If the bucket column is one of the keys, a row that changes bucket leaves a tombstone in its old bucket.
        """
        tombstones_df = old_df.join(new_df, list(keys), "left_anti").withColumn(
            DELETED_COLUMN, F.lit(True)
        )
        self.upsert(
            name,
            new_df.withColumn(DELETED_COLUMN, F.lit(False)).unionByName(tombstones_df),
            keys,
        )

    def _folded(self, name: str, manifest: _Manifest) -> _Manifest:
        self._replace(name, self._read(name, manifest), manifest)
        return self._existing(name)

    def _replace(
        self,
        name: str,
        rows: DataFrame,
        layout: _Manifest,
        partition_by: Sequence[str] = (),
    ) -> DataFrame:
        version = self._write_rows(name, rows, layout, partition_by)
        manifest = replace(
            layout, schema=rows.schema.jsonValue(), parts=[version], changes=[]
        )
        self._commit(name, version, manifest)
        return self._read(name, manifest)

    def _read(
        self, name: str, manifest: _Manifest, buckets: Collection[int] | None = None
    ) -> DataFrame:
        """Read the table with its change sets merged. If ``buckets`` is given, return at least their rows."""
        folder = f"{self.root}/{name}"
        schema = StructType.fromJson(manifest.schema)
        df = self._scan(
            [f"{folder}/{part}" for part in manifest.parts], schema, manifest, buckets
        )
        if manifest.changes:
            change_schema = StructType(list(schema)).add(DELETED_COLUMN, "boolean")
            layout = manifest.of_changes()
            change_sets = {
                part: self._scan([f"{folder}/{part}"], change_schema, layout, buckets)
                for part in manifest.changes
            }
            changes_df = reduce(
                DataFrame.unionByName,
                (
                    part_df.withColumn("_set", F.lit(part))
                    for part, part_df in change_sets.items()
                ),
            )
            recency_rank = F.row_number().over(
                Window.partitionBy(*manifest.keys).orderBy(F.desc("_set"))
            )
            latest_df = changes_df.withColumn("_recency", recency_rank).filter(
                f"_recency = 1 AND NOT {DELETED_COLUMN}"
            )
            df = bloom_anti_join(df, changes_df, manifest.keys).unionByName(
                latest_df.select(*schema.names)
            )
        return df.select(*schema.names)

    def _scan(
        self,
        folders: list[str],
        schema: StructType,
        layout: _Manifest,
        buckets: Collection[int] | None,
    ) -> DataFrame:
        if layout.bucket_by and buckets is not None and len(buckets) < layout.buckets:
            bucket_folders = {f"{_BUCKET_COLUMN}={bucket_id}" for bucket_id in buckets}
            folders = [
                f"{part}/{child}"
                for part in folders
                for child in self._files.children(part)
                if child in bucket_folders
            ]
        if not folders:
            return create_small_dataframe(self.spark, [], schema.toNullable().toDDL())
        return self.spark.read.schema(schema).parquet(
            *folders, recursiveFileLookup=bool(layout.bucket_by)
        )

    def _write_rows(
        self,
        name: str,
        rows: DataFrame,
        layout: _Manifest,
        partition_by: Sequence[str] = (),
    ) -> str:
        version, settings = self._next_version(name), {}
        if layout.bucket_by:
            rows = rows.withColumn(_BUCKET_COLUMN, layout.bucket())
            partition_by = [_BUCKET_COLUMN]
            if layout.buckets <= MAX_OPEN_BUCKETS:
                # Keep one open file per bucket in each task to avoid a shuffle and a sort.
                settings = {
                    "spark.sql.maxConcurrentOutputFileWriters": str(
                        MAX_OPEN_BUCKETS + 1
                    )
                }
            else:
                # Rebalance to write a few large files per bucket and spread a skewed postcode across many tasks.
                rows = rows.hint("rebalance", _BUCKET_COLUMN)
        folder = f"{self.root}/{name}/{version}"
        with tuned(rows.sparkSession, settings):
            rows.write.parquet(
                folder, partitionBy=list(partition_by) or None, compression=COMPRESSION
            )
        return version

    def _versions(self, name: str) -> list[str]:
        """List the table's versions, newest first, including uncommitted ones."""
        children = self._files.children(f"{self.root}/{name}")
        return sorted(
            (child for child in children if re.fullmatch(r"v\d{9}", child)),
            reverse=True,
        )

    def _next_version(self, name: str) -> str:
        return f"v{max((int(version[1:]) for version in self._versions(name)), default=0) + 1:09d}"

    def _commit(self, name: str, version: str, manifest: _Manifest) -> None:
        self._files.create_text(
            f"{self.root}/{name}/{version}/{_MANIFEST_FILENAME}",
            json.dumps(asdict(manifest)),
        )

    def _manifest(self, name: str) -> _Manifest | None:
        for version in self._versions(name):
            manifest_path = f"{self.root}/{name}/{version}/{_MANIFEST_FILENAME}"
            if self._files.exists(manifest_path):
                return _Manifest(**json.loads(self._files.read_text(manifest_path)))
        return None

    def _existing(self, name: str) -> _Manifest:
        manifest = self._manifest(name)
        if manifest is None:
            raise FileNotFoundError(
                f"Nothing named {name} has been stored in {self.root}."
            )
        return manifest

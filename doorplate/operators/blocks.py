"""Partition records by postcode so that data derived from them needs no further shuffle.

Keys, tokens and candidate pairs far outnumber their source records and are never compared across postcodes. Records
are therefore partitioned by ``block``, the hash of their postcode, into a partition count that scales with the record
count. Joins, aggregations and windows with ``block`` among their keys then run within each partition. Data reused by
later jobs is materialized with one bucket per partition to avoid a second shuffle.

A skewed (*crowded*) postcode, such as a catch-all or blank one, would overload its task. Its records are separated out
for the caller to partition by finer-grained keys.
"""

from __future__ import annotations

from collections.abc import Sequence
from contextlib import AbstractContextManager
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from doorplate.operators.joins import lookup
from doorplate.session import (
    with_optimizer_barrier,
    materialize_bucketed,
    materialize_sized,
    with_observation,
    tuned,
)

BLOCK_HASH_SQL = "xxhash64(postcode)"
RECORDS_PER_TASK = 125_000
_MIN_RECORDS_PER_TASK = 20_000

# Spark's limit on the number of buckets in a table.
_MAX_TASKS = 100_000


def block_tuning(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily tune Spark for actions on block-partitioned records. This affects performance, never results.

    Joins accept inputs that are partitioned by only one of the join keys. Files are read in small splits because a
    task buffers all of its rows while shuffling them.
    """
    settings = {
        "spark.sql.requireAllClusterKeysForCoPartition": "false",
        "spark.sql.files.maxPartitionBytes": "16m",
    }
    return tuned(spark, settings)


def shuffle_tuning(spark: SparkSession, records: int) -> AbstractContextManager[None]:
    """Temporarily tune Spark to shuffle ``records`` rows by keys other than ``block`` without sorts spilling.

    Rows are many times larger in memory than in shuffle files, so this ensures enough partitions and stops AQE from
    coalescing them into large ones.
    """
    num_partitions = max(
        records // RECORDS_PER_TASK + 1,
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )
    coalesce_settings = {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "8m"}
    return tuned(
        spark, coalesce_settings | {"spark.sql.shuffle.partitions": str(num_partitions)}
    )


def with_block(records: DataFrame) -> DataFrame:
    return records.withColumn("block", F.expr(BLOCK_HASH_SQL))


def lookup_in_block(
    rows: DataFrame, lookup_df: DataFrame, keys: Sequence[str], where: str = "true"
) -> DataFrame:
    """Run an inner ``lookup`` on ``keys`` and ``block``. Only inputs not partitioned by block are shuffled by key."""
    right_df = lookup_df.withColumnRenamed("block", "_block").hint("merge")
    return lookup(rows, right_df, keys, "inner", f"block = _block AND ({where})").drop(
        "_block"
    )


@dataclass(frozen=True)
class BlockPartitioning:
    """Partitioning plan: the number of ``records``, the number of ``tasks`` and the blocks excluded as skewed."""

    records: int
    tasks: int
    crowded_blocks: DataFrame | None

    @classmethod
    def of(cls, *dfs: DataFrame, crowded_above: int) -> BlockPartitioning:
        """Build a plan from record counts per postcode. At most one block per ``crowded_above`` records is skewed."""
        records = reduce(
            DataFrame.union, (with_block(df).select("block") for df in dfs)
        )
        is_skewed = f"count > {crowded_above}"
        metrics = {
            "crowded": f"count_if({is_skewed})",
            "others": f"coalesce(sum(if({is_skewed}, 0, count)), 0)",
        }
        # Add a dummy row so that Spark does not optimize away the observation when the input is empty.
        block_sizes = (
            records.groupBy("block")
            .count()
            .union(records.sparkSession.sql("SELECT 0L, 0L"))
        )
        block_sizes, observation = with_observation(block_sizes, **metrics)
        skewed_blocks = materialize_sized(block_sizes.filter(is_skewed).select("block"))
        non_skewed_count = observation.get["others"]
        num_cores = records.sparkSession.sparkContext.defaultParallelism
        num_waves = non_skewed_count // (RECORDS_PER_TASK * num_cores) + 1
        num_tasks = min(
            num_waves * num_cores,
            non_skewed_count // _MIN_RECORDS_PER_TASK + 2,
            _MAX_TASKS,
        )
        return cls(
            non_skewed_count,
            num_tasks,
            skewed_blocks if observation.get["crowded"] else None,
        )

    def dealt(self, records: DataFrame) -> DataFrame:
        """Repartition the records of non-skewed postcodes by ``block``. All consumers reuse the same shuffle."""
        if self.crowded_blocks is not None:
            records = self._by_crowding(records, "left_anti").drop("block")
        return with_block(
            with_optimizer_barrier(
                records.drop("block").repartition(self.tasks, F.expr(BLOCK_HASH_SQL)),
                "postcode",
            )
        )

    def dealt_again(self, rows: DataFrame) -> DataFrame:
        """Restore the ``block`` partitioning of materialized rows derived from block-partitioned records."""
        return with_optimizer_barrier(rows.repartition(self.tasks, "block"), "block")

    def stored(self, rows: DataFrame) -> DataFrame:
        """Materialize block-partitioned or derived rows, bucketed by ``block`` so that reads keep the partitioning."""
        return materialize_bucketed(rows, self.tasks, "block")

    def crowded(self, records: DataFrame) -> DataFrame:
        """Return the skewed records that ``dealt`` excludes, with their ``block``. Requires ``crowded_blocks``."""
        return self._by_crowding(records, "left_semi")

    def _by_crowding(self, records: DataFrame, how: str) -> DataFrame:
        return with_block(records).join(F.broadcast(self.crowded_blocks), "block", how)

"""Corpus table readers, the shared word pattern, and helpers for materializing intermediate results."""

from __future__ import annotations

import os
from contextlib import suppress
from typing import NamedTuple

from py4j.protocol import Py4JJavaError
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from doorplate.session import materialize_sized, tuned
from doorplate.sources.tables import table_path

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
BROADCAST_ROWS = 20_000
ROWS_PER_TASK = 100_000

_FEW_TASKS = 10_000
_FILTER_BITS = 1 << 22

# Intermediate tables hold high-cardinality hashes and texts, so dictionary encoding is wasted work.
# Spark retains each completed plan's description in driver memory and iterative jobs run many plans, so use the simple
# explain mode. Arrow batches of text are held off-heap in both the JVM and the Python worker, so keep them small.
_WRITE_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "parquet.enable.dictionary": "false",
    "spark.sql.ui.explainMode": "simple",
    "spark.sql.execution.arrow.maxBytesPerBatch": str(8 << 20),
}


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``documents`` table: ``doc_id``, ``text``, ``lang``, ``source`` and ``n_chars``."""
    return spark.read.parquet(table_path(data_dir, "documents"))


def read_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``embeddings`` table: ``vec_id``, ``embedding`` and ``label``."""
    return spark.read.parquet(table_path(data_dir, "embeddings"))


def read_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``labels`` table: ``doc_id`` and the 0/1 labels ``quality`` and ``toxic``."""
    return spark.read.parquet(table_path(data_dir, "labels"))


def get_tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a vocabulary file in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


def doc_id() -> Column:
    return F.col("doc_id").cast("bigint").alias("doc_id")


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text")


def row_key() -> Column:
    """Build a key for joining results back to documents. Unlike ``doc_id``, it is never null and differs by text."""
    return F.xxhash64(doc_id(), text_or_empty()).alias("row_key")


def row_struct() -> Column:
    """Pack all columns into a ``row`` struct to avoid name collisions with an operator's temporary columns."""
    return F.struct("*").alias("row")


def with_text(row: Column, text: Column, columns: list[str]) -> Column:
    """Replace the text in the ``row`` struct, and recompute ``n_chars`` if it is in ``columns``."""
    row = row.withField("text", text)
    return (
        row.withField("n_chars", F.length(text).cast("bigint"))
        if "n_chars" in columns
        else row
    ).alias("row")


def stored(df: DataFrame, max_input_rows: int | None = None) -> DataFrame:
    """Write the DataFrame to shared storage and read it back, releasing its upstream shuffle files immediately.

    ``max_input_rows`` is an upper bound on the number of narrow rows the final stage reads. That stage is coalesced to
    match, so a small table is not written as one file per shuffle partition on a large cluster.
    """
    if max_input_rows is not None and max_input_rows < _FEW_TASKS * ROWS_PER_TASK:
        df = df.coalesce(max_input_rows // ROWS_PER_TASK + 1)
    with tuned(df.sparkSession, _WRITE_CONF):
        return materialize_sized(df)


class SizedFrame(NamedTuple):
    """A materialized DataFrame with a few numeric columns, and its row count."""

    rows: DataFrame
    size: int

    def join_side(self, *columns: str) -> DataFrame:
        """Select the given SQL expressions (all columns by default), with a broadcast hint if the table is small."""
        df = self.rows.selectExpr(*columns) if columns else self.rows
        return F.broadcast(df) if self.size <= BROADCAST_ROWS else df

    def matching(self, large_df: DataFrame, key: str, how: str = "inner") -> DataFrame:
        """Inner- or semi-join a much larger table to this one on ``key``, a 64-bit hash.

        If this table is too large to broadcast, a 512 KiB single-hash Bloom filter is broadcast instead, so that most
        unmatched rows are never shuffled. The filter is skipped if there are enough keys to saturate it.
        """
        if self.size > BROADCAST_ROWS:
            large_df, _ = self.sifting(large_df, key)
        return large_df.join(self.join_side(), key, how)

    def sifting(self, large_df: DataFrame, key: str) -> tuple[DataFrame, DataFrame]:
        """Split ``large_df``, without shuffling it, into rows whose ``key`` may be in this table and all other rows."""
        if self.size >= _FILTER_BITS:
            return large_df, large_df.limit(0)
        word_index = f"int(shiftright({key} & {_FILTER_BITS - 1}, 6)) AS _word"
        bit_mask = f"shiftleft(1L, int({key} & 63))"
        bloom_filter = self.rows.groupBy(F.expr(word_index)).agg(
            F.expr(f"bit_or({bit_mask}) AS _bits")
        )
        joined = large_df.selectExpr("*", word_index).join(
            F.broadcast(bloom_filter), "_word", "left"
        )
        might_match = F.expr(f"coalesce(_bits & {bit_mask}, 0L) <> 0")
        return joined.filter(might_match).drop("_word", "_bits"), joined.filter(
            ~might_match
        ).drop("_word", "_bits")


def materialize_with_count(
    df: DataFrame, max_input_rows: int | None = None
) -> SizedFrame:
    """Materialize the DataFrame with ``stored``, counting its rows during the write."""
    observation = Observation()
    materialized = stored(
        df.observe(observation, F.count("*").alias("size")), max_input_rows
    )
    _release_native_memory(df.sparkSession)
    return SizedFrame(materialized, observation.get["size"])


def _release_native_memory(spark: SparkSession) -> None:
    """Ask the driver JVM to return freed native memory to the OS, if supported.

    Running many plans in a loop keeps the JIT compiler busy, and the allocator retains hundreds of megabytes of its
    scratch space. This memory is unused but still counts against the driver container's limit.
    """
    gateway = spark.sparkContext._gateway
    jvm = gateway.jvm
    with suppress(Py4JJavaError):
        invoke_args = gateway.new_array(jvm.java.lang.Object, 4)
        invoke_args[0] = jvm.javax.management.ObjectName(
            "com.sun.management:type=DiagnosticCommand"
        )
        invoke_args[1] = "systemTrimNativeHeap"
        # The MBean server's concrete class is not accessible via reflection, so look up the method on the interface.
        methods = jvm.java.lang.Class.forName(
            "javax.management.MBeanServer"
        ).getMethods()
        invoke = next(method for method in methods if method.getName() == "invoke")
        invoke.invoke(
            jvm.java.lang.management.ManagementFactory.getPlatformMBeanServer(),
            invoke_args,
        )

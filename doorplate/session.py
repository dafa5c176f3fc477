"""Spark session configuration, and helpers that materialize data to shared storage so it survives executor loss."""

from __future__ import annotations

import threading
import uuid
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager, contextmanager
from functools import partial
from typing import Any, TypeVar
from urllib.parse import urlparse

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

T = TypeVar("T")

SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.ui.explainMode": "simple",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.checkpoint.compress": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Local mode runs many short tasks, so use small memory pages, plain renames for streaming checkpoints, a garbage
# collector with a fixed-size young generation, and enough JIT code cache and threads for all the generated code.
LOCAL_SETTINGS = {
    "spark.buffer.pageSize": "4m",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing.FileSystemBasedCheckpointFileManager"
    ),
    "spark.driver.extraJavaOptions": (
        "-XX:+IgnoreUnrecognizedVMOptions -XX:+UseTransparentHugePages -XX:+UseParallelGC -Xmn1g "
        "-XX:ReservedCodeCacheSize=512m -XX:MetaspaceSize=512m -XX:CICompilerCount=9"
    ),
}

# zstd compresses addresses and IDs to just over half the size that the default codec produces.
COMPRESSION = "zstd"

SMALL_INPUT_BYTES = 16 << 20
_SMALL_PARTITION_BYTES = 1 << 20

_overridden_settings: dict[tuple[int, str], list[str | None]] = defaultdict(list)
_tuning_lock = threading.Lock()


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings. Job results do not depend on these settings."""
    builder = SparkSession.builder.appName("doorplate").config(
        map={**SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def build_local_session(
    memory: str = "8g",
    cores: int | str = "*",
    shuffle_partitions: int = 200,
    scratch: str | None = None,
) -> SparkSession:
    """Build a local-mode session. ``memory`` should be at least 4g; ``scratch`` sets the shared checkpoint folder."""
    sizing_conf = {
        "spark.driver.memory": memory,
        "spark.sql.shuffle.partitions": str(shuffle_partitions),
    }
    checkpoint_conf = {"spark.checkpoint.dir": scratch} if scratch else {}
    return build_session(
        f"local[{cores}]", LOCAL_SETTINGS | sizing_conf | checkpoint_conf
    )


def get_shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``; where that is unset, one in the session's warehouse."""
    sc = spark.sparkContext
    checkpoint_dir = sc.getCheckpointDir()
    folder = spark.conf.get("spark.checkpoint.dir", None) or checkpoint_dir
    if folder is None:
        folder = default_shared_folder(
            spark.conf.get("spark.sql.warehouse.dir"), sc.master
        )
    if checkpoint_dir is None:
        sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def default_shared_folder(warehouse_dir: str, master: str) -> str:
    """Return a checkpoint folder under the warehouse. Raises on a cluster if the warehouse is on local disk."""
    if urlparse(warehouse_dir).scheme in ("", "file") and not master.startswith(
        "local"
    ):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors can reach."
        )
    return f"{warehouse_dir.rstrip('/')}/_checkpoints"


def new_workspace_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared folder."""
    return f"{get_shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialize(frame: DataFrame) -> DataFrame:
    """Checkpoint the DataFrame to the shared folder to truncate its lineage and survive executor loss."""
    get_shared_folder(frame.sparkSession)
    return frame.checkpoint()


def materialize_sized(
    frame: DataFrame, session: SparkSession | None = None
) -> DataFrame:
    """Materialize the DataFrame as Parquet, so Spark has accurate size statistics and broadcasts it only if small.

    The result is bound to ``session``, which defaults to the DataFrame's own session.
    """
    spark = session or frame.sparkSession
    path = new_workspace_path(spark, "table")
    frame.write.parquet(path, compression=COMPRESSION)
    return spark.read.schema(frame.schema).parquet(path)


def materialize_bucketed(frame: DataFrame, num_buckets: int, column: str) -> DataFrame:
    """Materialize a DataFrame with ``num_buckets`` partitions on ``column`` as a table bucketed the same way.

    Spark only reads bucketing metadata from a catalog, so a table is registered and dropped once it has been
    resolved. Dropping it leaves the data files in place.
    """
    spark = frame.sparkSession
    table_name = f"doorplate_{uuid.uuid4().hex}"
    path = new_workspace_path(spark, "table")
    frame.write.bucketBy(num_buckets, column).saveAsTable(
        table_name, "parquet", path=path, compression=COMPRESSION
    )
    try:
        return spark.table(table_name)
    finally:
        spark.sql(f"DROP TABLE {table_name}")


def with_observation(
    frame: DataFrame, **aggregates: str
) -> tuple[DataFrame, Observation]:
    """Return the DataFrame and an ``Observation`` that holds the SQL aggregates once the DataFrame is written."""
    observation = Observation()
    return (
        frame.observe(
            observation, *(F.expr(sql).alias(name) for name, sql in aggregates.items())
        ),
        observation,
    )


def collect_metrics(frame: DataFrame, **aggregates: str) -> dict[str, Any]:
    """Compute global SQL aggregates as observed metrics during the scan, avoiding a shuffle."""
    frame, observation = with_observation(frame, **aggregates)
    frame.write.format("noop").mode("append").save()
    return observation.get


def with_optimizer_barrier(frame: DataFrame, *keys: str) -> DataFrame:
    """Pass the rows through a generator to block predicate pushdown and column pruning, except on ``keys``.

    Expensive columns are then computed once rather than in every predicate, and two consumers can reuse shuffles.
    """
    return frame.select(*keys, F.inline(F.array(F.struct(*frame.drop(*keys).columns))))


def run_concurrently(spark: SparkSession, *actions: Callable[[], T]) -> list[T]:
    """Run independent Spark actions concurrently, so that straggler tasks do not leave the cluster idle."""
    with ThreadPoolExecutor(max(len(actions), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]


def materialize_all(*frames: DataFrame, sized: bool = False) -> list[DataFrame]:
    spark = frames[0].sparkSession
    get_shared_folder(spark)
    return run_concurrently(
        spark,
        *(
            partial(materialize_sized if sized else materialize, frame)
            for frame in frames
        ),
    )


@contextmanager
def tuned(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override performance settings. If blocks overlap, the last to exit restores the original values."""
    with _tuning_lock:
        for name, value in settings.items():
            _overridden_settings[id(spark), name].append(spark.conf.get(name, None))
            spark.conf.set(name, value)
    try:
        yield
    finally:
        with _tuning_lock:
            for name in settings:
                if (value := _overridden_settings[id(spark), name].pop()) is None:
                    spark.conf.unset(name)
                else:
                    spark.conf.set(name, value)


def input_size_tuning(
    spark: SparkSession, input_bytes: int | None
) -> AbstractContextManager[None]:
    """Return a context manager that tunes Spark for the input size. It affects performance only, never results.

    Adaptive query execution runs each shuffle and broadcast as a separate job so it can replan using their sizes.
    Inputs too small to need partition splitting use a static plan instead, with shuffle partitions sized to the input.
    """
    if input_bytes is None or input_bytes > SMALL_INPUT_BYTES:
        return tuned(spark, {})
    num_partitions = min(
        input_bytes // _SMALL_PARTITION_BYTES + 1, spark.sparkContext.defaultParallelism
    )
    static_plan_conf = {
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    return tuned(
        spark, static_plan_conf | {"spark.sql.shuffle.partitions": str(num_partitions)}
    )


def create_small_dataframe(
    spark: SparkSession, rows: Iterable[tuple], schema: str
) -> DataFrame:
    """Create a DataFrame from a few driver-side rows via Arrow, so its size is known and it needs no Python workers."""
    struct_type = StructType.fromDDL(schema)
    arrow_table = pa.Table.from_pylist(
        [dict(zip(struct_type.names, row)) for row in rows],
        to_arrow_schema(struct_type),
    )
    return spark.createDataFrame(arrow_table, struct_type)

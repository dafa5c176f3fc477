"""Row numbers, running totals and samples, computed without moving a whole table or group into a single partition."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from doorplate.operators.joins import lookup
from doorplate.session import materialize, with_observation

_MAX_RANGE_PARTITIONS = 1_000_000

# ``monotonically_increasing_id`` stores the row number within a partition in its lower 33 bits.
_POSITIONS_PER_PARTITION = 1 << 33


def sort_into_range_partitions(
    df: DataFrame, order_by: Sequence[Column | str]
) -> DataFrame:
    """Sort into range partitions and add ``_slice`` (the partition id) and ``_position`` (consecutive within it).

    Range boundaries are sampled and could change on recomputation, so the result is checkpointed.
    """
    return materialize(_with_partition_positions(df, order_by))


def _with_partition_positions(
    df: DataFrame, order_by: Sequence[Column | str]
) -> DataFrame:
    position_columns = {
        "_slice": F.spark_partition_id(),
        "_position": F.monotonically_increasing_id(),
    }
    return df.orderBy(*order_by).withColumns(position_columns)


def with_sequential_id(
    df: DataFrame, order_by: Sequence[Column | str], id_column: str
) -> DataFrame:
    """Add ``id_column``, a gapless sequence from 1. ``order_by`` must be a total order for deterministic ids.

    Partition sizes are observed during materialization, using a sketch that is exact while all partition ids fit in it.
    """
    sketch = f"approx_top_k(_slice, {_MAX_RANGE_PARTITIONS}, {_MAX_RANGE_PARTITIONS})"
    sorted_df, observation = with_observation(
        _with_partition_positions(df, order_by), sizes=sketch, last="max(_slice)"
    )
    sorted_df = materialize(sorted_df)
    num_partitions = (observation.get["last"] or 0) + 1
    if num_partitions > _MAX_RANGE_PARTITIONS:
        raise ValueError(
            f"Rows are numbered over at most {_MAX_RANGE_PARTITIONS} shuffle partitions."
        )
    partition_sizes = dict(observation.get["sizes"] or [])
    offsets = accumulate(
        (
            partition_sizes.get(partition_id, 0)
            for partition_id in range(num_partitions)
        ),
        initial=1,
    )
    offset_sql = f"array({', '.join(f'{offset}L' for offset in offsets)})[_slice]"
    return sorted_df.select(
        *df.columns,
        F.expr(f"{offset_sql} + _position % {_POSITIONS_PER_PARTITION}").alias(
            id_column
        ),
    )


def with_running_totals(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Column,
    amount_columns: Sequence[str],
) -> DataFrame:
    """Add ``<amount>_to_date``, the inclusive cumulative sum within each group. ``order_by`` must have no ties.

    Each window covers one range partition of a group, or one subtotal row per partition, never the whole group.
    """
    sorted_df = sort_into_range_partitions(df, [*group_by, order_by])
    preceding_partitions = (
        Window.partitionBy(*group_by)
        .orderBy("_slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets = (
        sorted_df.groupBy(*group_by, "_slice")
        .agg(*(F.sum(amount).alias(amount) for amount in amount_columns))
        .select(
            *group_by,
            "_slice",
            *(
                F.sum(amount).over(preceding_partitions).alias(f"_{amount}")
                for amount in amount_columns
            ),
        )
    )
    running_window = (
        Window.partitionBy(*group_by, "_slice")
        .orderBy("_position")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    totals = [
        (F.zeroifnull(f"_{name}") + F.sum(name).over(running_window)).alias(
            f"{name}_to_date"
        )
        for name in amount_columns
    ]
    return lookup(sorted_df, offsets, [*group_by, "_slice"], "inner").select(
        *df.columns, *totals
    )


def uniform_sample(
    df: DataFrame, id_column: str, size: int, seed: int = 0
) -> DataFrame:
    """Return the ``size`` rows whose unique ids have the lowest hashes, or all rows if there are fewer.

    A threshold on the hash filters out nearly all other rows without a shuffle, so only about ``size`` are sorted.
    """
    df = materialize(df)
    row_count = df.count()
    if row_count <= size:
        return df
    normalised_hash = F.xxhash64(F.lit(seed), id_column) / 2.0**64 + 0.5
    threshold = 1.05 * (size + 1) / row_count
    while (candidates := df.filter(normalised_hash <= threshold)).count() < size:
        threshold *= 2
    return candidates.orderBy(normalised_hash, id_column).limit(size)

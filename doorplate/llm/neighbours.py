"""Approximate nearest neighbour search by inner product, using a hierarchical k-means tree with calibrated recall.

The tree is fitted on a bounded sample, and every row is then assigned to a leaf. Adjacent leaves are grouped into
blocks of bounded size; an oversized leaf, such as a group of duplicate vectors, is split across several blocks. Each
query traverses the tree in best-bin-first order and is routed to the blocks of the leaves it visits, where only those
leaves are scored. To handle skew, a heavily queried block is replicated for each shard ("lot") of its queries. The
number of leaves to visit is calibrated: a sample of queries is answered by brute force over all rows, and the number
is increased until the search reaches the target recall against that ground truth.

Scores are exact: component-wise products in double precision, summed in order. Ties are broken by the smaller
``vec_id``, and a query never matches a row with its own ID. A row is excluded if its ID is null, or its vector is null,
empty, all zeros or has a null or non-finite component. Shorter vectors are zero-padded. Rows are deduplicated on ID and
vector, so an ID with two distinct vectors counts as two queries. Empty input produces no rows, and other columns are
not read.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from typing import NamedTuple, TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame, GroupedData, Observation, Window
from pyspark.sql import functions as F

from doorplate.llm import kmeans_tree
from doorplate.llm.batches import (
    to_binary_array,
    to_list_array,
    lengths_to_offsets,
    get_positions_in_runs,
    concat_ranges,
    get_string_buffers,
    find_run_offsets,
)
from doorplate.llm.corpus import stored
from doorplate.llm.kmeans_tree import KMeansTree
from doorplate.operators.joins import lookup

T = TypeVar("T")

_VISIT_GROWTH_FACTOR = 1.1
_STANDARD_ERRORS = 3
_QUERY_BATCH_SIZE = 256
_QUERY_KEYS = ["query_id", "query_key"]
_RESULT_SCHEMA = (
    "query_id bigint, query_key bigint, vec_id bigint, leaf int, score double"
)


@dataclass(frozen=True)
class SearchSettings:
    """Search parameters. At most ``sample_rows`` vectors and ``calibration_queries`` queries reach the driver.

    The tree has about one leaf per ``leaf_points`` sampled vectors, and never more leaves than sampled vectors.
    ``block_rows`` and ``lot_queries`` control task size and do not affect the results.
    """

    neighbours: int = 20
    recall: float = 0.95
    branching: int = 16
    leaf_points: int = 48
    sample_rows: int = 32_768
    calibration_queries: int = 256
    block_rows: int = 8192
    lot_queries: int = 8192


class VectorTable(NamedTuple):
    """A materialized table of ``vec_id`` and ``vector`` (packed doubles), with its row count and maximum dimension."""

    rows: DataFrame
    size: int
    width: int


class VectorIndex(NamedTuple):
    """The vectors with their ``leaf`` assignment, the k-means tree, and the row count of each leaf."""

    vectors: VectorTable
    tree: KMeansTree
    leaf_rows: np.ndarray


class Calibration(NamedTuple):
    """The number of leaves to visit per query, and the recall this achieved on the calibration queries."""

    visits: int
    recall: float


def find_nearest_neighbours(
    vectors: DataFrame, queries: DataFrame, settings: SearchSettings = SearchSettings()
) -> DataFrame:
    """Index ``vectors``, calibrate, and search for all ``queries``. Both inputs need ``vec_id`` and ``embedding``.

    Returns one row per neighbour: ``query_id``, ``rank`` (1-based), ``vec_id``, ``score`` and the search's
    ``calibrated_recall``.
    """
    index = build_index(select_valid_vectors(vectors), settings)
    valid_queries = select_valid_vectors(queries)
    num_visits, recall = calibrate(index, valid_queries, settings)
    return search(index, valid_queries, num_visits, settings).withColumn(
        "calibrated_recall", F.lit(recall)
    )


def select_valid_vectors(df: DataFrame) -> VectorTable:
    """Drop rows with a null ID or an invalid embedding, then deduplicate and materialize the rest."""

    def pack_vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = batch["embedding"].flatten().to_numpy(zero_copy_only=False)
            offsets = lengths_to_offsets(batch["embedding"].value_lengths().to_numpy())
            has_non_finite, has_non_zero = (
                np.diff(lengths_to_offsets(mask)[offsets]) > 0
                for mask in (~np.isfinite(values), values != 0)
            )
            packed = {
                "vec_id": batch["vec_id"],
                "vector": to_binary_array(values, offsets).cast(pa.binary()),
            }
            yield pa.record_batch(packed).filter(has_non_zero & ~has_non_finite)

    embeddings = df.selectExpr(
        "bigint(vec_id) AS vec_id", "embedding::array<double> AS embedding"
    )
    observation = Observation()
    distinct_vectors = (
        embeddings.dropna()
        .mapInArrow(pack_vectors, "vec_id bigint, vector binary")
        .distinct()
    )
    rows = stored(
        distinct_vectors.observe(
            observation,
            F.count("*").alias("size"),
            F.expr("max(length(vector) DIV 8) AS width"),
        )
    )
    return VectorTable(rows, observation.get["size"], observation.get["width"] or 1)


def build_index(
    vectors: VectorTable, settings: SearchSettings = SearchSettings()
) -> VectorIndex:
    """Fit the tree on a sample and assign every vector to a leaf.

    Radii are computed over all rows, so they also cover large-norm vectors outside the sample.
    """
    sample = _to_matrix(
        _sample_vectors(vectors, settings.sample_rows)["vector"], vectors.width
    )
    tree = kmeans_tree.fit(sample, settings.branching, settings.leaf_points)
    load_tree = _broadcast_value(vectors.rows, tree)
    width = vectors.width

    def assign_leaves(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        local_tree = load_tree()
        for batch in batches:
            leaves, distances = local_tree.descend(_to_matrix(batch["vector"], width))
            yield batch.append_column("leaf", pa.array(leaves)).append_column(
                "distance", pa.array(distances)
            )

    assigned = stored(
        vectors.rows.mapInArrow(
            assign_leaves, "vec_id bigint, vector binary, leaf int, distance double"
        )
    )
    leaf_stats = assigned.groupBy("leaf").agg(F.count("*"), F.max("distance")).toArrow()
    leaves, *metrics = (column.to_numpy() for column in leaf_stats.columns)
    leaf_rows, radii = (
        np.bincount(leaves, metric, len(tree.leaf_numbers)) for metric in metrics
    )
    return VectorIndex(
        vectors._replace(rows=assigned.drop("distance")),
        tree.with_radii(radii),
        leaf_rows.astype(np.int64),
    )


def calibrate(
    index: VectorIndex,
    queries: VectorTable,
    settings: SearchSettings = SearchSettings(),
) -> Calibration:
    """Increase the number of leaves visited until sample recall, minus three standard errors, reaches the target.

    Visited leaves are scored exactly, so a true neighbour is found if and only if its leaf is visited. In the worst
    case all leaves are visited and the search is exact.
    """
    query_sample = _sample_vectors(
        queries._replace(rows=_as_queries(queries)), settings.calibration_queries
    )
    ground_truth = (
        _brute_force_search(index, query_sample, settings.neighbours)
        .select(*_QUERY_KEYS, "leaf")
        .toArrow()
    )
    true_leaves = (
        ground_truth.group_by(_QUERY_KEYS).aggregate([("leaf", "list")]).to_pylist()
    )
    vectors_by_key = dict(
        zip(
            query_sample["query_key"].to_pylist(),
            _to_matrix(query_sample["vector"], index.vectors.width),
        )
    )
    visit_ranks = [
        np.argsort(list(index.tree.best_bins(vectors_by_key[row["query_key"]])))[
            row["leaf_list"]
        ]
        for row in true_leaves
    ]
    num_visits = 1
    while visit_ranks:
        recalls = np.sort([np.mean(ranks < num_visits) for ranks in visit_ranks])
        if recalls.mean() - _STANDARD_ERRORS * recalls.std() / math.sqrt(
            len(recalls)
        ) >= min(settings.recall, 1):
            return Calibration(num_visits, float(recalls.mean()))
        num_visits = math.ceil(num_visits * _VISIT_GROWTH_FACTOR)
    return Calibration(len(index.leaf_rows), 1.0)


def search(
    index: VectorIndex,
    queries: VectorTable,
    num_visits: int,
    settings: SearchSettings = SearchSettings(),
) -> DataFrame:
    """Return each query's top-k rows from its first ``num_visits`` leaves, visiting more if those have too few rows."""
    k = settings.neighbours
    width = index.vectors.width
    spark = queries.rows.sparkSession
    first_block = lengths_to_offsets(index.leaf_rows)[:-1] // settings.block_rows
    block_counts = np.maximum(index.leaf_rows // settings.block_rows, 1)
    layout = pa.table(
        {
            "leaf": np.arange(len(block_counts), dtype=np.int32),
            "first_block": first_block,
            "blocks": block_counts,
        }
    )
    block_vectors = index.vectors.rows.join(
        F.broadcast(spark.createDataFrame(layout)), "leaf"
    ).selectExpr(
        "first_block + pmod(xxhash64(vec_id, vector), blocks) AS block",
        "vec_id",
        "vector",
        "leaf",
    )
    requests = stored(_build_block_requests(index, queries, num_visits, k, layout))
    shard_counts = requests.groupBy("block").agg(
        F.expr(f"count(*) DIV {settings.lot_queries} + 1 AS lots")
    )

    def group_by_shard(df: DataFrame, shard_expr: str) -> GroupedData:
        sharded = lookup(df, shard_counts, ["block"], "inner").withColumn(
            "lot", F.expr(shard_expr)
        )
        return sharded.drop("lots").groupBy("block", "lot")

    def search_shard(shard_queries: pa.Table, block: pa.Table) -> pa.Table:
        return _search_block(shard_queries, block, k, width)

    grouped_requests = group_by_shard(
        requests, "pmod(xxhash64(query_id, query_key), lots)"
    )
    candidates = grouped_requests.cogroup(
        group_by_shard(block_vectors, "explode(sequence(0L, lots - 1))")
    ).applyInArrow(search_shard, _RESULT_SCHEMA)
    return _rank_top_k(candidates, k).select("query_id", "rank", "vec_id", "score")


def _build_block_requests(
    index: VectorIndex, queries: VectorTable, num_visits: int, k: int, layout: pa.Table
) -> DataFrame:
    """Route queries to blocks, returning one row per query and ``block`` with the ``leaves`` to visit there."""
    load_routing_data = _broadcast_value(
        queries.rows, (index.tree, index.leaf_rows.tolist(), layout)
    )
    width = index.vectors.width

    def route_queries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tree, leaf_rows, local_layout = load_routing_data()
        first_block = local_layout["first_block"].to_numpy()
        block_counts = local_layout["blocks"].to_numpy()

        def select_leaves(query_vector: np.ndarray) -> np.ndarray:
            leaves, num_rows = [], 0
            for leaf in tree.best_bins(query_vector):
                leaves.append(leaf)
                if (num_rows := num_rows + leaf_rows[leaf]) > k and len(
                    leaves
                ) >= num_visits:
                    break
            return np.sort(np.array(leaves, np.int32))

        for batch in batches:
            for start in range(0, len(batch), _QUERY_BATCH_SIZE):
                query_batch = batch.slice(start, _QUERY_BATCH_SIZE)
                query_leaves = [
                    select_leaves(query_vector)
                    for query_vector in _to_matrix(query_batch["vector"], width)
                ]
                leaves, query_indices = np.concatenate(query_leaves), np.repeat(
                    np.arange(len(query_leaves)), list(map(len, query_leaves))
                )
                block_ids = concat_ranges(first_block[leaves], block_counts[leaves])
                leaves, query_indices = np.repeat(
                    leaves, block_counts[leaves]
                ), np.repeat(query_indices, block_counts[leaves])
                run_offsets = find_run_offsets(query_indices, block_ids)
                requests = query_batch.take(
                    query_indices[run_offsets[:-1]]
                ).append_column("block", pa.array(block_ids[run_offsets[:-1]]))
                yield requests.append_column(
                    "leaves", to_list_array(leaves, run_offsets)
                )

    schema = "query_id bigint, query_key bigint, vector binary, block bigint, leaves array<int>"
    # Tree traversal is expensive relative to row size, so repartition even when the queries fit in a single file.
    shuffle_partitions = int(
        queries.rows.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    num_partitions = min(queries.size // _QUERY_BATCH_SIZE + 1, shuffle_partitions)
    return (
        _as_queries(queries)
        .repartition(num_partitions, *_QUERY_KEYS)
        .mapInArrow(route_queries, schema)
    )


def _brute_force_search(index: VectorIndex, queries: pa.Table, k: int) -> DataFrame:
    """Find the exact neighbours of a small set of queries by broadcasting them and scanning all rows."""
    load_queries = _broadcast_value(index.vectors.rows, queries)
    width = index.vectors.width

    def search_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        local_queries = load_queries()
        for batch in batches:
            yield from _search_block(
                local_queries, pa.table(batch), k, width
            ).to_batches()

    return _rank_top_k(index.vectors.rows.mapInArrow(search_batches, _RESULT_SCHEMA), k)


def _rank_top_k(candidates: DataFrame, k: int) -> DataFrame:
    rank = F.row_number().over(
        Window.partitionBy(*_QUERY_KEYS).orderBy(F.desc("score"), "vec_id")
    )
    return candidates.withColumn("rank", rank).filter(F.col("rank") <= k)


def _search_block(queries: pa.Table, block: pa.Table, k: int, width: int) -> pa.Table:
    """Return each query's top ``k`` rows in the block, restricted to its ``leaves`` if that column is present."""
    block = _drop_excess_duplicates(block, k + 1).sort_by("leaf")
    vec_ids = block["vec_id"].to_numpy()
    leaves = block["leaf"].to_numpy()
    block_vectors = _to_matrix(block["vector"], width)
    results = []
    for start in range(0, max(len(queries), 1), _QUERY_BATCH_SIZE):
        query_batch = queries.slice(start, _QUERY_BATCH_SIZE)
        query_vectors = _to_matrix(query_batch["vector"], width)
        with np.errstate(over="ignore", invalid="ignore"):
            if "leaves" in query_batch.column_names:
                scores = _score_visited_leaves(
                    query_vectors,
                    query_batch["leaves"].combine_chunks(),
                    block_vectors,
                    leaves,
                )
            else:
                scores = query_vectors @ block_vectors.T
            scores[
                (query_batch["query_id"].to_numpy()[:, None] == vec_ids)
                | np.isnan(scores)
            ] = -np.inf
            rows, columns, exact_scores = _select_top_candidates(
                scores, query_vectors, block_vectors, k
            )
        order = np.lexsort((vec_ids[columns], -exact_scores, rows))
        top_k = order[get_positions_in_runs(rows[order]) < k]
        neighbours = {
            "vec_id": vec_ids[columns[top_k]],
            "leaf": leaves[columns[top_k]],
            "score": exact_scores[top_k],
        }
        results.append(
            pa.table(
                {name: query_batch[name].take(rows[top_k]) for name in _QUERY_KEYS}
                | neighbours
            )
        )
    return pa.concat_tables(results)


def _drop_excess_duplicates(block: pa.Table, max_copies: int) -> pa.Table:
    """Keep the ``max_copies`` smallest IDs for each distinct vector, since the rest always lose the tie-break."""
    vector_codes = (
        block["vector"].combine_chunks().dictionary_encode().indices.to_numpy()
    )
    order = np.lexsort((block["vec_id"].to_numpy(), vector_codes))
    return block.take(order[get_positions_in_runs(vector_codes[order]) < max_copies])


def _score_visited_leaves(
    query_vectors: np.ndarray,
    query_leaves: pa.ListArray,
    block_vectors: np.ndarray,
    block_leaves: np.ndarray,
) -> np.ndarray:
    """Score each leaf against the queries that visit it, with one matrix product per leaf. Other scores are -inf."""
    scores = np.full((len(query_vectors), len(block_vectors)), -np.inf)
    order = np.argsort(
        visited_leaves := query_leaves.flatten().to_numpy(), kind="stable"
    )
    visited_leaves = visited_leaves[order]
    query_indices = pc.list_parent_indices(query_leaves).to_numpy()[order]
    run_offsets = find_run_offsets(visited_leaves)
    for start, stop in zip(run_offsets, run_offsets[1:]):
        leaf_slice = slice(
            *np.searchsorted(
                block_leaves, [visited_leaves[start], visited_leaves[start] + 1]
            )
        )
        scores[query_indices[start:stop], leaf_slice] = (
            query_vectors[query_indices[start:stop]] @ block_vectors[leaf_slice].T
        )
    return scores


def _select_top_candidates(
    scores: np.ndarray, query_vectors: np.ndarray, block_vectors: np.ndarray, k: int
) -> tuple[np.ndarray, ...]:
    """Return the row indices, column indices and exact values of scores in, or within rounding of, a row's top ``k``.

    Scores are recomputed because rounding in a matrix product varies by position, which would give identical vectors
    different scores.
    """
    kth_scores = (
        np.partition(scores, -k)[:, -k]
        if len(block_vectors) > k
        else np.full(len(query_vectors), -np.inf)
    )
    tolerance = (
        4
        * query_vectors.shape[1]
        * np.finfo(float).eps
        * (np.abs(query_vectors) @ np.abs(block_vectors).max(axis=0, initial=0))
    )
    rows, columns = np.nonzero(
        (scores > -np.inf) & ~(scores < (kth_scores - tolerance)[:, None])
    )
    exact_scores = np.zeros(len(rows))
    for query_components, block_components in zip(query_vectors.T, block_vectors.T):
        exact_scores += query_components[rows] * block_components[columns]
    return rows, columns, exact_scores


def _as_queries(queries: VectorTable) -> DataFrame:
    return queries.rows.selectExpr(
        "vec_id AS query_id", "xxhash64(vector) AS query_key", "vector"
    )


def _sample_vectors(vectors: VectorTable, sample_size: int) -> pa.Table:
    """Collect up to ``sample_size`` rows with the lowest hashes. A pre-filter drops most others before the sort."""
    unit_hash = F.xxhash64(*vectors.rows.columns) / 2.0**64 + 0.5
    return (
        vectors.rows.filter(unit_hash * vectors.size <= 1.2 * sample_size + 20)
        .orderBy(unit_hash)
        .limit(sample_size)
        .toArrow()
    )


def _to_matrix(vectors: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """Unpack the vectors into matrix rows, truncated or zero-padded to ``width``."""
    data, offsets = get_string_buffers(
        vectors.combine_chunks() if isinstance(vectors, pa.ChunkedArray) else vectors
    )
    lengths = np.diff(offsets) // 8
    matrix = np.zeros((len(lengths), max(width, lengths.max(initial=0))))
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = data.view(np.float64)
    return matrix[:, :width]


def _broadcast_value(df: DataFrame, value: T) -> Callable[[], T]:
    """Broadcast a value with its class definitions, and return a loader that each task calls once for its own copy."""
    broadcast = df.sparkSession.sparkContext.broadcast(cloudpickle.dumps(value))
    return lambda: cloudpickle.loads(broadcast.value)

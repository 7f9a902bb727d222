"""Approximate nearest neighbour search by Euclidean distance, using an index of learned partitions.

Partitions are learned from a bounded sample, and each vector is assigned to its most probable partition. A query
probes its most probable partitions and ranks their vectors by exact distance. The number of probes is calibrated
against brute-force search at build time: clustered data needs few probes, while unclustered data needs most partitions.

Partitions are learned for the most common vector length. Every other length gets one extra partition, which queries
of that length search exhaustively.
"""

import logging
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    array_repeat,
    arrow_udf,
    col,
    desc,
    explode,
    lit,
    pmod,
    sequence,
    size,
    when,
    xxhash64,
)

from pagequarry.arrays import to_list_array, to_matrix
from pagequarry.errors import InputError
from pagequarry.llm.batches import (
    first_occurrence_indices,
    concat_ranges,
    run_lengths,
    to_binary,
)
from pagequarry.llm.documents import bounded_sample, map_batches
from pagequarry.llm.learned_partitions import Router, partition_knn_graph
from pagequarry.llm.vectors import is_finite_nonzero
from pagequarry.operators.balance import top_k_per_group
from pagequarry.plans.indexing import get_completed_dataset_paths
from pagequarry.session import ship_library
from pagequarry.sources.datasets import write_parquet
from pagequarry.sources.filesystem import join
from pagequarry.sources.scratch import materialize, sparing_disk
from pagequarry.sources.tables import read_table

logger = logging.getLogger(__name__)

K = 10
TARGET_RECALL = 0.97
SAMPLE_ROWS = 16_384
CALIBRATION_QUERIES = 256
GRAPH_NEIGHBOURS = 10
# Approximate maximum number of elements in a block of vectors or queries. Larger partitions are split into blocks.
BLOCK_ELEMENTS = 1 << 21

_MIN_PARTITION_POINTS = 16
_MAX_PAIRS_PER_BATCH = 1 << 20
_HITS_SCHEMA = "query_id long, vec_id long, score double"
_MODEL_SCHEMA = "weights array<array<double>>, biases array<double>, other_lengths array<int>, probes int, recall double"
_TILE_KEY = ("partition", "block", "query_block")


@dataclass(frozen=True)
class NeighbourIndex:
    """An index of partitioned `vectors`, with the calibrated number of `probes` and the `recall` measured for it."""

    router: Router
    other_lengths: tuple[int, ...]
    vectors: DataFrame
    probes: int
    recall: float

    def search(self, queries: DataFrame, k: int = K) -> DataFrame:
        """Return query_id, rank, vec_id and score (the distance) for each query's `k` approximate nearest neighbours.

        Queries need vec_id and embedding columns, and are filtered and deduplicated like indexed vectors. A query never
        matches its own ID, and ties are broken by the smaller ID. If the probed partitions hold fewer than `k` other
        vectors, more partitions are probed.
        """
        dimensions, n_partitions = self.router.weights.shape
        vector_lengths = np.array(
            [dimensions] * n_partitions + list(self.other_lengths)
        )
        sizes = _partition_sizes(self.vectors, len(vector_lengths))
        partitions = _route_to_partitions(
            self.router, self.other_lengths, self.probes, sizes[:n_partitions], k + 1
        )
        routed = materialize(
            _deduplicate_vectors(queries).withColumn("partitions", partitions),
            "routed-queries",
        )
        query_probes = routed.select(
            "vec_id", "embedding", explode("partitions").alias("partition")
        )

        def count_blocks(row_counts: np.ndarray) -> Column:
            return lit(
                (1 + row_counts * vector_lengths // BLOCK_ELEMENTS).astype(np.int32)
            )[col("partition")]

        def search_group(query_block: pa.Table, stored: pa.Table) -> pa.Table:
            return _search_tile(query_block, stored, k).drop_columns("partition")

        query_counts = _partition_sizes(query_probes, len(vector_lengths))
        candidates = self.vectors.filter(
            col("partition").isin(np.flatnonzero(query_counts).tolist())
        )
        query_tiles = _replicate_to_tiles(
            query_probes,
            "query_block",
            count_blocks(query_counts),
            "block",
            count_blocks(sizes),
        )
        vector_tiles = _replicate_to_tiles(
            candidates,
            "block",
            count_blocks(sizes),
            "query_block",
            count_blocks(query_counts),
        )
        hits = (
            query_tiles.groupBy(*_TILE_KEY)
            .cogroup(vector_tiles.groupBy(*_TILE_KEY))
            .applyInArrow(search_group, _HITS_SCHEMA)
        )
        return top_k_per_group(hits, ["query_id"], ["score", "vec_id"], k).select(
            "query_id", "rank", "vec_id", "score"
        )

    def write(self, folder: str) -> int:
        """Write the index under `folder` and return the number of vectors written."""
        n_vectors = write_parquet(
            self.vectors.orderBy("partition", "vec_id"), join(folder, "vectors")
        )
        fields = {
            "weights": self.router.weights.tolist(),
            "biases": self.router.biases.tolist(),
        }
        fields |= {
            "other_lengths": list(self.other_lengths),
            "probes": self.probes,
            "recall": self.recall,
        }
        write_parquet(
            self.vectors.sparkSession.createDataFrame([fields], _MODEL_SCHEMA),
            join(folder, "model"),
            files=1,
        )
        return n_vectors

    @classmethod
    def read(cls, spark: SparkSession, folder: str) -> "NeighbourIndex":
        """Load an index from `folder`, rejecting one that was only partially written."""
        ship_library(spark)
        vectors, model = (
            read_table(spark, path)
            for path in get_completed_dataset_paths(spark, folder, "vectors", "model")
        )
        weights, biases, other_lengths, probes, recall = model.first()
        return cls(
            Router(np.array(weights), np.array(biases)),
            tuple(other_lengths),
            vectors,
            probes,
            recall,
        )


def build_neighbour_index(
    vectors: DataFrame,
    k: int = K,
    target_recall: float = TARGET_RECALL,
    sample_rows: int = SAMPLE_ROWS,
) -> NeighbourIndex:
    """Build an index of `vectors`, learning the partitions from a sample of at most `sample_rows` rows.

    Rows are dropped if the ID is null, or if the vector is null, all zeros, or has a null or non-finite element.
    Vectors of different lengths are never neighbours. Rows are deduplicated by ID, keeping the lexicographically
    smallest vector. Other columns are ignored, and empty input produces an index that returns no results.
    """
    if k < 1 or sample_rows < 1 or not 0 < target_recall <= 1:
        raise InputError(
            "k and the sample size must be positive, and the recall between 0 and 1"
        )
    ship_library(vectors.sparkSession)
    length_counts = (
        _filter_valid_vectors(vectors)
        .groupBy(size("embedding").alias("length"))
        .count()
    )
    # Safe to collect: the number of distinct lengths is bounded by the length of the longest vector.
    (dimensions, n_vectors), *other_length_counts = length_counts.orderBy(
        desc("count"), "length"
    ).collect() or [(1, 0)]
    other_lengths = tuple(length for length, _ in other_length_counts)
    with sparing_disk(vectors.sparkSession):
        common_length_vectors = _filter_valid_vectors(vectors).filter(
            size("embedding") == dimensions
        )
        sample = to_matrix(
            bounded_sample(common_length_vectors, sample_rows, "vec_id").toArrow()[
                "embedding"
            ]
        )
        router = _train_router(
            np.unique(sample, axis=0) if n_vectors else np.zeros((1, 1)), n_vectors
        )
        assigned = _deduplicate_vectors(vectors).withColumn(
            "partition", _route_to_partitions(router, other_lengths, 1)[0]
        )
        stored = materialize(
            assigned.sortWithinPartitions("partition"), "indexed-vectors", lasting=True
        )
    calibration_vectors = stored.filter(col("partition") < len(router.biases))
    return NeighbourIndex(
        router,
        other_lengths,
        stored,
        *_calibrate_probes(router, calibration_vectors, k, target_recall),
    )


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    rows = vectors.select(col("vec_id").cast("long"), "embedding")
    return rows.filter(col("vec_id").isNotNull() & is_finite_nonzero(col("embedding")))


def _deduplicate_vectors(vectors: DataFrame) -> DataFrame:
    return (
        _filter_valid_vectors(vectors)
        .groupBy("vec_id")
        .agg(F.min("embedding").alias("embedding"))
    )


def _train_router(sample: np.ndarray, n_vectors: int) -> Router:
    """Train a router with about sqrt(`n_vectors`) partitions, or fewer if the sample is too small for that many."""
    levels = int(
        math.log2(
            max(1, min(math.sqrt(n_vectors), len(sample) / _MIN_PARTITION_POINTS))
        )
    )
    sample_ids = np.arange(len(sample))
    neighbours = _exact_knn(sample, sample_ids, sample, sample_ids, GRAPH_NEIGHBOURS)[
        1
    ].reshape(len(sample), -1)
    return Router.fit(
        sample, neighbours, partition_knn_graph(sample, neighbours, levels), 1 << levels
    )


def _route_to_partitions(
    router: Router,
    other_lengths: tuple[int, ...],
    probes: int,
    sizes: np.ndarray | None = None,
    min_vectors: int = 0,
) -> Column:
    """Return each embedding's top `probes` partitions, adding more until their `sizes` total at least `min_vectors`."""

    def route_chunk(vectors: pa.Array) -> pa.Array:
        if sizes is None:
            return to_list_array(
                router.route(to_matrix(vectors), probes).astype(np.int32)
            )
        ranked = router.route(to_matrix(vectors), len(sizes)).astype(np.int32)
        ranked_sizes = sizes[ranked]
        is_probed = (
            (np.arange(len(sizes)) < probes)
            | (ranked_sizes.cumsum(axis=1) - ranked_sizes < min_vectors)
        ) & (ranked_sizes > 0)
        return pa.ListArray.from_arrays(
            np.insert(is_probed.sum(axis=1).cumsum(), 0, 0).astype(np.int32),
            ranked[is_probed],
        )

    @arrow_udf("array<int>")
    def route(vectors: pa.Array) -> pa.Array:
        chunk_size = max(1, _MAX_PAIRS_PER_BATCH // len(router.biases))
        return pa.concat_arrays(
            [
                route_chunk(vectors[start : start + chunk_size])
                for start in range(0, len(vectors), chunk_size)
            ]
        )

    dimensions, n_partitions = router.weights.shape
    length = size("embedding")
    # Spark evaluates the UDF for every row, so replace vectors of other lengths with a zero vector that it accepts.
    routed = route(
        when(length == dimensions, col("embedding")).otherwise(
            array_repeat(lit(0.0), dimensions)
        )
    )
    length_position = array_position(
        lit(np.array(other_lengths, np.int32)), length
    ).cast("int")
    return when(length == dimensions, routed).when(
        length_position > 0, array(n_partitions - 1 + length_position)
    )


def _calibrate_probes(
    router: Router, stored: DataFrame, k: int, target_recall: float
) -> tuple[int, float]:
    """Return the smallest probe count that reaches `target_recall` on sampled queries, and the recall it achieves."""
    sample_queries = (
        bounded_sample(stored, CALIBRATION_QUERIES, "vec_id", seed=1)
        .toArrow()
        .sort_by("vec_id")
    )

    def search_batch(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        yield from _search_tile(sample_queries, pa.table(batch), k).to_batches()

    hits = map_batches(stored, search_batch, f"{_HITS_SCHEMA}, partition int")
    ground_truth = top_k_per_group(hits, ["query_id"], ["score", "vec_id"], k).toArrow()
    if not ground_truth.num_rows:
        return 1, 1.0
    n_partitions = len(router.biases)
    partition_ranks = np.argsort(
        router.route(to_matrix(sample_queries["embedding"]), n_partitions), axis=1
    )
    probe_ranks = partition_ranks[
        np.searchsorted(sample_queries["vec_id"], ground_truth["query_id"]),
        ground_truth["partition"],
    ]
    recalls = np.bincount(probe_ranks).cumsum() / len(probe_ranks)
    probes = int(np.searchsorted(recalls, target_recall)) + 1
    logger.info(
        "%d of %d partitions give a recall of %.3f",
        probes,
        n_partitions,
        recalls[probes - 1],
    )
    return probes, float(recalls[probes - 1])


def _partition_sizes(rows: DataFrame, n_partitions: int) -> np.ndarray:
    sizes = dict(rows.groupBy("partition").count().collect())
    return np.array([sizes.get(partition, 0) for partition in range(n_partitions)])


def _replicate_to_tiles(
    rows: DataFrame, own: str, n_own_blocks: Column, other: str, n_other_blocks: Column
) -> DataFrame:
    """Hash rows into blocks within their partition, and replicate them for each block on the other side of the join."""
    bucketed = rows.withColumn(own, pmod(xxhash64("vec_id"), n_own_blocks).cast("int"))
    return bucketed.withColumn(other, explode(sequence(lit(0), n_other_blocks - 1)))


def _search_tile(queries: pa.Table, stored: pa.Table, k: int) -> pa.Table:
    query_ids = queries["vec_id"].to_numpy()
    ids = stored["vec_id"].to_numpy()
    query_idx, vector_idx, distances = _exact_knn(
        to_matrix(queries["embedding"]),
        query_ids,
        to_matrix(stored["embedding"]),
        ids,
        k,
    )
    hits = {
        "query_id": query_ids[query_idx],
        "vec_id": ids[vector_idx],
        "score": distances,
    }
    return pa.table(hits | {"partition": stored["partition"].take(vector_idx)})


def _exact_knn(
    queries: np.ndarray,
    query_ids: np.ndarray,
    vectors: np.ndarray,
    ids: np.ndarray,
    k: int,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return query indices, vector indices and distances for each query's `k` nearest vectors, excluding its own ID.

    Candidates are selected by matrix multiplication, with a tolerance for rounding error. Their exact distances are
    then computed from element-wise differences.
    """
    results = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))]
    if not len(queries) or not len(vectors):
        return results[0]
    rows = _limit_duplicate_vectors(vectors, ids, k + 1)
    vectors, ids = vectors[rows], ids[rows]
    squared_norms = np.square(vectors).sum(axis=1)
    kth = min(k, len(rows)) - 1
    chunk_size = max(1, _MAX_PAIRS_PER_BATCH // len(rows))
    for start in range(0, len(queries), chunk_size):
        query_chunk = queries[start : start + chunk_size]
        ids_differ = query_ids[start : start + chunk_size, None] != ids
        approx_scores = np.where(
            ids_differ, squared_norms - 2 * query_chunk @ vectors.T, np.inf
        )
        cutoff = np.partition(approx_scores, kth, axis=1)[:, kth]
        tolerance = 1e-10 * (np.abs(cutoff) + np.square(query_chunk).sum(axis=1))
        query_idx, vector_idx = np.nonzero(
            ids_differ & (approx_scores <= (cutoff + tolerance)[:, None])
        )
        distances = np.sqrt(
            sum(
                np.square(x[query_idx] - y[vector_idx])
                for x, y in zip(query_chunk.T, vectors.T)
            )
        )
        top_k = np.lexsort((ids[vector_idx], distances, query_idx))[
            concat_ranges(run_lengths(query_idx)) < k
        ]
        results.append(
            (start + query_idx[top_k], rows[vector_idx[top_k]], distances[top_k])
        )
    return tuple(map(np.concatenate, zip(*results)))


def _limit_duplicate_vectors(
    vectors: np.ndarray, ids: np.ndarray, count: int
) -> np.ndarray:
    """Return the row indices of the `count` smallest IDs per distinct vector, since larger IDs lose every tie-break."""
    group_ids = first_occurrence_indices(
        to_binary(vectors.ravel(), np.arange(len(vectors) + 1) * vectors.shape[1])
    )
    order = np.lexsort((ids, group_ids))
    return order[concat_ranges(run_lengths(group_ids[order])) < count]

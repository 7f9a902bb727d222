"""Near-duplicate embedding detection with random-hyperplane LSH (Charikar, 2002).

A random hyperplane separates two vectors with probability angle / pi. Each hash table buckets the vectors by the signs
of a few random projections, so similar vectors are very likely to collide in at least one table.

1. Deduplicate identical vectors into one weighted node. A large cluster within half the threshold angle of its centroid
   is a clique: by the triangle inequality all its pairs are linked, so they need no comparison.
2. Filter the pairs in each bucket by the Hamming distance of a short bit sketch, so that only the embeddings of likely
   duplicates are shuffled.
3. Verify the candidates by exact cosine similarity, counting each pair only in the first table where it collides.
4. Compute the connected components of the resulting graph.
"""

import math
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    first,
    lit,
    monotonically_increasing_id,
    when,
    xxhash64,
)

from pagequarry.arrays import list_lengths, to_list_array, to_matrix
from pagequarry.errors import InputError
from pagequarry.llm.batches import slice_by_size
from pagequarry.llm.buckets import PairComparator, link_within_buckets
from pagequarry.llm.components import min_per_component
from pagequarry.llm.documents import bounded_sample
from pagequarry.llm.hashing import mix_hashes
from pagequarry.llm.vectors import is_finite_nonzero
from pagequarry.operators.balance import (
    lookup,
    repartition_for_compute,
    with_group_aggregates,
)
from pagequarry.session import ship_library
from pagequarry.sources.scratch import materialize, sparing_disk

MIN_COSINE = 0.95
MAX_MISS_RATE = 1e-4
# Target number of unrelated vectors per bucket. Tables use more hyperplanes as the dataset grows to maintain it.
VECTORS_PER_BUCKET = 8
SKETCH_BITS = 256
# Sample size for detecting dense clusters. Missing a cluster costs time but does not lose links.
CLUSTER_SAMPLE_SIZE = 4096
MIN_CLUSTER_SAMPLES = 8


@dataclass(frozen=True)
class Hyperplanes:
    """LSH parameters: the table count, hyperplanes per table, and maximum sketch distance of a candidate pair."""

    tables: int
    bits: int
    max_sketch_distance: int
    seed: int

    @classmethod
    def tuned(
        cls, n_vectors: int, min_cosine: float, miss_rate: float, seed: int
    ) -> "Hyperplanes":
        """Choose parameters so a pair at `min_cosine` is missed with probability `miss_rate` at any dataset size."""
        flip_prob = math.acos(min_cosine) / math.pi
        bits = max(4, math.ceil(math.log2(1 + n_vectors / VECTORS_PER_BUCKET)))
        tables = math.ceil(math.log(miss_rate) / math.log1p(-((1 - flip_prob) ** bits)))
        six_sigma = 6 * math.sqrt(SKETCH_BITS * flip_prob * (1 - flip_prob))
        return cls(
            tables, bits, math.ceil(SKETCH_BITS * flip_prob + six_sigma) + 1, seed
        )

    def sign(self, vectors: pa.Array) -> pa.StructArray:
        """Return each vector's bucket per table and its sketch. Vectors of different dimensions never share a bucket."""
        chunks = slice_by_size(list_lengths(vectors) + self.tables * self.bits, 1 << 21)
        return pa.concat_arrays([self._sign_some(vectors[chunk]) for chunk in chunks])

    def _sign_some(self, vectors: pa.Array) -> pa.StructArray:
        unit_vectors = _normalize_vectors(vectors)
        shape = (unit_vectors.shape[1], SKETCH_BITS + self.tables * self.bits)
        sign_bits = (
            unit_vectors @ np.random.default_rng(self.seed).standard_normal(shape) > 0
        )
        bit_values = 1 << np.arange(self.bits, dtype=np.uint64)
        codes = (
            sign_bits[:, SKETCH_BITS:].reshape(-1, self.tables, self.bits) @ bit_values
        )
        table_ids = list_lengths(vectors)[:, None] * self.tables + np.arange(
            self.tables
        )
        buckets = mix_hashes(table_ids.astype(np.uint64)) + codes
        sketches = np.packbits(sign_bits[:, :SKETCH_BITS], axis=1)
        fields = [
            to_list_array(values.view(np.int64)) for values in (buckets, sketches)
        ]
        return pa.StructArray.from_arrays(fields, ["buckets", "sketch"])


def find_near_duplicate_vectors(
    vectors: DataFrame,
    min_cosine: float = MIN_COSINE,
    miss_rate: float = MAX_MISS_RATE,
    seed: int = 0,
) -> DataFrame:
    """Return vec_id, n_links, component_id and kept per row, linking vectors with cosine similarity >= `min_cosine`.

    Every link meets the threshold in double precision. A pair exactly at the threshold is missed with a probability of
    about `miss_rate`, and more similar pairs far less often. component_id is the minimum id in the row's connected
    component, and `kept` is true for that id.

    Vectors that are null, empty or zero, or contain a null or non-finite element, are never linked. Neither are vectors
    of different dimensions. Each row counts as a separate vector even if its id is not unique, so duplicate rows link
    to each other. A row with a null id is linked as usual but never kept. Other columns are ignored, and empty input
    produces an empty result.
    """
    if not (0 < min_cosine < 1 and 0 < miss_rate < 1):
        raise InputError("the cosine and the miss rate must lie between 0 and 1")
    ship_library(vectors.sparkSession)
    embedding = col("embedding")
    digests = {
        f"digest_{half}": when(
            is_finite_nonzero(embedding), xxhash64(lit(half), embedding)
        )
        for half in (0, 1)
    }
    hashed_df = vectors.select("vec_id", embedding).withColumns(digests)
    planes = Hyperplanes.tuned(vectors.count(), min_cosine, miss_rate, seed)
    with sparing_disk(vectors.sparkSession):
        valid_df = hashed_df.dropna(subset=list(digests))
        distinct_df = _deduplicate_vectors(valid_df, list(digests), planes)
        nodes = materialize(
            distinct_df.withColumn("party", _assign_clique(valid_df, min_cosine)),
            "distinct-vectors",
        )
        links = materialize(
            _link_across_cliques(nodes, planes, min_cosine).unionByName(
                _link_within_cliques(nodes)
            ),
            "vector-links",
        )
        degrees = links.groupBy("node").agg(F.sum("n_links").alias("n_links"))
        groups = nodes.select("node", "first", "weight", *digests)
        groups = min_per_component(groups, links.select("node", "leader"), "first")
        n_links = col("weight") - 1 + coalesce("n_links", lit(0))
        groups = groups.join(degrees, "node", "left").select(
            *digests, "first", n_links.alias("n_links")
        )
        groups = materialize(
            groups.filter(col("n_links") > 0), "vector-groups", lasting=True
        )
    component_id = coalesce("first", "vec_id").cast("long")
    return lookup(hashed_df.drop("embedding"), groups, list(digests)).select(
        "vec_id",
        coalesce("n_links", lit(0)).alias("n_links"),
        component_id.alias("component_id"),
        coalesce(col("vec_id") == component_id, lit(False)).alias("kept"),
    )


def _deduplicate_vectors(
    df: DataFrame, digest_cols: list[str], planes: Hyperplanes
) -> DataFrame:
    """Return one node per distinct vector, with its LSH signature, row count and minimum id.

    The caller must materialize the result, because the node ids are nondeterministic.
    """

    @arrow_udf("struct<buckets: array<long>, sketch: array<long>>")
    def compute_signatures(vectors: pa.Array) -> pa.Array:
        return planes.sign(vectors)

    grouped = df.groupBy(*digest_cols)
    distinct_df = grouped.agg(
        first("embedding").alias("embedding"),
        count("*").alias("weight"),
        F.min("vec_id").alias("first"),
    )
    nodes = distinct_df.withColumns(
        {
            "signs": compute_signatures("embedding"),
            "node": monotonically_increasing_id(),
        }
    )
    return nodes.select("*", "signs.*").drop("signs")


def _assign_clique(df: DataFrame, min_cosine: float) -> Column:
    """Return the 1-based id of the cluster with a centroid within half the threshold angle of the embedding, or null."""
    sample = (
        bounded_sample(df, CLUSTER_SAMPLE_SIZE, "vec_id")
        .select("embedding")
        .toArrow()["embedding"]
    )
    dims = list_lengths(sample)
    if len(sample) < MIN_CLUSTER_SAMPLES:
        return lit(None).cast("int")
    dim = int(np.bincount(dims).argmax())
    centroids = _find_cluster_centroids(
        _normalize_vectors(sample.filter(dims == dim)).astype(np.float32), min_cosine
    )
    min_similarity = math.sqrt((1 + min_cosine) / 2) + 1e-9

    @arrow_udf("int")
    def get_clique_ids(vectors: pa.Array) -> pa.Array:
        matches_dim = list_lengths(vectors) == dim
        clique_ids = np.zeros(len(vectors), np.int32)
        if matches_dim.any() and len(centroids):
            similarity = _normalize_vectors(vectors.filter(matches_dim)) @ centroids.T
            clique_ids[matches_dim] = np.where(
                similarity.max(axis=1) >= min_similarity,
                1 + similarity.argmax(axis=1),
                0,
            )
        return pa.array(clique_ids, mask=clique_ids == 0)

    return get_clique_ids("embedding")


def _find_cluster_centroids(sample: np.ndarray, min_cosine: float) -> np.ndarray:
    """Return the normalized centroid of each dense cluster in a sample of unit vectors, densest first."""
    adjacency = np.concatenate(
        [chunk @ sample.T >= min_cosine for chunk in np.array_split(sample, 16)]
    )
    is_unassigned = np.ones(len(sample), bool)
    centroids = []
    for i in np.argsort(-adjacency.sum(axis=1), kind="stable"):
        if (
            is_unassigned[i]
            and np.count_nonzero(in_cluster := adjacency[i] & is_unassigned)
            >= MIN_CLUSTER_SAMPLES
        ):
            total = sample[in_cluster].sum(axis=0, dtype=np.float64)
            centroids.append(total / np.linalg.norm(total))
            is_unassigned &= ~in_cluster
    return np.array(centroids)


def _link_within_cliques(nodes: DataFrame) -> DataFrame:
    members = nodes.select("node", "weight", "party").dropna()
    cliques = with_group_aggregates(
        members,
        ["party"],
        F.min("node").alias("leader"),
        F.sum("weight").alias("total"),
    )
    return cliques.select(
        "node", "leader", (col("total") - col("weight")).alias("n_links")
    )


def _link_across_cliques(
    nodes: DataFrame, planes: Hyperplanes, min_cosine: float
) -> DataFrame:
    """Return the links between nodes that are not in the same clique."""
    signatures = repartition_for_compute(
        nodes.select("node", "party", "sketch", "buckets")
    )
    bucketed_df = signatures.select(
        "node", "party", "sketch", explode("buckets").alias("bucket")
    )
    candidates = link_within_buckets(
        bucketed_df, partial(_sketch_comparator, planes.max_sketch_distance)
    )
    candidates = materialize(
        candidates.groupBy("node").agg(collect_set("bucket").alias("shared")),
        "suspects",
    )
    members = nodes.join(candidates, "node").select(
        "node", "party", "weight", "embedding", explode("shared").alias("bucket")
    )
    return link_within_buckets(
        members, partial(_cosine_comparator, planes, min_cosine)
    ).drop("bucket")


def _cross_clique_comparator(members: pa.RecordBatch) -> PairComparator:
    clique_ids = members["party"].fill_null(0).to_numpy()
    clique_ids = np.where(clique_ids > 0, clique_ids, -np.arange(len(clique_ids)))
    return (
        lambda rows, columns: clique_ids[rows][:, :, None]
        != clique_ids[columns][:, None, :]
    )


def _sketch_comparator(max_distance: int, members: pa.RecordBatch) -> PairComparator:
    words = (
        members["sketch"]
        .flatten()
        .to_numpy()
        .view(np.uint64)
        .reshape(len(members), -1)
        .T
    )
    is_cross_clique = _cross_clique_comparator(members)

    def compare(rows: np.ndarray, columns: np.ndarray) -> np.ndarray:
        distances = (
            np.bitwise_count(word[rows][:, :, None] ^ word[columns][:, None, :])
            for word in words
        )
        return (sum(distances, np.uint16(0)) <= max_distance) & is_cross_clique(
            rows, columns
        )

    return compare


def _cosine_comparator(
    planes: Hyperplanes, min_cosine: float, members: pa.RecordBatch
) -> PairComparator:
    unit_vectors = _normalize_vectors(members["embedding"])
    is_cross_clique = _cross_clique_comparator(members)
    # Recomputing the signature is cheaper than shuffling the buckets of all tables with every exploded row.
    buckets = (
        planes.sign(members["embedding"])
        .field("buckets")
        .flatten()
        .to_numpy()
        .reshape(len(members), -1)
        .T
    )
    current_table = (buckets == members["bucket"].to_numpy()).argmax(axis=0)

    def compare(rows: np.ndarray, columns: np.ndarray) -> np.ndarray:
        linked = (
            unit_vectors[rows] @ unit_vectors[columns].transpose(0, 2, 1) >= min_cosine
        ) & is_cross_clique(rows, columns)
        for table, bucket in enumerate(buckets[: current_table[rows].max()]):
            if not linked.any():
                break
            is_earlier = (table < current_table[rows])[:, :, None]
            linked &= ~(
                is_earlier & (bucket[rows][:, :, None] == bucket[columns][:, None, :])
            )
        return linked

    return compare


def _normalize_vectors(vectors: pa.Array) -> np.ndarray:
    """L2-normalize the vectors in double precision, rescaling first to avoid overflow and underflow when squaring."""
    matrix = to_matrix(vectors)
    matrix /= np.abs(matrix).max(axis=1, keepdims=True)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)

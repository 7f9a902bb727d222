"""Near-duplicate detection with SimHash (Charikar, 2002), using a grid join on per-segment popcounts.

A fingerprint is embedded as a point whose coordinates are the popcounts of its segments. Flipping a bit changes one
coordinate by one, so the Manhattan distance between two points is a lower bound on the Hamming distance.

The coordinates are partitioned across enough grids that any two points within range fall in the same or adjacent cells
of at least one grid. Each point is therefore assigned to one cell per grid and probes the next cell along each axis.
Candidate pairs are filtered by Manhattan distance, then verified by exact Hamming distance.

Cells grow with the corpus. Skewed cells are split by the popcounts of additional segments, which pair the same bits
differently and give the same lower bound, so the number of comparisons per fingerprint stays roughly constant.
"""

from functools import partial
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    inline,
    lit,
    shiftleft,
    shiftrightunsigned,
    struct,
    when,
    xxhash64,
)
from xxhash import xxh64_intdigest

from pagequarry.errors import InputError
from pagequarry.llm.buckets import (
    PairComparator,
    link_within_buckets,
    split_skewed_buckets,
)
from pagequarry.llm.components import min_per_component
from pagequarry.llm.documents import unwrap_documents, wrap_documents, map_texts
from pagequarry.operators.balance import lookup, repartition_for_compute
from pagequarry.sources.scratch import materialize, sparing_disk

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
HASH_SEED = 42
# Two-bit segments lose the least information from a fingerprint, which keeps the cells sparse.
SEGMENTS = 32

_EVEN_BITS_MASK = 0x5555555555555555
_VOTE_BATCH_SIZE = 1 << 15


def fingerprint(shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute the 64-bit SimHash of `text`: each bit is the majority vote of the XXH64 hashes of its word shingles.

    Words are split on ASCII whitespace, and only A to Z are lowercased. A text shorter than one shingle is treated as
    a single shingle, and a null or blank text has fingerprint zero. A tied vote gives a zero bit.
    """
    if shingle_words < 1:
        raise InputError("a shingle must have at least one word")

    def compute_fingerprints(texts: pa.Array) -> pa.Array:
        return pa.array(
            [
                _simhash(text, shingle_words)
                for text in texts.cast(pa.binary()).to_pylist()
            ],
            pa.int64(),
        )

    return map_texts(compute_fingerprints, "long")


def find_near_duplicate_groups(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return doc_id, fingerprint and component_id, the minimum id in the document's connected component.

    Documents are linked if their fingerprints differ in at most `max_distance` bits. Every input row yields one output
    row, fingerprinted on its own full text even if its id is duplicated or null. Null and blank texts are linked like
    any other. A group with only null ids has a null component_id. Other columns are ignored, and empty input gives an
    empty result.
    """
    groups = _assign_groups(documents, shingle_words, max_distance)
    return groups.select(
        "own.doc_id", "fingerprint", col("first.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one row, with all its columns, per group from `find_near_duplicate_groups`.

    The row with the smallest id is kept, nulls last. Ties are broken by the smallest text hash, and arbitrarily among
    rows with the same id and text.
    """
    canonical_keys = (
        _assign_groups(documents, shingle_words, max_distance)
        .filter(col("own") == col("first"))
        .select("own")
    )
    return unwrap_documents(
        wrap_documents(documents, own=_row_key())
        .join(canonical_keys, "own", "left_semi")
        .dropDuplicates(["own"])
    )


def link_fingerprints(
    fingerprints: DataFrame, max_distance: int = MAX_DISTANCE
) -> DataFrame:
    """Return edges between distinct `node` fingerprints, with the same connectivity as all pairs within `max_distance`."""
    members = assign_grid_cells(fingerprints, max_distance)
    return link_within_buckets(
        members, partial(_hamming_comparator, max_distance)
    ).select("node", "leader")


def assign_grid_cells(
    fingerprints: DataFrame, max_distance: int = MAX_DISTANCE
) -> DataFrame:
    """Assign each `node` and its `point` to several cells (`bucket`). Nodes within `max_distance` bits share a cell."""
    if not 0 <= max_distance < 2 * SEGMENTS:
        raise InputError(f"the distance must be between 0 and {2 * SEGMENTS - 1} bits")
    points = repartition_for_compute(fingerprints.select("node")).withColumn(
        "point", _segment_counts(col("node"))
    )
    return split_skewed_buckets(
        _explode_grid_cells(points, n_grids=max_distance // 2 + 1),
        partial(_refined_cell_keys, max_distance + 1),
    )


def _row_key() -> Column:
    return struct(
        col("doc_id").isNull().alias("lacks_id"),
        "doc_id",
        xxhash64("text").alias("variant"),
    )


def _assign_groups(
    documents: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    """Return each row's fingerprint, its row key (`own`) and the minimum row key in its group (`first`)."""
    texts = repartition_for_compute(documents.select("doc_id", "text"))
    with sparing_disk(documents.sparkSession):
        fingerprints = texts.select(
            _row_key().alias("own"), fingerprint(shingle_words).alias("node")
        )
        fingerprints = materialize(fingerprints, "fingerprints", lasting=True)
        nodes = materialize(
            fingerprints.groupBy("node").agg(F.min("own").alias("first")),
            "distinct-fingerprints",
        )
        components = min_per_component(
            nodes, link_fingerprints(nodes, max_distance), "first"
        )
        components = materialize(components, "fingerprint-groups", lasting=True)
    return lookup(fingerprints, components, ["node"]).withColumnRenamed(
        "node", "fingerprint"
    )


def _simhash(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shingles = zip(
        *(
            islice(words, offset, None)
            for offset in range(min(shingle_words, len(words)))
        )
    )
    hashes = np.fromiter(
        map(xxh64_intdigest, map(b" ".join, shingles), repeat(HASH_SEED)), np.uint64
    )
    votes = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _VOTE_BATCH_SIZE):
        bits = np.unpackbits(hashes[start : start + _VOTE_BATCH_SIZE].view(np.uint8))
        votes += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return np.packbits(votes > len(hashes) // 2).view(np.int64).item()


def _segment_counts(fingerprint: Column, gap: int = 1) -> Column:
    """Embed a fingerprint as a point, packing each segment's popcount (0, 1 or 2) into two bits.

    A segment is an even bit paired with the bit `gap` positions above it, wrapping around. `gap` must be odd.
    """
    rotated = shiftrightunsigned(fingerprint, gap).bitwiseOR(
        shiftleft(fingerprint, 64 - gap)
    )
    low = fingerprint.bitwiseAND(_EVEN_BITS_MASK)
    high = rotated.bitwiseAND(_EVEN_BITS_MASK)
    return low.bitwiseXOR(high).bitwiseOR(shiftleft(low.bitwiseAND(high), 1))


def _explode_grid_cells(points: DataFrame, n_grids: int) -> DataFrame:
    """Emit each point for its own cell in every grid, plus a probe row (`party` 0) for the next cell along each axis."""
    offsets = []
    for grid in range(n_grids):
        units = [1 << 2 * segment for segment in range(grid, SEGMENTS, n_grids)]
        axes_mask = lit(np.uint64(3 * sum(units)).view(np.int64)).alias("axes")
        offsets += [
            struct(axes_mask, lit(np.int64(unit)).alias("unit")) for unit in (0, *units)
        ]
    point, unit = col("point"), col("unit")
    is_at_max = point.bitwiseAND(shiftleft(unit, 1)) != 0
    # Increment the coordinate with bitwise operations, since a carry into the sign bit would count as an overflow.
    incremented = point.bitwiseXOR(unit).bitwiseOR(shiftleft(point.bitwiseAND(unit), 1))
    cell_key = xxhash64("axes", incremented.bitwiseAND(col("axes")))
    exploded = points.select("*", inline(array(*offsets))).filter(~is_at_max)
    return exploded.select(
        cell_key.alias("bucket"), "node", "point", when(unit != 0, 0).alias("party")
    )


def _refined_cell_keys(n_grids: int, level: int) -> Column:
    """Return a node's cell keys in extra grids. `n_grids` exceeds the max distance, so points in range share a key."""
    point = _segment_counts(col("node"), gap=(2 * level + 1) % 64)
    segments = sorted(
        range(SEGMENTS), key=lambda segment: xxh64_intdigest(bytes([segment]), level)
    )
    grid_masks = (
        np.uint64(sum(3 << 2 * segment for segment in segments[grid::n_grids]))
        for grid in range(n_grids)
    )
    mask_cols = (lit(mask.view(np.int64)) for mask in grid_masks)
    return array(*(xxhash64(mask, point.bitwiseAND(mask)) for mask in mask_cols))


def _hamming_comparator(max_distance: int, members: pa.RecordBatch) -> PairComparator:
    fingerprints, points = (
        members[name].to_numpy().view(np.uint64) for name in ("node", "point")
    )
    # With counts in unary (00, 01, 11), the Hamming distance between two points equals their Manhattan distance.
    unary_points = points | (points >> 1) & _EVEN_BITS_MASK

    def compare(rows: np.ndarray, columns: np.ndarray) -> np.ndarray:
        def is_within_distance(values: np.ndarray) -> np.ndarray:
            return (
                np.bitwise_count(values[rows][:, :, None] ^ values[columns][:, None, :])
                <= max_distance
            )

        is_candidate = is_within_distance(unary_points)
        return (
            is_candidate & is_within_distance(fingerprints)
            if is_candidate.any()
            else is_candidate
        )

    return compare

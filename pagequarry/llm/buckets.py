"""Find matching members within each bucket without materializing a row per candidate pair.

Each bucket is compared as a matrix inside a task and produces one row per matched member. Skewed buckets are split
into blocks, and each pair of blocks forms a separate tile, so task size stays bounded regardless of bucket size.
"""

from collections.abc import Callable, Iterator
from functools import partial
from itertools import count
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    max_by,
    pmod,
    sequence,
    transform,
    when,
    xxhash64,
)

from pagequarry.llm.batches import run_starts
from pagequarry.llm.documents import map_groups, unit_hash
from pagequarry.operators.balance import lookup
from pagequarry.sources.scratch import materialize
from pagequarry.sources.sizes import get_uncompressed_bytes

BLOCK_MEMBERS = 1024
# Fraction of nodes sampled to detect skewed buckets. Affects how the work is partitioned, never what is compared.
SAMPLE_FRACTION = 1 / 16
_MAX_PAIRS_PER_BATCH = 1 << 16
# Whether a member is on the row axis of its tile's comparison matrix, on both axes, or on the column axis.
_ROW, _BOTH, _COLUMN = range(3)

# Maps member indices of shapes (tiles, rows) and (tiles, columns) to a match mask of shape (tiles, rows, columns).
PairComparator = Callable[[np.ndarray, np.ndarray], np.ndarray]


def link_within_buckets(
    members: DataFrame, comparison_for: Callable[[pa.RecordBatch], PairComparator]
) -> DataFrame:
    """Compare the `node`s in each `bucket` (both integers) using the comparator that `comparison_for` builds per batch.

    Two columns are optional: `party` groups members that need not be compared with each other, and `weight` is how
    much a link to the member adds to `n_links`. Comparisons are skipped within party 0 or, in a skewed bucket, within
    the largest party instead.

    Returns `bucket`, `node`, `leader` (a representative node of the same component) and `n_links` for each tile in
    which a member has a link. The node-to-leader edges form the same connected components as the links.
    """
    defaults = {"party": lit(None).cast("int"), "weight": lit(1)}
    members = members.withColumns(
        {name: value for name, value in defaults.items() if name not in members.columns}
    )
    link_tiles = partial(_link_tiles, comparison_for=comparison_for)
    return map_groups(
        _tiles(members),
        "tile",
        link_tiles,
        "bucket long, node long, leader long, n_links long",
    )


def split_skewed_buckets(
    members: DataFrame, sub_keys_for_level: Callable[[int], Column]
) -> DataFrame:
    """Repeatedly split each skewed `bucket` into sub-buckets for as long as that halves its candidate pairs.

    `sub_keys_for_level` returns an array of keys per member for a level, starting at 1. Linked members must share at
    least one key, so no link is lost. A large cluster of true near-duplicates stays together under any such keys and
    is handled by tiling instead.
    """
    assigned = members.withColumn("level", lit(0))
    for level in count(1):
        sample = assigned.filter((col("level") == level - 1) & _is_sampled())
        sub_buckets = transform(
            sub_keys_for_level(level), lambda key: xxhash64("bucket", key)
        )
        if not get_uncompressed_bytes(
            to_split := _select_buckets_to_split(sample, sub_buckets)
        ):
            return assigned.drop("level")
        joined = lookup(assigned, to_split, ["bucket"])
        is_split = col("seen").isNotNull()
        buckets = explode(when(is_split, sub_buckets).otherwise(array("bucket")))
        assigned = (
            joined.withColumn("level", when(is_split, level))
            .withColumn("bucket", buckets)
            .drop("seen")
        )


def _select_buckets_to_split(sample: DataFrame, sub_buckets: Column) -> DataFrame:
    """Return multi-block buckets whose `sub_buckets` hold under half their pairs, with the sample size as `seen`."""
    size, sub_size = col("seen"), col("count")
    bucket_sizes = sample.groupBy("bucket").agg(F.count("*").alias("seen"))
    skewed = materialize(
        bucket_sizes.filter(size > SAMPLE_FRACTION * BLOCK_MEMBERS), "full-buckets"
    )
    if not get_uncompressed_bytes(skewed):
        return skewed
    exploded = lookup(sample, skewed, ["bucket"], "inner").select(
        "bucket", size, explode(sub_buckets).alias("finer")
    )
    counts = exploded.groupBy(*exploded.columns).count()
    pair_counts = counts.groupBy("bucket", "seen").agg(
        F.sum(sub_size * (sub_size - 1.0)).alias("pairs")
    )
    return materialize(
        pair_counts.filter(2 * col("pairs") < size * (size - 1.0)).drop("pairs"),
        "split-buckets",
    )


def _is_sampled() -> Column:
    return unit_hash(lit("sample"), "node") < SAMPLE_FRACTION


def _tiles(members: DataFrame) -> DataFrame:
    """Assign members to one tile per pair of blocks in their bucket, skipping pairs within the exempt party."""
    n_regular = coalesce("open_blocks", lit(1))
    n_exempt = coalesce("spared_blocks", lit(0))
    is_exempt = coalesce(col("party") == coalesce("largest_party", lit(0)), lit(False))
    in_exempt_block = is_exempt & (n_exempt > 0)
    node_hash = xxhash64("node")
    block = when(in_exempt_block, n_regular + pmod(node_hash, n_exempt)).otherwise(
        pmod(node_hash, n_regular)
    )
    other_blocks = sequence(
        lit(0), when(in_exempt_block, n_regular).otherwise(n_regular + n_exempt) - 1
    )
    paired = lookup(members, _find_skewed_buckets(members), ["bucket"]).withColumn(
        "other", explode(other_blocks)
    )

    other_block = col("other")
    side = (
        when(block < other_block, _ROW)
        .when((block > other_block) | is_exempt, _COLUMN)
        .otherwise(_BOTH)
    )
    tile = xxhash64("bucket", least(block, other_block), greatest(block, other_block))
    return paired.select(
        *members.columns, tile.alias("tile"), side.cast("byte").alias("side")
    )


def _find_skewed_buckets(members: DataFrame) -> DataFrame:
    """Return multi-block buckets with estimated block counts for their largest party and for all other members."""
    sample = members.filter(_is_sampled())
    parties = sample.groupBy("bucket", "party").agg(
        (F.count("*") / (SAMPLE_FRACTION * BLOCK_MEMBERS)).alias("fill")
    )
    party_blocks = when(col("party").isNotNull(), col("fill")).otherwise(0.0)
    bucket_sizes = parties.groupBy("bucket").agg(
        F.sum("fill").alias("fill"),
        max_by("party", party_blocks).alias("largest_party"),
        ceil(F.max(party_blocks)).alias("spared_blocks"),
        greatest(ceil(F.sum("fill") - F.max(party_blocks)), lit(1)).alias(
            "open_blocks"
        ),
    )
    return materialize(
        bucket_sizes.filter(col("fill") > 1).drop("fill"), "crowded-buckets"
    )


def _link_tiles(
    members: pa.RecordBatch, comparison_for: Callable[[pa.RecordBatch], PairComparator]
) -> Iterator[pa.RecordBatch]:
    compare = comparison_for(members)
    weights = members["weight"].to_numpy().astype(np.int64)
    roots = np.arange(len(members))
    n_links = np.zeros(len(members), np.int64)
    for rows, columns in _batch_tiles_by_shape(
        members["tile"].to_numpy(), members["side"].to_numpy()
    ):
        linked = compare(rows.places, columns.places) & (
            rows.ranks[:, :, None] < columns.ranks[:, None, :]
        )
        if linked.any():
            n_links[rows.places] += np.einsum(
                "trc,tc->tr", linked, weights[columns.places]
            )
            n_links[columns.places] += np.einsum(
                "trc,tr->tc", linked, weights[rows.places]
            )
            roots = _union_linked_members(roots, linked, rows.places, columns.places)
    matched = np.flatnonzero(n_links)
    nodes = members["node"].to_numpy()
    min_nodes = nodes.copy()
    np.minimum.at(min_nodes, roots[matched], nodes[matched])
    bucket = members["bucket"].take(matched)
    yield pa.record_batch(
        {
            "bucket": bucket,
            "node": nodes[matched],
            "leader": min_nodes[roots[matched]],
            "n_links": n_links[matched],
        }
    )


class _TileAxis(NamedTuple):
    """One axis of a stack of tiles: batch indices (`places`), and `ranks` that ensure each pair is counted once."""

    places: np.ndarray
    ranks: np.ndarray


def _batch_tiles_by_shape(
    tiles: np.ndarray, sides: np.ndarray
) -> Iterator[tuple[_TileAxis, _TileAxis]]:
    """Yield the row and column axes of all tiles that contain a pair, stacked by shape because most tiles are tiny."""
    order = np.lexsort((sides, tiles))
    starts = run_starts(tiles[order])
    counts = np.add.reduceat(np.eye(3, dtype=np.int64)[sides[order]], starts)
    n_members = counts.sum(axis=1)
    has_pair = n_members > np.maximum(
        np.maximum(counts[:, _ROW], counts[:, _COLUMN]), 1
    )
    starts = starts[has_pair]
    shapes, shape_ids = np.unique(counts[has_pair], axis=0, return_inverse=True)
    for shape_id, (n_row_only, n_both, n_column_only) in enumerate(shapes.tolist()):
        tile_starts = starts[shape_ids == shape_id, None]
        batch_size = max(
            1,
            _MAX_PAIRS_PER_BATCH // ((n_row_only + n_both) * (n_both + n_column_only)),
        )
        for offset in range(0, len(tile_starts), batch_size):
            rows = tile_starts[offset : offset + batch_size] + np.arange(
                n_row_only + n_both
            )
            columns = (
                tile_starts[offset : offset + batch_size]
                + n_row_only
                + np.arange(n_both + n_column_only)
            )
            yield _TileAxis(order[rows], rows), _TileAxis(order[columns], columns)


def _union_linked_members(
    roots: np.ndarray, linked: np.ndarray, rows: np.ndarray, columns: np.ndarray
) -> np.ndarray:
    """Run union-find on the links, merging one per column per round to avoid listing every edge of a dense tile."""
    while (
        linked := linked & (roots[rows][:, :, None] != roots[columns][:, None, :])
    ).any():
        tile, column = np.nonzero(linked.any(axis=1))
        left = roots[rows[tile, linked.argmax(axis=1)[tile, column]]]
        right = roots[columns[tile, column]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while ((ancestors := roots[roots]) != roots).any():
            roots = ancestors
        linked, rows, columns = linked.transpose(0, 2, 1), columns, rows
    return roots

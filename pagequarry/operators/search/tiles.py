"""Blocked comparison of queries and pages that never materializes a row per pair.

Both sides are split into blocks of bounded size. A query block and a page block form a tile, which a kernel scores as
a matrix, returning only the relevant rows. When tiles are built with a shuffle, rows are hash-partitioned into blocks
by id, so duplicate vectors do not cause skew.
"""

import math
import sys
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_size,
    ceil,
    coalesce,
    col,
    explode,
    length,
    lit,
    octet_length,
    pmod,
    sequence,
    struct,
)
from pyspark.sql.types import ArrayType, BinaryType, StringType, StructType

from pagequarry.operators.balance import row_hash, repartition_for_compute
from pagequarry.operators.search.sweeps import HELD_BLOCKS, Kernel, KernelRunner
from pagequarry.session import ship_library
from pagequarry.sources.scratch import get_scratch_root
from pagequarry.sources.sizes import (
    saturates_cluster,
    estimate_scan_tasks,
    source_bytes,
)
from pagequarry.sources.task_files import get_task_folder

# Sizes are measured in array elements. These are the fixed overhead per row, in elements, and the bytes per element.
ROW_ELEMENTS = 8
_ELEMENT_BYTES = 4

# With more tiles than this, each task processes several tiles sequentially.
MAX_TASKS = 100_000

# Queries are broadcast to at most this many tasks, since each of them returns hits for every query.
MAX_BROADCAST_TASKS = 256

# Maximum total hits per query block, so a larger k means fewer queries per block.
MAX_BLOCK_HITS = 2**16
# Minimum queries per core at which it is worth having every task scan all pages.
MIN_QUERIES_PER_TASK = 256


@dataclass(frozen=True)
class TilingConfig:
    """Size limits, in array elements, for a broadcast and for a tile's two blocks. Each defaults to 16 MB of floats.

    A kernel needs many times the memory of its input, so each call gets at most `query_rows` queries and, in a top-k
    search, at most `page_rows` pages.
    """

    broadcast: int = 2**22
    query_block: int = 2**22
    page_block: int = 2**22
    query_rows: int = 2**12
    page_rows: int = 2**13

    def sweep(
        self, kernel: Kernel, schema: StructType, k: int | None = None
    ) -> KernelRunner:
        """Create a `KernelRunner` that applies `kernel` to blocks of the configured sizes."""
        max_queries = max(1, MAX_BLOCK_HITS // (k or 1))
        limits = min(self.query_rows, max_queries), self.page_rows if k else sys.maxsize
        return KernelRunner(
            kernel,
            schema,
            self.query_block * _ELEMENT_BYTES,
            self.page_block * _ELEMENT_BYTES,
            *limits,
            k,
        )


class _TileGrid(NamedTuple):
    """A grid of tiles in row-major order. Each query is replicated across one row, and each page across one column."""

    first_tile: int
    query_blocks: int
    page_blocks: int

    @property
    def end(self) -> int:
        return self.first_tile + self.query_blocks * self.page_blocks


def compare_all(
    queries: DataFrame,
    pages: DataFrame,
    kernel: Kernel,
    schema: StructType,
    tiling: TilingConfig = TilingConfig(),
    k: int | None = None,
) -> DataFrame:
    """Run `kernel` on every query-page pair exactly once or, given `k`, find at least each query's top `k` hits.

    Queries are broadcast if they fit `tiling.broadcast` and are either tiny or much smaller than the pages. Otherwise
    one side stays partitioned and its tasks read the other from shared storage; see `sweeps`. The pages stay
    partitioned if they are much larger than the queries or there are too few queries for the cores. If not, each
    query's hits are computed in a single task. Both sides are shuffled into tiles only if tasks cannot access shared
    storage. Measuring the queries triggers an action, so materialize expensive inputs before passing them in.
    """
    spark = queries.sparkSession
    ship_library(spark)
    (n_queries, query_size), est_page_size = (
        _measure_count_and_size(queries),
        source_bytes(pages) / _ELEMENT_BYTES,
    )
    is_tiny = query_size <= tiling.query_block / 32
    is_much_smaller = query_size <= est_page_size / 16
    partitioned_pages = (
        repartition_for_compute(pages) if est_page_size > tiling.page_block else pages
    )
    if query_size <= tiling.broadcast and (
        is_tiny
        or (is_much_smaller and estimate_scan_tasks(pages) <= MAX_BROADCAST_TASKS)
    ):
        return broadcast_scan_pages(
            queries, partitioned_pages, kernel, schema, tiling, k
        )
    runner = tiling.sweep(kernel, schema, k)
    cores = spark.sparkContext.defaultParallelism
    if get_task_folder(spark, get_scratch_root(spark)):
        has_few_queries = n_queries < MIN_QUERIES_PER_TASK * cores
        if is_much_smaller or (
            has_few_queries and query_size <= est_page_size and saturates_cluster(pages)
        ):
            return runner.over_pages(queries, partitioned_pages)
        return runner.over_queries(
            repartition_for_compute(
                queries, _num_query_tasks(n_queries, runner.query_rows, cores)
            ),
            pages,
        )

    query_ratio = query_size / tiling.query_block
    page_ratio = _measure_count_and_size(pages)[1] / tiling.page_block
    grid = _build_balanced_grid(query_ratio, page_ratio, cores)
    grid_cols = {name: lit(value) for name, value in grid._asdict().items()}
    return _run_tiles(
        queries.withColumns(grid_cols), pages.withColumns(grid_cols), runner, grid.end
    )


def compare_within_shards(
    queries: DataFrame,
    pages: DataFrame,
    shard_sizes: Mapping[int, tuple[int, int]],
    kernel: Kernel,
    schema: StructType | str,
    tiling: TilingConfig = TilingConfig(),
) -> DataFrame:
    """Run `kernel` on every query-page pair within the same `shard`.

    `shard_sizes` maps each shard to compare to its query and page sizes. Large shards are split into several tiles.
    """
    spark = queries.sparkSession
    ship_library(spark)
    layout, n_tiles = [], 0
    for shard, (query_size, page_size) in shard_sizes.items():
        grid = _TileGrid(
            n_tiles,
            math.ceil(query_size / tiling.query_block),
            math.ceil(page_size / tiling.page_block),
        )
        if grid.end > n_tiles:
            layout.append({"shard": shard, **grid._asdict()})
            n_tiles = grid.end
    # Small shards share a task.
    n_blocks = sum(
        q_size / tiling.query_block + p_size / tiling.page_block
        for q_size, p_size in shard_sizes.values()
    )
    n_tasks = min(
        n_tiles,
        max(
            spark.sparkContext.defaultParallelism,
            math.ceil(n_blocks),
            n_tiles - len(layout),
        ),
    )
    layout_schema = pa.schema(dict.fromkeys(["shard", *_TileGrid._fields], pa.int32()))
    grids = F.broadcast(
        spark.createDataFrame(pa.Table.from_pylist(layout, layout_schema))
    )
    runner = tiling.sweep(kernel, schema)
    return _run_tiles(
        queries.join(grids, "shard"),
        pages.join(grids, "shard"),
        runner,
        max(n_tasks, 1),
    )


def _num_query_tasks(n_queries: int, block_rows: int, cores: int) -> int:
    """Return a task count in full waves, with at most one query block per task so its work scales only with pages."""
    # Leave headroom for uneven partitions: a few extra rows would cost a task a second pass over the pages.
    waves = math.ceil(n_queries / (0.95 * block_rows * cores))
    return min(max(waves, 1) * cores, MAX_TASKS)


def _build_balanced_grid(
    query_ratio: float, page_ratio: float, cores: int
) -> _TileGrid:
    """Build a grid from each side's ratio of data size to block size, splitting further to avoid idle cores."""
    query_blocks = math.ceil(query_ratio)
    page_blocks = max(1, math.ceil(page_ratio))
    while query_blocks * page_blocks <= cores / 2:
        if query_ratio / query_blocks > page_ratio / page_blocks:
            query_blocks *= 2
        else:
            page_blocks *= 2
    waves = math.ceil(query_blocks * page_blocks / cores)
    return _TileGrid(0, query_blocks, waves * cores // query_blocks)


def broadcast_scan_pages(
    queries: DataFrame,
    pages: DataFrame,
    kernel: Kernel,
    schema: StructType,
    tiling: TilingConfig,
    k: int | None = None,
) -> DataFrame:
    """Broadcast the queries and run `kernel` on each page partition. Callers must check they fit `tiling.broadcast`."""
    ship_library(queries.sparkSession)
    broadcast_queries = queries.sparkSession.sparkContext.broadcast(
        queries.toArrow().combine_chunks()
    )
    runner = tiling.sweep(kernel, schema, k)

    def score_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if len(broadcast_queries.value) <= runner.query_rows:
            return runner.meet(broadcast_queries.value, runner.page_blocks(batches))
        return runner.meet_held(
            broadcast_queries.value.to_batches, batches, HELD_BLOCKS if k else 1
        )

    return pages.mapInArrow(score_partition, schema)


def _run_tiles(
    queries: DataFrame, pages: DataFrame, runner: KernelRunner, n_tiles: int
) -> DataFrame:
    """Shuffle both sides into tiles and score each tile. Both must have their `_TileGrid` fields as columns."""
    first_tile, query_blocks, page_blocks = map(col, _TileGrid._fields)

    def assign_tiles(
        rows: DataFrame, side: str, start: Column, count: Column, step: Column
    ) -> DataFrame:
        tiles = explode(sequence(start, start + (count - 1) * step, step))
        return rows.select(
            tiles.alias("tile"),
            struct(*rows.drop(*_TileGrid._fields).columns).alias(side),
        )

    query_start = (
        first_tile + pmod(row_hash(queries), query_blocks).cast("int") * page_blocks
    )
    page_start = first_tile + pmod(row_hash(pages), page_blocks).cast("int")
    tiled = assign_tiles(
        queries, "query", query_start, page_blocks, lit(1)
    ).unionByName(
        assign_tiles(pages, "page", page_start, query_blocks, page_blocks),
        allowMissingColumns=True,
    )

    def score_tile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        query_block, page_block = _split_tile(batches)
        page_block = page_block.sort_by("doc_id")
        for block in runner.query_blocks(query_block.to_batches()):
            yield from runner.meet(block, [page_block])

    # Tiles are cheap to shuffle but expensive to score, so partition by tile id rather than let AQE coalesce by size.
    return (
        tiled.repartitionById(min(n_tiles, MAX_TASKS), "tile")
        .groupBy("tile")
        .applyInArrow(score_tile, runner.schema)
    )


def _split_tile(batches: Iterator[pa.RecordBatch]) -> list[pa.Table]:
    sides = zip(
        *([batch[side].drop_null() for side in ("query", "page")] for batch in batches)
    )
    return [
        pa.Table.from_struct_array(pa.concat_arrays(list(chunks))) for chunks in sides
    ]


def _measure_count_and_size(rows: DataFrame) -> tuple[int, int]:
    size_funcs = {ArrayType: array_size, BinaryType: length}
    sizes = [
        size_funcs[type(field.dataType)](field.name)
        for field in rows.schema
        if type(field.dataType) in size_funcs
    ]
    text_cols = [
        field.name
        for field in rows.schema
        if getattr(field.dataType, "elementType", None) == StringType()
    ]
    sizes += [
        ceil(octet_length(array_join(name, "")) / _ELEMENT_BYTES) for name in text_cols
    ]
    row_size = sum((coalesce(size, lit(0)) for size in sizes), lit(ROW_ELEMENTS))
    n_rows, total_size = rows.agg(F.count("*"), F.sum(row_size)).first()
    return n_rows, total_size or 0

"""Compare all queries with all pages using a block nested loop join, keeping one side in its partitions.

The other side is written to shared storage once. Each task buffers a bounded number of its own rows and streams
the stored side block by block, so no vectors are replicated through a shuffle, regardless of the number of blocks.
"""

import sys
from collections.abc import Callable, Iterable, Iterator
from itertools import islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc, spark_partition_id, struct
from pyspark.sql.types import StructType

from pagequarry.operators.balance import top_k_per_group
from pagequarry.sources.scratch import materialize, store
from pagequarry.sources.sizes import estimate_scan_tasks
from pagequarry.sources.task_files import get_task_folder

# Takes a non-empty block of queries and a non-empty block of pages sorted by doc_id.
Kernel = Callable[[pa.Table, pa.Table], Iterator[pa.Table]]

# Lower bound on a query's top `k` scores. KernelRunner adds this column if missing and raises it so kernels can prune.
MIN_SCORE_COLUMN = "least_score"

# Number of page blocks that a task buffers while streaming the queries.
HELD_BLOCKS = 8
# A sampling pass searches one in this many of the partitions searched by the next pass.
TRIAL_STRIDE = 16

# Row limit for batches returned to Spark, since each batch must fit entirely in its off-heap memory.
_ROWS_PER_BATCH = 20_000
# Buffered hits are compacted to each query's top k once they have grown by this factor.
_HIT_BUFFER_GROWTH_FACTOR = 1.25


class KernelRunner(NamedTuple):
    """Runs a kernel over query and page blocks, given its output schema and the block size limits.

    If `k` is set, the output rows are hits and only each query's top `k` by similarity, then doc_id, are needed.
    """

    kernel: Kernel
    schema: StructType
    query_bytes: int
    page_bytes: int
    query_rows: int
    page_rows: int
    k: int | None = None

    def over_queries(self, queries: DataFrame, pages: DataFrame) -> DataFrame:
        """Stream the pages through each query partition. One task sees all pages for a query and returns its final hits."""
        stored_pages = get_task_folder(
            pages.sparkSession, store(pages, "passing-pages")
        )

        def process_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for block in self.query_blocks(batches):
                yield from self.meet(block, self.page_blocks(stored_pages.batches()))

        return queries.mapInArrow(process_partition, self.schema)

    def over_pages(self, queries: DataFrame, pages: DataFrame) -> DataFrame:
        """Stream the queries through each page partition.

        Returning `k` hits per query from every task would still produce O(queries * pages) rows. Instead, passes over
        growing samples of partitions set a threshold per query, and tasks return only hits that beat it: about
        TRIAL_STRIDE * `k` per query across all tasks. The sampling passes add about 1/15 to the compute cost.
        """
        stride = 1
        while self.k and stride * TRIAL_STRIDE < estimate_scan_tasks(pages):
            stride *= TRIAL_STRIDE
        hits = self._over_some_pages(queries, pages, stride)
        while stride > 1:
            stride //= TRIAL_STRIDE
            top_hits = materialize(
                top_k_per_group(
                    hits, ["query_id"], [desc("similarity"), "doc_id"], self.k
                ),
                "trial",
            )
            threshold = struct("similarity", "doc_id").alias("floor")
            with_thresholds = queries.join(
                top_hits.filter(col("rank") == self.k).select("query_id", threshold),
                "query_id",
                "left",
            )
            new_hits = self._over_some_pages(with_thresholds, pages, stride)
            hits = new_hits.unionByName(top_hits.drop("rank")).dropDuplicates(
                ["query_id", "doc_id"]
            )
        return hits

    def query_blocks(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.Table]:
        """Group queries into blocks. The row count is capped too, since even a small query needs memory for its hits."""
        return iter_blocks(batches, self.query_bytes, self.query_rows)

    def page_blocks(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.Table]:
        """Group pages into blocks sorted by doc_id, as kernels require."""
        return map(
            _sort_by_doc_id, iter_blocks(batches, self.page_bytes, self.page_rows)
        )

    def meet(
        self, queries: pa.Table, page_blocks: Iterable[pa.Table]
    ) -> Iterator[pa.RecordBatch]:
        """Run the kernel on one query block against all page blocks. If `k` is set, keep only the running top `k`."""
        if not len(queries):
            return
        step = self.page_rows
        page_slices = (
            pages[start : start + step]
            for pages in page_blocks
            for start in range(0, len(pages), step)
        )
        all_results = (
            result for pages in page_slices for result in self.kernel(queries, pages)
        )
        for result in self._best_hits(queries, page_slices) if self.k else all_results:
            yield from result.to_batches(_ROWS_PER_BATCH)
        # Spark keeps idle workers alive, and Arrow would otherwise retain its peak memory allocation in each one.
        pa.default_memory_pool().release_unused()

    def meet_held(
        self,
        read_queries: Callable[[], Iterable[pa.RecordBatch]],
        pages: Iterable[pa.RecordBatch],
        max_buffered_blocks: int,
    ) -> Iterator[pa.RecordBatch]:
        """Run the kernel on any number of queries, rereading them once per `max_buffered_blocks` page blocks."""
        page_blocks = map(_sort_by_doc_id, iter_blocks(pages, self.page_bytes))
        while buffered_blocks := list(islice(page_blocks, max_buffered_blocks)):
            for block in self.query_blocks(read_queries()):
                yield from self.meet(block, buffered_blocks)
            buffered_blocks.clear()

    def _best_hits(
        self, queries: pa.Table, page_blocks: Iterable[pa.Table]
    ) -> list[pa.Table]:
        buffer = []
        compacted_size = 0
        has_thresholds = "floor" in queries.column_names
        if MIN_SCORE_COLUMN not in queries.column_names:
            queries = queries.append_column(
                MIN_SCORE_COLUMN, pa.array(np.full(len(queries), -np.inf))
            )
        if has_thresholds:
            queries = _raise_min_scores(
                queries, pc.struct_field(queries["floor"], "similarity")
            )
        for pages in page_blocks:
            if sum(map(len, buffer)) > _HIT_BUFFER_GROWTH_FACTOR * compacted_size:
                buffer = [_top_k_per_query(pa.concat_tables(buffer), self.k)]
                queries, compacted_size = _raise_min_scores(
                    queries, _kth_scores(queries, buffer[0], self.k)
                ), len(buffer[0])
            new_hits = (
                _filter_above_thresholds(hits, queries) if has_thresholds else hits
                for hits in self.kernel(queries, pages)
            )
            buffer += filter(len, new_hits)
        return (
            [_top_k_per_query(pa.concat_tables(buffer), self.k)]
            if len(buffer) > 1
            else buffer
        )

    def _over_some_pages(
        self, queries: DataFrame, pages: DataFrame, stride: int
    ) -> DataFrame:
        stored_queries = get_task_folder(
            queries.sparkSession, store(queries, "passing-queries")
        )
        max_buffered_blocks = HELD_BLOCKS

        def process_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            return self.meet_held(stored_queries.batches, batches, max_buffered_blocks)

        return (
            pages.filter(spark_partition_id() % stride == 0) if stride > 1 else pages
        ).mapInArrow(process_partition, self.schema)


def iter_blocks(
    batches: Iterable[pa.RecordBatch], max_bytes: int, max_rows: int = sys.maxsize
) -> Iterator[pa.Table]:
    """Regroup batches into tables of about `max_bytes` bytes or `max_rows` rows, whichever limit is reached first."""
    buffer, n_bytes, n_rows = [], 0, 0
    for batch in filter(len, batches):
        step = max(1, len(batch) * max_bytes // (4 * batch.nbytes))
        while len(batch):
            buffer.append(batch.slice(0, min(step, max_rows - n_rows)))
            batch = batch.slice(len(buffer[-1]))
            n_bytes = n_bytes + buffer[-1].nbytes
            n_rows = n_rows + len(buffer[-1])
            if n_bytes >= max_bytes or n_rows == max_rows:
                yield _drain_to_table(buffer)
                n_bytes, n_rows = 0, 0
    if buffer:
        yield _drain_to_table(buffer)


def _drain_to_table(batches: list[pa.RecordBatch]) -> pa.Table:
    """Combine the batches into one table and clear the list, so the rows are not kept in memory twice."""
    table = pa.Table.from_batches(batches).combine_chunks()
    batches.clear()
    return table


def _sort_by_doc_id(pages: pa.Table) -> pa.Table:
    return pages.sort_by("doc_id")


def _top_k_per_query(hits: pa.Table, k: int) -> pa.Table:
    order = pc.sort_indices(
        hits,
        [
            ("query_id", "ascending"),
            ("similarity", "descending"),
            ("doc_id", "ascending"),
        ],
    )
    group_ids = (
        hits["query_id"]
        .take(order)
        .combine_chunks()
        .dictionary_encode(null_encoding="encode")
        .indices.to_numpy()
    )
    return hits.take(
        order.filter(
            np.arange(len(group_ids)) - np.searchsorted(group_ids, group_ids) < k
        )
    )


def _kth_scores(queries: pa.Table, top_hits: pa.Table, k: int) -> pa.ChunkedArray:
    """Return each query's lowest score in `top_hits`, or null if it has fewer than `k` hits."""
    stats = top_hits.group_by("query_id", use_threads=False).aggregate(
        [("similarity", "min"), ("similarity", "count")]
    )
    with_k_hits = stats.filter(pc.greater_equal(stats["similarity_count"], k))
    return with_k_hits["similarity_min"].take(
        pc.index_in(queries["query_id"], with_k_hits["query_id"])
    )


def _raise_min_scores(queries: pa.Table, scores: pa.ChunkedArray) -> pa.Table:
    min_scores = pc.max_element_wise(
        queries[MIN_SCORE_COLUMN], scores.cast(pa.float64())
    )
    return queries.drop_columns(MIN_SCORE_COLUMN).append_column(
        MIN_SCORE_COLUMN, min_scores
    )


def _filter_above_thresholds(hits: pa.Table, queries: pa.Table) -> pa.Table:
    similarity, doc_id = (
        queries["floor"]
        .take(pc.index_in(hits["query_id"], queries["query_id"]))
        .flatten()
    )
    wins_tie = pc.and_(
        pc.equal(hits["similarity"], similarity), pc.less(hits["doc_id"], doc_id)
    )
    return hits.filter(
        pc.or_(pc.greater(hits["similarity"], similarity), wins_tie).fill_null(True)
    )

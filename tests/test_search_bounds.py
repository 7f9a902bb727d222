"""Tests that per-task memory and workload stay bounded as the collection grows."""

import tracemalloc

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyarrow import fs
from pyspark.sql.functions import spark_partition_id

from pagequarry.arrays import to_list_array
from pagequarry.operators.search import exact, keyword, late_interaction
from pagequarry.operators.search.scoring import InnerProductScorer
from pagequarry.operators.search.selection import TopKSelector
from pagequarry.operators.search.tiles import TilingConfig, compare_all
from pagequarry.sources.task_files import TaskFolder


def make_integer_vectors(count, seed, width=16):
    """Return integer-valued vectors whose dot products are exact in any summation order and often tie."""
    return (
        np.random.default_rng(seed).integers(-9, 10, (count, width)).astype(np.float32)
    )


def table(key, vectors):
    return pa.table({key: np.arange(len(vectors)), "embedding": to_list_array(vectors)})


def brute_force_top_k(query_vectors, page_vectors, k):
    return (
        np.argsort(-query_vectors @ page_vectors.T, axis=1, kind="stable")[:, :k]
        .ravel()
        .tolist()
    )


def get_ranked_doc_ids(hits):
    sort_keys = [
        ("query_id", "ascending"),
        ("similarity", "descending"),
        ("doc_id", "ascending"),
    ]
    return hits.sort_by(sort_keys)["doc_id"].to_pylist()


def measure_peak_memory_mb(func):
    tracemalloc.start()
    try:
        return func(), tracemalloc.get_traced_memory()[1] / 2**20
    finally:
        tracemalloc.stop()


def test_page_blocks_are_small_and_later_blocks_emit_fewer_hits():
    query_vectors = make_integer_vectors(100, 0)
    page_vectors = make_integer_vectors(80_000, 1)
    calls = []
    query_vectors[0], page_vectors[::50] = 0, query_vectors[1]
    top_k_kernel = exact._make_top_k_kernel(10, InnerProductScorer, ())

    def kernel(queries, pages):
        for hits in top_k_kernel(queries, pages):
            calls.append((len(pages), len(hits)))
            yield hits

    # The lowest IDs come last, so they must displace tied hits that are already in the top k.
    sweep = TilingConfig().sweep(kernel, None, 10)
    pages = table("doc_id", page_vectors)[::-1]
    hits = pa.Table.from_batches(
        sweep.meet(
            table("query_id", query_vectors), sweep.page_blocks(pages.to_batches(3000))
        )
    )
    assert get_ranked_doc_ids(hits) == brute_force_top_k(
        query_vectors, page_vectors, 10
    )
    assert (
        max(n_pages for n_pages, _ in calls) < 10_000 and calls[-1][1] < calls[0][1] / 4
    )


@pytest.mark.parametrize("scale", [0, 1], ids=["zero queries", "copied pages"])
def test_memory_is_bounded_with_many_ties(scale):
    page_vectors = make_integer_vectors(8000, 1)
    page_vectors[::40] = 9
    query_vectors = np.tile(scale * page_vectors[0], (6000, 1))
    scorer = InnerProductScorer(
        table("query_id", query_vectors), table("doc_id", page_vectors)
    )
    top_k, peak_mb = measure_peak_memory_mb(lambda: scorer.pick(TopKSelector(10)))
    assert top_k.columns.tolist() == brute_force_top_k(
        query_vectors[:1], page_vectors, 10
    ) * len(query_vectors)
    assert peak_mb < 35


@pytest.mark.parametrize(
    "tiling",
    [TilingConfig(), TilingConfig(broadcast=0)],
    ids=["broadcast", "no broadcast"],
)
def test_large_k_limits_query_block_size(spark, tasks_open_files, tiling):
    query_vectors = make_integer_vectors(2000, 0)
    page_vectors = make_integer_vectors(300, 1)
    k = 200
    queries = spark.createDataFrame(table("query_id", query_vectors))
    pages = spark.createDataFrame(table("doc_id", page_vectors))

    def kernel(query_block, page_block):
        if len(query_block) * k > 70_000:
            raise ValueError("too many lists at once")
        yield InnerProductScorer(query_block, page_block).pick(TopKSelector(k)).to_hits(
            query_block, page_block
        )

    hits = compare_all(
        queries, pages, kernel, exact.hit_schema(queries, pages), tiling, k
    )
    assert get_ranked_doc_ids(exact.rank_hits(hits, k).toArrow()) == brute_force_top_k(
        query_vectors, page_vectors, k
    )


def test_large_keyword_search_emits_one_top_k_per_query_across_tasks(spark):
    words = np.random.default_rng(0).integers(0, 500, (8000, 40))
    page_rows = [
        (n, " ".join(f"w{word}" for word in page_words))
        for n, page_words in enumerate(words)
    ]
    pages = spark.createDataFrame(page_rows, "doc_id long, text_ocr string")
    query_rows = [
        (n, f"w{first} w{second}") for n, (first, second) in enumerate(words[:2000, :2])
    ]
    queries = spark.createDataFrame(query_rows, "query_id long, query_text string")
    candidates = spark.createDataFrame(
        keyword.score_candidates(
            queries, pages, 5, tiling=TilingConfig(broadcast=0)
        ).toArrow()
    )
    assert candidates.count() == 5 * len(query_rows)
    subset_hits = keyword.bm25_search(queries.filter("query_id < 50"), pages, 5).drop(
        "rank"
    )
    assert sorted(candidates.filter("query_id < 50").collect()) == sorted(
        subset_hits.collect()
    )


def test_late_interaction_bounds_queries_per_task(spark):
    weights = make_integer_vectors(30, 0)
    vectors = [
        (f"w{n}", token_weights.tolist()) for n, token_weights in enumerate(weights)
    ]
    pages = spark.createDataFrame(
        [(n, f"w{n}") for n in range(30)], "doc_id long, text_ocr string"
    )
    queries = spark.createDataFrame(
        [(n, f"w{n % 30}") for n in range(12_000)], "query_id long, query_text string"
    )
    vectors = spark.createDataFrame(vectors, "token string, weights array<float>")
    candidates = late_interaction.score_contenders(
        queries, late_interaction.build_token_index(pages, vectors), 1
    )
    candidates = (
        candidates.withColumn("task", spark_partition_id())
        .toArrow()
        .sort_by("query_id")
    )
    assert (
        candidates["doc_id"].to_pylist() == brute_force_top_k(weights, weights, 1) * 400
    )
    assert np.bincount(candidates["task"]).max() <= 1024


def test_related_page_search_bounds_queries_per_task(spark, monkeypatch):
    monkeypatch.setattr(
        exact,
        "rank_hits",
        lambda hits, k: hits.withColumn("task", spark_partition_id()),
    )
    page_vectors = make_integer_vectors(24_000, 0)
    neighbors = exact.nearest_other_pages(
        spark.createDataFrame(table("doc_id", page_vectors)), 1
    ).toArrow()
    queries_per_task = (
        neighbors.group_by("task")
        .aggregate([("query_id", "count_distinct")])["query_id_count_distinct"]
        .to_numpy()
    )
    assert queries_per_task.max() <= 4096 and queries_per_task.sum() == len(
        page_vectors
    )
    scores = page_vectors[:300] @ page_vectors.T
    np.fill_diagonal(scores, -np.inf)
    query_offsets = np.searchsorted(np.sort(neighbors["query_id"]), np.arange(300))
    assert (
        np.take(get_ranked_doc_ids(neighbors), query_offsets).tolist()
        == scores.argmax(axis=1).tolist()
    )


@pytest.mark.parametrize("hopeless", [0, 25, 50])
def test_query_skips_block_only_if_all_pages_are_below_min_score(hopeless):
    rng = np.random.default_rng(0)
    query_vectors, page_vectors = (
        rng.normal(size=(count, 64)).astype(np.float32) for count in (50, 3000)
    )
    scorer = InnerProductScorer(
        table("query_id", query_vectors), table("doc_id", page_vectors)
    )
    top_hits = scorer.pick(TopKSelector(1))
    min_scores = np.where(
        top_hits.rows < hopeless, top_hits.scores + 1, top_hits.scores
    ).astype(float)
    assert (
        scorer.pick(TopKSelector(3), min_scores).columns.tolist()
        == top_hits.columns[hopeless:].tolist()
    )


def test_task_reads_large_row_group_incrementally(tmp_path):
    vectors = np.random.default_rng(0).random((100_000, 64), np.float32)
    pq.write_table(table("doc_id", vectors), tmp_path / "part-0.parquet")
    baseline_bytes = pa.total_allocated_bytes()
    folder = TaskFolder(fs.LocalFileSystem(), str(tmp_path))
    n_rows, allocated_bytes = zip(
        *(
            (len(batch), pa.total_allocated_bytes() - baseline_bytes)
            for batch in folder.batches()
        )
    )
    assert sum(n_rows) == len(vectors) and max(allocated_bytes) < vectors.nbytes / 2

"""Tests that exact search with many query blocks avoids shuffling pages and emits few intermediate hits."""

from functools import partial

import numpy as np
import pyarrow as pa
import pytest

from pagequarry.operators.search import exact, sweeps
from pagequarry.operators.search.scoring import InnerProductScorer
from pagequarry.operators.search.selection import TopKSelector
from pagequarry.operators.search.tiles import TilingConfig, compare_all
from pagequarry.queries import search_sql
from pagequarry.queries.collection import RANKED_HIT_COLUMNS, Collection
from pagequarry.sources import filesystem
from pagequarry.sources.task_files import get_task_folder
from tests.support import awkward
from tests.support.checks import (
    assert_matches_sql,
    assert_same_rows,
    collect_rows,
    settings,
    has_shuffle,
)

MANY_BLOCKS = TilingConfig(broadcast=0, query_block=300, page_block=300)


def top_three(queries, pages):
    yield InnerProductScorer(queries, pages).pick(TopKSelector(3)).to_hits(
        queries, pages
    )


def stored_vectors(spark, folder, table, vectors, files):
    rows = [(f"{n:05}", vector) for n, vector in enumerate(vectors)]
    for part in range(files):
        awkward.write_table(folder / str(part), table, rows[part::files])
    return spark.read.parquet(f"{folder}/*/{table}.parquet")


def make_integer_vectors(count, seed):
    """Return integer-valued vectors whose dot products are exact in any summation order and often tie."""
    return np.random.default_rng(seed).integers(-3, 4, (count, 16)).astype(np.float32)


def test_sweep_scores_valid_and_invalid_vectors_without_shuffling_pages(spark, odd):
    collection = Collection(spark, odd)
    queries = collection.query_vectors()
    pages = collection.page_vectors()
    hits = exact.nearest_pages(queries, pages, tiling=MANY_BLOCKS)
    assert not has_shuffle(hits, "page_vectors", below="MapInArrow")
    assert_matches_sql(hits.select(*RANKED_HIT_COLUMNS), odd, search_sql.NEAREST_PAGES)

    sweep = MANY_BLOCKS.sweep(top_three, exact.hit_schema(queries, pages), 3)
    for strategy in (sweep.over_pages, sweep.over_queries):
        assert_same_rows(
            collect_rows(exact.rank_hits(strategy(queries, pages), 3)),
            collect_rows(hits.filter("rank <= 3")),
        )


@pytest.mark.parametrize("files", [16, 64])
def test_task_output_stays_bounded_as_page_count_grows(
    spark, tmp_path, monkeypatch, files
):
    monkeypatch.setattr(sweeps, "TRIAL_STRIDE", 4)
    monkeypatch.setattr(sweeps, "HELD_BLOCKS", 2)
    query_vectors = make_integer_vectors(60, 0)
    page_vectors = make_integer_vectors(50 * files, 1)
    query_vectors[0], page_vectors[::3] = 0, page_vectors[0]
    write_vectors = partial(stored_vectors, spark, tmp_path)
    queries = write_vectors("query_vectors", query_vectors, 2)
    pages = write_vectors("page_vectors", page_vectors, files)
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "4m"}):
        candidates = compare_all(
            queries, pages, top_three, exact.hit_schema(queries, pages), MANY_BLOCKS, 3
        )
        assert not has_shuffle(candidates, "page_vectors", below="MapInArrow")
        candidates = spark.createDataFrame(candidates.toArrow())
    assert candidates.count() < 60 * 3 * 6
    expected = np.argsort(-query_vectors @ page_vectors.T, axis=1, kind="stable")[:, :3]
    ranked = collect_rows(exact.rank_hits(candidates, 3).orderBy("query_id", "rank"))
    assert [int(doc_id) for _, doc_id, _, _ in ranked] == expected.ravel().tolist()


def test_block_size_is_bounded_regardless_of_batch_size():
    table = pa.table({"n": np.arange(1000)})
    for batch_size in (1, 7, 1000):
        blocks = list(sweeps.iter_blocks(table.to_batches(batch_size), 800))
        assert (
            pa.concat_tables(blocks) == table
            and max(block.nbytes for block in blocks) <= 1000
        )


def test_filesystem_unsupported_by_arrow_falls_back_to_spark(spark, monkeypatch):
    monkeypatch.setattr(filesystem, "qualified", lambda _, path: path)
    assert get_task_folder(spark, "unheardof://host/folder") is None
    assert (
        get_task_folder(spark, "file:/my 100% folder").locate("a", "b")
        == "/my 100% folder/a/b"
    )

"""Tests that streams reach the same final state regardless of batching or a mid-batch failure and restart."""

import numpy as np
import pyarrow.parquet as pq
import pytest

from pagequarry.queries import streams_sql
from pagequarry.queries.collection import RANKED_HIT_COLUMNS, Collection
from pagequarry.streaming import layout, search
from pagequarry.streaming.arrivals import Arrivals
from tests.support import awkward, brute_force
from tests.support.checks import assert_matches_sql, assert_same_rows, collect_rows


class StreamInterrupter(Arrivals):
    """Source that fails the stream after its second micro-batch is written but before the checkpoint commit."""

    def start(self, df, output, write_batch, mode="append"):
        def write_batch_and_fail(batch_df, batch_id):
            write_batch(batch_df, batch_id)
            if batch_id == 1:
                raise RuntimeError("stopped on purpose")

        return super().start(df, output, write_batch_and_fail, mode)


@pytest.fixture
def replay(odd, tmp_path):
    """Return a function that streams a shuffled table in three micro-batches and returns the output directory.

    The stream fails during the second micro-batch and restarts from its checkpoint.
    """

    def run(table_name, start_stream):
        table = pq.read_table(f"{odd}/{table_name}.parquet")
        input_dir = tmp_path / "inbox"
        output = str(tmp_path / "output")
        batch_indices = np.array_split(
            np.random.default_rng(3).permutation(table.num_rows), 3
        )
        input_dir.mkdir()
        for part in (0, 1):
            pq.write_table(
                table.take(batch_indices[part]), input_dir / f"{part}.parquet"
            )
        with pytest.raises(Exception, match="stopped on purpose"):
            start_stream(
                StreamInterrupter(str(input_dir), max_bytes_per_batch=1), output
            ).awaitTermination()
        pq.write_table(table.take(batch_indices[2]), input_dir / "2.parquet")
        resumed_query = start_stream(
            Arrivals(str(input_dir), max_bytes_per_batch=1), output
        )
        resumed_query.awaitTermination()
        assert [progress.batchId for progress in resumed_query.recentProgress] == [1, 2]
        return output

    return run


def test_category_stats(spark, odd, replay, broadcasting):
    output = replay(
        "layout_pages",
        lambda pages, output: layout.start_category_stats(spark, pages, output),
    )
    assert_matches_sql(
        layout.read_category_stats(spark, output),
        odd,
        streams_sql.CURRENT_CATEGORY_STATS,
    )


def test_correction_retracts_regions_and_late_stale_version_is_ignored(spark, tmp_path):
    stale_regions = [awkward.region(area=1e300), awkward.region(category=2)]
    batches = [
        [
            awkward.page(1, [awkward.region(area=0.25)]),
            awkward.page(2, stale_regions, day=1),
        ],
        [awkward.page(2, [], day=2)],
        [awkward.page(2, stale_regions, day=0)],
    ]
    output = str(tmp_path / "output")
    for batch_index, batch in enumerate(batches):
        awkward.write_table(
            tmp_path / "inbox" / str(batch_index), "layout_pages", batch
        )
        layout.start_category_stats(
            spark, Arrivals(f"{tmp_path}/inbox/*"), output
        ).awaitTermination()
        if batch_index:
            assert collect_rows(layout.read_category_stats(spark, output)) == [
                (1, 1, 0.25, 1.0)
            ]


def test_daily_intake(spark, odd, replay):
    output = replay(
        "layout_pages",
        lambda pages, output: layout.start_daily_intake(spark, pages, output),
    )
    assert_matches_sql(
        layout.read_daily_intake(spark, output), odd, streams_sql.DAILY_INTAKE
    )


def test_page_indexing(spark, odd, replay):
    models = Collection(spark, odd).ocr_engine(), Collection(spark, odd).text_embedder()
    output = replay(
        "scans",
        lambda scans, output: search.start_page_indexing(spark, scans, output, *models),
    )
    texts = {doc_id: text for doc_id, text, _ in brute_force.readings(odd)}
    expected = [
        (key, texts[key], vector.tolist())
        for key, vector in brute_force.text_vectors(odd, texts).items()
    ]
    assert_same_rows(collect_rows(search.read_indexed_pages(spark, output)), expected)


def test_query_search(spark, odd, replay, tmp_path):
    texts_path = f"{odd}/page_texts.parquet"
    embedder = Collection(spark, odd).text_embedder()
    embedding_listings = []

    def start_stream(queries, output):
        streaming_query = search.start_query_search(
            spark, queries, texts_path, output, embedder
        )
        embedding_listings.append(
            sorted((tmp_path / "output" / "page_embeddings").iterdir())
        )
        return streaming_query

    results = search.read_query_results(spark, replay("search_queries", start_stream))
    assert_matches_sql(
        results.select(*RANKED_HIT_COLUMNS), odd, streams_sql.NEAREST_TEXTS
    )
    assert embedding_listings[0] == embedding_listings[1]


def test_standing_search(spark, odd, replay):
    queries_path = f"{odd}/query_vectors.parquet"
    output = replay(
        "page_vectors",
        lambda pages, out: search.start_standing_search(
            spark, pages, queries_path, out, 64
        ),
    )
    results = search.read_standing_results(spark, output)
    assert_matches_sql(
        results.select(*RANKED_HIT_COLUMNS), odd, streams_sql.NEAREST_VALID_PAGES
    )


def test_precision_updates(spark, odd, replay, broadcasting):
    hits_path = f"{odd}/run_hits.parquet"
    output = replay(
        "judgments",
        lambda judgments, out: search.start_precision_updates(
            spark, judgments, hits_path, out
        ),
    )
    assert_matches_sql(
        search.read_precision(spark, output), odd, streams_sql.JUDGED_PRECISION
    )


def test_duplicates_within_batch_are_dropped_before_shuffle(spark, tmp_path):
    pages = [awkward.page(n % 3, [awkward.region()]) for n in range(3000)]
    input_path = awkward.write_table(tmp_path / "inbox", "layout_pages", pages)
    output = str(tmp_path / "output")
    streaming_query = layout.start_daily_intake(spark, Arrivals(input_path), output)
    streaming_query.awaitTermination()
    [dedup_state] = [
        state
        for state in streaming_query.lastProgress.stateOperators
        if state.operatorName == "dedupe"
    ]
    assert (
        dedup_state.numRowsTotal,
        dedup_state.customMetrics["numDroppedDuplicateRows"],
    ) == (3, 0)
    assert [
        row[2:] for row in collect_rows(layout.read_daily_intake(spark, output))
    ] == [(3, 3, 0)]

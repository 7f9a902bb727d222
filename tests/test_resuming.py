"""Tests that interrupted OCR runs and collection updates resume and produce the same output as uninterrupted ones."""

from functools import partial

import numpy as np
import pytest

from pagequarry.errors import InputError
from pagequarry.operators.ocr import OcrEngine
from pagequarry.operators.search.exact import nearest_pages
from pagequarry.operators.search.incremental import refresh_hits
from pagequarry.operators.text_embedding import EncoderEmbedder
from pagequarry.plans import collection, ocr
from pagequarry.queries import texts
from pagequarry.queries.collection import RANKED_HIT_COLUMNS, Collection
from tests.support import awkward, brute_force, models
from tests.support.checks import assert_same_rows, collect_rows
from tests.support.pictures import scan


def make_blank_scans(widths):
    return [(f"page{width}", {"bytes": scan("", width, 300)}) for width in widths]


def test_resumable_ocr_matches_brute_force(spark, folder):
    assert_same_rows(
        collect_rows(texts.resumable_ocr_job(spark, folder)),
        set(brute_force.readings(folder)),
    )


def test_restart_reads_only_files_of_unfinished_slices(spark, tmp_path):
    for start in range(400, 412, 3):
        awkward.write_table(
            tmp_path / str(start), "scans", make_blank_scans(range(start, start + 3))
        )
    first_log = models.CallLog(tmp_path / "first")
    second_log = models.CallLog(tmp_path / "second")
    slice_options = {
        "distinct": True,
        "tasks": 1,
        "work": str(tmp_path / "work"),
        "slice_pages": 4,
    }
    run_ocr = partial(
        ocr.recognise_scans,
        spark,
        f"{tmp_path}/4*/scans.parquet",
        str(tmp_path / "out"),
        **slice_options,
    )
    with pytest.raises(Exception, match="MemoryError"):
        run_ocr(OcrEngine(partial(models.OutOfMemoryReader, first_log, pages=6)))
    assert len(first_log.entries("page")) == 6

    # Corrupt the row data of the completed files, leaving their footers intact, to prove they are not read again.
    for start in first_log.entries("page")[::3]:
        awkward.corrupt_parquet_rows(tmp_path / start / "scans.parquet")
    metrics = run_ocr(OcrEngine(partial(models.SizeReader, second_log)))
    assert metrics == {
        "pages_read": 12,
        "pages_processed": 12,
        "pages_with_text": 12,
        "slices": 4,
        "slices_resumed": 2,
    }
    assert sorted(first_log.entries("page") + second_log.entries("page")) == [
        str(width) for width in range(400, 412)
    ]


def test_changed_input_restarts_sliced_run_from_scratch(
    spark, tmp_path, tasks_open_files
):
    slice_options = {"work": str(tmp_path / "work"), "slice_pages": 2}
    for widths in ([400, 400, 401], [500]):
        scans_path = awkward.write_table(tmp_path, "scans", make_blank_scans(widths))
        metrics = ocr.recognise_scans(
            spark,
            scans_path,
            str(tmp_path / "out"),
            OcrEngine(models.SizeReader),
            **slice_options,
        )
        assert metrics["slices_resumed"] == 0
        output_rows = collect_rows(
            spark.read.parquet(str(tmp_path / "out")).select("doc_id")
        )
        assert sorted(output_rows) == [(f"page{width}",) for width in widths]


def test_refresh_hits_matches_full_search_and_reruns_few_queries(spark):
    def make_vectors_df(name, vectors):
        return spark.createDataFrame(awkward.table(name, list(vectors.items())))

    rng = np.random.default_rng(0)
    queries, old_pages = (
        {f"{n:03}": rng.integers(-2, 3, 6).tolist() for n in range(size)}
        for size in (80, 300)
    )
    upserts = {
        f"{n:03}": rng.integers(-2, 3, 6).tolist()
        for n in (*range(0, 300, 40), *range(300, 310))
    }
    new_pages = {
        doc_id: vector
        for doc_id, vector in (old_pages | upserts).items()
        if doc_id not in ("001", "002")
    }
    changed_ids_df = spark.createDataFrame(
        [(doc_id,) for doc_id in (*upserts, "001", "002")], "doc_id string"
    )
    queries_df = make_vectors_df("query_vectors", queries)
    old_hits = nearest_pages(queries_df, make_vectors_df("page_vectors", old_pages), 4)
    hits, n_rerun_queries = refresh_hits(
        old_hits,
        queries_df,
        make_vectors_df("page_vectors", new_pages),
        changed_ids_df,
        4,
    )
    assert_same_rows(
        collect_rows(hits.select(*RANKED_HIT_COLUMNS)),
        brute_force.nearest(queries, new_pages, 4),
    )
    assert 0 < n_rerun_queries < 20


def test_incremental_update_matches_full_rebuild(spark, odd, tmp_path):
    source = Collection(spark, odd)
    collection_dir = str(tmp_path / "collection")
    viewer_dir = str(tmp_path / "viewer")
    engine = source.ocr_engine()
    embedder = source.text_embedder()
    collection.build_collection(
        spark,
        *source.paths("page_texts", "search_queries", "judgments"),
        collection_dir,
        embedder,
    )
    collection.update_collection(
        spark,
        *source.paths("scans", "judgments"),
        collection_dir,
        viewer_dir,
        engine,
        embedder,
    )
    assert_same_rows(
        collect_rows(collection.show_update(spark, collection_dir, viewer_dir)),
        brute_force.compute_updated_hits(odd),
    )


def test_update_interrupted_twice_recognises_and_encodes_each_page_once(
    spark, tmp_path
):
    call_log = models.CallLog(tmp_path / "diary")
    collection_dir = str(tmp_path / "collection")
    viewer_dir = str(tmp_path / "viewer")
    write = partial(awkward.write_table, tmp_path)
    pages = write(
        "page_texts",
        [("page400", "a fine text"), ("page401", " "), ("page299", "Error_Load_Model")],
    )
    queries = write("search_queries", [("q", "some words")])
    judgments = write("judgments", [("q", "page402", 1)])
    scans = write("scans", make_blank_scans([299, 400, 401, 402, 403, 403]))
    collection.build_collection(
        spark,
        pages,
        queries,
        judgments,
        collection_dir,
        EncoderEmbedder(models.WordLengths),
    )

    update = partial(
        collection.update_collection,
        spark,
        judgments=judgments,
        collection=collection_dir,
        viewer=viewer_dir,
    )
    engine = OcrEngine(partial(models.SizeReader, call_log))
    embedder = EncoderEmbedder(partial(models.WordLengths, call_log))
    update = partial(
        update, scans=scans, engine=engine, text_embedder=embedder, slice_pages=1
    )
    with pytest.raises(Exception, match="MemoryError"):
        update(engine=OcrEngine(partial(models.OutOfMemoryReader, call_log, pages=2)))
    with pytest.raises(Exception, match="the weights are not installed"):
        update(text_embedder=EncoderEmbedder(models.missing_model))
    with pytest.raises(InputError, match="with its own scans"):
        update(
            scans=awkward.write_table(
                tmp_path / "other", "scans", make_blank_scans([500])
            )
        )
    metrics = update()
    assert (
        metrics["version"],
        metrics["pages_recognised"],
        metrics["pages_encoded"],
    ) == (1, 4, 3)
    assert (
        call_log.entries("page") == ["401", "402", "403"]
        and len(call_log.entries("text")) == 3
    )
    updated_hits = collection.show_update(spark, collection_dir, viewer_dir).select(
        "doc_id", "precision_at_10", "old_precision"
    )
    assert sorted(collect_rows(updated_hits)) == [
        (f"page{width}", 0.25, 0.0) for width in range(400, 404)
    ]

    rerun_metrics = update()
    assert (
        rerun_metrics["version"],
        rerun_metrics["pages_encoded"],
        rerun_metrics["exported"],
    ) == (2, 0, metrics["exported"])

"""Tests for how the inference jobs invoke user-supplied models."""

from functools import partial

import numpy as np
import pytest
from pyspark.sql.functions import col
from pagequarry.operators.image_embedding import ImageEmbedder, embed_region_pages
from pagequarry.operators.ocr import (
    OcrEngine,
    verify_ocr_texts,
    count_outcomes,
    measure_scans,
    recognise_pages,
)
from pagequarry.operators.text_embedding import (
    EncoderEmbedder,
    embed_whole_pages,
    build_word_vector_embedder,
)
from pagequarry.plans import embedding, ocr, retrieval, storage
from pagequarry.queries import pretrained
from pagequarry.queries.collection import Collection
from pagequarry.queries.texts import joined_text_embedding, whole_page_embedding
from pagequarry.sources.tables import read_scans
from tests.support import awkward, models
from tests.support.checks import assert_same_rows, collect_rows
from tests.support.pictures import encode_png, scan


@pytest.fixture
def diary(tmp_path):
    return models.CallLog(tmp_path / "diary")


def write_scans(folder, **sizes):
    """Write a table of blank scans of the given sizes, with every row duplicated."""
    rows = [(doc_id, {"bytes": scan("", *size)}) for doc_id, size in sizes.items()]
    return awkward.write_table(folder, "scans", rows * 2)


def test_recogniser_receives_scaled_rgb_pages_and_page_errors_are_isolated(
    spark, tmp_path
):
    scans = read_scans(
        spark,
        write_scans(tmp_path, wide=(1062, 400), small=(299, 400), cursed=(333, 400)),
    )
    ocr_results = recognise_pages(scans, OcrEngine(models.SizeReader))
    expected = [
        ("wide", "shape (376, 999, 3) uint8 writable=True", "ok", None),
        ("small", "", "too_small", None),
    ]
    expected.append(("cursed", "", "no_text", "RuntimeError('cannot read this page')"))
    assert_same_rows(collect_rows(ocr_results), expected * 2)
    counts = {
        outcome: n_pages
        for outcome, n_pages, _ in collect_rows(count_outcomes(ocr_results))
    }
    assert counts == {"no_image": 0, "broken": 0, "too_small": 2, "no_text": 2, "ok": 2}


@pytest.mark.parametrize("error", [ImportError, MemoryError])
def test_environment_errors_fail_job_instead_of_returning_blank_pages(
    spark, tmp_path, error
):
    scans = read_scans(spark, write_scans(tmp_path, only=(400, 400)))
    decode = partial(models.fail_with, error)
    for result in (
        recognise_pages(scans, OcrEngine(models.SizeReader, decode), tasks=1),
        ImageEmbedder(decode=decode).embed(scans, tasks=1),
        measure_scans(scans, decode=decode),
    ):
        with pytest.raises(Exception, match=error.__name__):
            result.collect()


def test_ocr_agreement_uses_untruncated_text(spark, odd, tmp_path):
    words = [f"w{np.base_repr(n, 4):0>5}" for n in range(300)]
    rows = [
        (doc_id, {"bytes": scan(" ".join(words), 392, 600)})
        for doc_id in ("same", "changed late")
    ]
    texts = [("same", " ".join(words)), ("changed late", " ".join(words[:200]))]
    agreement = verify_ocr_texts(
        read_scans(spark, awkward.write_table(tmp_path, "scans", rows)),
        spark.createDataFrame(awkward.table("page_texts", texts)),
        Collection(spark, odd).ocr_engine(),
    )
    assert_same_rows(
        collect_rows(agreement),
        [("same", 300, 300, 1.0), ("changed late", 300, 200, 2 / 3)],
    )


@pytest.mark.parametrize("query", [whole_page_embedding, joined_text_embedding])
def test_whole_page_embedding_includes_word_after_many_numeric_tokens(
    spark, tmp_path, query
):
    awkward.write_table(tmp_path, "token_vectors", [("known", [3.0, 4.0])])
    awkward.write_table(
        tmp_path,
        "page_texts",
        [(str(n), "1 " * n + "known") for n in (0, 128, 130, 3000)],
    )
    vectors = collect_rows(query(spark, str(tmp_path)).select("doc_id", "embedding"))
    assert_same_rows(vectors, [(str(n), [0.6, 0.8]) for n in (0, 128, 130, 3000)])


def test_ocr_loads_model_once_per_worker_and_processes_each_page_once(
    spark, tmp_path, diary
):
    scans_path = write_scans(
        tmp_path, **{f"page{width}": (width, 300) for width in range(400, 440)}
    )
    engine = OcrEngine(partial(models.SizeReader, diary))
    metrics = ocr.recognise_scans(
        spark,
        scans_path,
        str(tmp_path / "out"),
        engine,
        distinct=True,
        tasks=24,
        files=2,
    )
    assert metrics == {"pages_read": 80, "pages_processed": 40, "pages_with_text": 40}
    assert diary.entries("page") == [str(width) for width in range(400, 440)]
    assert len(diary.entries("load")) == len(set(diary.entries("load")))
    assert len(list((tmp_path / "out").glob("*.parquet"))) == 2


def test_ocr_output_and_metrics_are_correct_after_worker_crashes(
    spark, tmp_path, diary
):
    scans_path = write_scans(
        tmp_path,
        small=(299, 300),
        **{f"page{width}": (width, 300) for width in range(400, 410)},
    )
    output = str(tmp_path / "out")
    engine = OcrEngine(partial(models.DoomedReader, diary))
    # Use one page per batch so that failed task attempts have already emitted rows before they crash.
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "1")
    try:
        metrics = ocr.recognise_scans(spark, scans_path, output, engine, tasks=2)
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert diary.entries("crash") == ["0", "1"]
    assert metrics == {"pages_read": 22, "pages_processed": 22, "pages_with_text": 20}
    assert {("ok", 20, 22), ("too_small", 2, 22)} < set(
        collect_rows(count_outcomes(spark.read.parquet(output)))
    )


def test_filtering_on_text_does_not_rerun_ocr(spark, tmp_path, diary):
    scans = read_scans(spark, write_scans(tmp_path, only=(400, 400)))
    ocr_results = recognise_pages(scans, OcrEngine(partial(models.SizeReader, diary)))
    assert (
        len(collect_rows(ocr_results.filter(col("text_ocr") != "")))
        == len(diary.entries("page"))
        == 2
    )


def test_model_load_error_fails_job(spark, tmp_path):
    scans = read_scans(spark, write_scans(tmp_path, only=(400, 400)))
    for result in (
        recognise_pages(scans, OcrEngine(models.missing_model), tasks=1),
        ImageEmbedder(models.missing_model).embed(scans, tasks=1),
        EncoderEmbedder(models.missing_model).embed(scans, "doc_id", "doc_id", tasks=1),
    ):
        with pytest.raises(Exception, match="the weights are not installed"):
            result.collect()


def test_retry_processes_only_blank_failed_and_new_pages(spark, tmp_path, diary):
    scans_path = write_scans(
        tmp_path, good=(401, 300), blank=(402, 300), failed=(403, 300), new=(404, 300)
    )
    existing_rows = [
        ("good", "fine text"),
        ("blank", " "),
        ("failed", "Error_Load_Model"),
        ("unscanned", None),
    ]
    table_path = str(tmp_path / "table")
    engine = OcrEngine(partial(models.SizeReader, diary))
    storage.import_pages(
        spark, awkward.write_table(tmp_path, "page_texts", existing_rows), table_path
    )
    actions = dict(
        collect_rows(ocr.retry_failed_pages(spark, scans_path, table_path, engine))
    )
    assert actions == {"blank": "updated", "failed": "updated", "new": "inserted"}
    merged = collect_rows(storage.open_page_table(spark, table_path).read())

    assert (
        collect_rows(ocr.retry_failed_pages(spark, scans_path, table_path, engine))
        == []
    )
    assert diary.entries("page") == ["402", "403", "404"]
    storage.export_table(spark, table_path, str(tmp_path / "plain"))
    assert_same_rows(collect_rows(spark.read.parquet(str(tmp_path / "plain"))), merged)


def test_texts_are_encoded_in_batches_and_padding_is_ignored(spark, diary):
    texts = spark.createDataFrame(
        awkward.table("page_texts", [(str(n), f"{n:03} " * n) for n in range(12)])
    )
    embedder = EncoderEmbedder(
        partial(models.WordLengths, diary), batch_size=4, max_chars=20
    )
    rows = collect_rows(
        embedder.embed(texts, "doc_id", "text_ocr", tasks=1).filter(
            col("embedding").isNotNull()
        )
    )
    assert_same_rows(
        rows,
        [(str(n), f"{n:03} " * n, [3 / 10**0.5, 1 / 10**0.5]) for n in range(1, 12)],
    )
    assert diary.entries("batch") == ["3", "4", "4"] and len(diary.entries("load")) == 1
    assert max(map(len, diary.entries("text"))) == 20


def test_duplicate_texts_are_encoded_once(spark, diary):
    pages = [(str(n), "x" if n == 5 else "same") for n in range(30)]
    embedder = EncoderEmbedder(partial(models.WordLengths, diary))
    rows = collect_rows(
        embedder.embed(
            spark.createDataFrame(awkward.table("page_texts", pages)),
            "doc_id",
            "text_ocr",
            1,
        )
    )
    vectors = {"x": [0.5**0.5] * 2, "same": [4 / 17**0.5, 1 / 17**0.5]}
    assert_same_rows(rows, [(doc_id, text, vectors[text]) for doc_id, text in pages])
    assert diary.entries("text") == ["same", "x"]


def test_whole_page_embeddings_match_when_vocabulary_is_too_large_to_broadcast(
    spark, odd
):
    collection = Collection(spark, odd)
    embedders = collection.text_embedder(), build_word_vector_embedder(
        collection.token_vectors(), max_broadcast=0
    )
    assert_same_rows(
        *(
            collect_rows(embed_whole_pages(collection.page_texts(), embedder))
            for embedder in embedders
        )
    )


def test_refresh_encodes_only_new_and_changed_texts(spark, tmp_path, diary):
    long_text = "word " * 200
    old = [
        ("same", "one"),
        ("tail", long_text),
        ("changed", "two"),
        ("blanked", "three"),
        ("unmentioned", "four"),
    ]
    new = [
        ("same", "one"),
        ("tail", long_text + "x"),
        ("changed", "twenty"),
        ("blanked", ""),
    ]
    new += [("new", "five"), ("no", "")]
    table_path = str(tmp_path / "table")
    vectors_path = str(tmp_path / "vectors")
    originals_path = awkward.write_table(tmp_path, "page_texts", old)
    embedding.embed_pages(
        spark, originals_path, vectors_path, EncoderEmbedder(models.WordLengths)
    )
    storage.import_pages(spark, vectors_path, table_path)

    changes_path = awkward.write_table(tmp_path / "new", "page_texts", new)
    embedder = EncoderEmbedder(partial(models.WordLengths, diary))
    actions = dict(
        collect_rows(
            embedding.refresh_embeddings(spark, changes_path, table_path, embedder)
        )
    )
    assert actions == {
        "same": "kept",
        "tail": "kept",
        "changed": "updated",
        "blanked": "deleted",
        "new": "inserted",
    }
    assert {
        action
        for _, action in collect_rows(
            embedding.refresh_embeddings(spark, changes_path, table_path, embedder)
        )
    } == {"kept"}
    assert diary.entries("text") == ["five", "twenty"]
    merged = {
        doc_id: text
        for doc_id, text, _ in collect_rows(
            storage.open_page_table(spark, table_path).read()
        )
    }
    assert merged == {doc_id: text for doc_id, text in dict(old + new).items() if text}


def test_referenced_images_are_encoded_once_and_image_errors_are_isolated(spark, diary):
    files = [
        (name, encode_png(np.zeros((2, width), int)))
        for name, width in {"a": 5, "bad": 13, "unused": 7}.items()
    ]
    regions = [
        (1, 1, "a"),
        (1, 1, "a"),
        (1, 2, "a"),
        (2, None, "a"),
        (3, 1, "bad"),
        (4, 1, "absent"),
        (5, 1, None),
    ]
    embeddings = embed_region_pages(
        spark.createDataFrame(
            regions, "image_id long, category_id int, image_path string"
        ),
        spark.createDataFrame(awkward.table("image_files", files)),
        ImageEmbedder(partial(models.ImageSizes, diary)),
        tasks=1,
    )
    assert_same_rows(
        collect_rows(embeddings),
        [(*key, "a", [5.0, 2.0]) for key in (("1", 1), ("1", 2), ("2", None))],
    )
    assert diary.entries("image") == ["5"]


def test_image_search_uses_shared_text_image_embedding_space(spark, tmp_path):
    scans_path = write_scans(tmp_path, square=(16, 16), wide=(96, 12))
    queries_path = awkward.write_table(
        tmp_path, "search_queries", [("short", "a b"), ("long", "eighteen")]
    )
    embedders = ImageEmbedder(models.ImageSizes), EncoderEmbedder(models.WordLengths)
    retrieval.search_images(
        spark, scans_path, queries_path, str(tmp_path / "out"), *embedders, k=1
    )
    hits = collect_rows(spark.read.parquet(str(tmp_path / "out" / "results")))
    assert_same_rows(hits, [("short", "square", 1.0, 1), ("long", "wide", 1.0, 1)])


def test_onnx_models_run_on_collection(spark, odd, tmp_path):
    # Synthetic models in the same file format as exported pretrained models.
    models.write_onnx_text_model(
        tmp_path, awkward.WORDS, np.random.default_rng(0).normal(size=(13, 3))
    )
    models.write_onnx_image_model(tmp_path / "image.onnx")
    text_model = f"onnx:{tmp_path}"
    image_model = f"onnx:{tmp_path}/image.onnx"
    vectors = [
        row[3]
        for row in collect_rows(
            pretrained.text_embedding_pretrained_model(spark, odd, text_model)
        )
    ]
    assert set(np.linalg.norm(vectors, axis=1).round(5)) == {0, 1}
    assert {
        len(row[3])
        for row in collect_rows(
            pretrained.image_embedding_pretrained_model(spark, odd, image_model)
        )
    } == {3}
    hits = collect_rows(
        pretrained.text_to_image_search(spark, odd, image_model, text_model, k=2)
    )
    assert {hit[1] for hit in hits} == {1, 2} and all(
        abs(hit[3]) <= 1.000001 for hit in hits
    )


def test_pretrained_ocr_query_loads_recogniser_by_import_path(spark, tmp_path):
    write_scans(tmp_path, tall=(500, 2000))
    ocr_results = pretrained.page_ocr_pretrained_model(
        spark, str(tmp_path), "python:tests.support.models:SizeReader"
    )
    assert (
        collect_rows(ocr_results)
        == [("tall", "shape (1000, 250, 3) uint8 writable=True")] * 2
    )

"""End-to-end job tests: metrics, reruns, restarts, saved models and the command line."""

import json
import logging
from functools import partial

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import array, col, sin, when
from pagequarry.errors import InputError, OutputError
from pagequarry.operators import region_classifier, relevance_models
from pagequarry.operators.image_embedding import ImageEmbedder
from pagequarry.operators.ocr import OcrEngine
from pagequarry.operators.text_embedding import EncoderEmbedder, HashingEmbedder
from pagequarry.plans import full_run, layout, learning, reports, retrieval, storage
from pagequarry.queries import layout_sql
from pagequarry.queries.collection import Collection
from tests.support import awkward, models
from tests.support.checks import assert_matches_sql, assert_same_rows, collect_rows


def test_inspect_pages_logs_nested_schema_and_untruncated_rows(spark, odd, caplog):
    with caplog.at_level(logging.INFO, "pagequarry"):
        layout.inspect_pages(spark, f"{odd}/layout_*.parquet", sample_size=1)
    assert (
        "|-- segmentation: array" in caplog.text
        and "[-0.5, -120.0, 4.0, 4.0]" in caplog.text
    )


def test_layout_flow_rerun_overwrites_outputs(spark, odd, tmp_path):
    output = str(tmp_path / "output")
    layout.run_layout_flow(spark, f"{odd}/layout_pages.parquet", output)
    regions = [awkward.region(area=area) for area in (10.0, 30.0, None)] + [None]
    pages_path = awkward.write_table(
        tmp_path, "layout_pages", [awkward.page(1, regions), awkward.page(2, [])]
    )
    assert layout.run_layout_flow(spark, pages_path, output) == {
        "categories": 2,
        "regions": 4,
    }
    assert collect_rows(spark.read.parquet(f"{output}/category_stats")) == [
        (1, 3, 20.0, 1),
        (None, 1, None, 2),
    ]
    assert collect_rows(spark.read.parquet(f"{output}/category_ratio")) == [
        (1, 3, 0.75, 1),
        (None, 1, 0.25, 2),
    ]


def test_flows_reject_invalid_input_before_writing(spark, odd, tmp_path):
    scans_path, queries_path = Collection(spark, odd).paths("scans", "search_queries")
    with pytest.raises(InputError, match="annotations.bbox"):
        layout.run_layout_flow(spark, scans_path, str(tmp_path))
    engine = OcrEngine(models.SizeReader)
    with pytest.raises(InputError, match="corpus_id"):
        retrieval.run_search_flow(
            spark,
            scans_path,
            queries_path,
            queries_path,
            str(tmp_path),
            engine,
            HashingEmbedder(),
        )
    assert not list(tmp_path.iterdir())


def test_upsert_regions_is_idempotent(spark, odd, tmp_path):
    pages_path = f"{odd}/layout_pages.parquet"
    table_path = str(tmp_path / "table")
    export_path = str(tmp_path / "plain")
    assert (
        layout.upsert_regions(spark, pages_path, table_path, batches=2)["rows_stored"]
        > 0
    )
    assert layout.upsert_regions(spark, pages_path, table_path)["rows_stored"] == 0
    layout.export_regions(spark, table_path, export_path)
    assert_matches_sql(spark.read.parquet(export_path), odd, layout_sql.LATEST_REGIONS)
    assert storage.list_superseded(spark, table_path) == {"folders": []}


def test_every_region_is_either_valid_or_quarantined(spark, odd, tmp_path):
    for _ in range(2):
        metrics = layout.validate_annotations(
            spark, f"{odd}/layout_pages.parquet", str(tmp_path)
        )
    valid_df, quarantined_df = (
        spark.read.parquet(f"{tmp_path}/verdict={verdict}")
        for verdict in ("sound", "quarantine")
    )
    assert collect_rows(valid_df.select("reason").distinct()) == [(None,)]
    assert metrics == {"sound": valid_df.count(), "quarantine": quarantined_df.count()}
    assert_matches_sql(
        valid_df.union(quarantined_df).drop("reason"), odd, layout_sql.LATEST_REGIONS
    )


def test_judgments_with_null_ids_are_quarantined(spark, odd, tmp_path):
    rows = [("q", "a", 1), ("q", "a", 2), ("q", "b", 0), (None, "a", 1), ("q", None, 1)]
    reference_paths = Collection(spark, odd).paths("search_queries", "page_texts")
    judgments_path = awkward.write_table(tmp_path, "judgments", rows)
    metrics = retrieval.clean_judgments(
        spark, judgments_path, *reference_paths, str(tmp_path)
    )
    assert metrics == {"pairs": 2, "conflicts": 1, "relevant": 1, "quarantine": 2}
    assert collect_rows(spark.read.parquet(str(tmp_path / "relevant"))) == [
        ("q", "a", 2)
    ]


def test_compaction_preserves_rows_and_schema_and_balances_files(
    spark, sample, tmp_path
):
    texts = Collection(spark, sample).page_texts()
    texts.repartition(32).write.parquet(str(tmp_path / "many"))
    metrics = storage.compact_dataset(
        spark, str(tmp_path / "many"), str(tmp_path / "few"), files=2
    )
    assert metrics == {"rows": texts.count(), "files_before": 32, "files_after": 2}
    compacted = spark.read.parquet(str(tmp_path / "few"))
    assert compacted.schema == texts.schema
    assert_same_rows(collect_rows(compacted), collect_rows(texts))
    row_counts = [
        pq.read_metadata(file).num_rows for file in (tmp_path / "few").glob("*.parquet")
    ]
    assert len(row_counts) == 2 and max(row_counts) <= 0.6 * sum(row_counts)


def test_restart_skips_completed_stages_and_reruns_incomplete_stages(
    spark, odd, tmp_path
):
    call_log = models.CallLog(tmp_path / "diary")
    output = tmp_path / "output"
    inputs = Collection(spark, odd).paths(
        "layout_pages", "image_files", "scans", "search_queries", "judgments"
    )
    run = partial(
        full_run.run_all_stages,
        spark,
        *inputs,
        str(output),
        OcrEngine(partial(models.SizeReader, call_log)),
    )
    with pytest.raises(Exception, match="the weights are not installed"):
        run(EncoderEmbedder(models.missing_model), ImageEmbedder())
    pages_read = call_log.entries("page")

    resumed = run(HashingEmbedder(), ImageEmbedder())
    assert list(resumed["ran"]) == [
        "page_embeddings",
        "query_embeddings",
        "results",
        "metrics",
        "export",
    ]
    assert call_log.entries("page") == pages_read
    assert run(HashingEmbedder(), ImageEmbedder())["ran"] == {}

    (output / "results" / "_SUCCESS").unlink()
    rerun_stages = run(HashingEmbedder(), ImageEmbedder())["ran"]
    assert rerun_stages == {
        stage: resumed["ran"][stage] for stage in ("results", "metrics", "export")
    }


def test_saved_models_reproduce_held_out_results(spark, odd, tmp_path):
    pages_path, hits_path, judgments_path = Collection(spark, odd).paths(
        "layout_pages", "run_hits", "judgments"
    )
    vector_paths = Collection(spark, odd).paths("query_vectors", "page_vectors")

    def read_output(name):
        return collect_rows(
            spark.read.parquet(f"{tmp_path}/{name}").drop("is_relevant")
        )

    metrics = learning.learn_region_categories(spark, pages_path, f"{tmp_path}/regions")
    assert list(metrics["accuracy"]) == ["text", "title", "list", "table", "figure"]
    with pytest.raises(OutputError, match="never replaced"):
        learning.learn_region_categories(spark, pages_path, f"{tmp_path}/regions")
    learning.label_regions(
        spark, pages_path, f"{tmp_path}/regions/model", f"{tmp_path}/labels"
    )
    assert_same_rows(read_output("labels"), read_output("regions/predictions"))

    assert set(
        learning.learn_reranker(
            spark, hits_path, judgments_path, *vector_paths, f"{tmp_path}/hits"
        )
    ) == {
        "precision_before",
        "precision_after",
    }
    learning.rerank_results(
        spark,
        hits_path,
        *vector_paths,
        f"{tmp_path}/hits/model",
        f"{tmp_path}/reranked",
    )
    assert_same_rows(read_output("reranked"), read_output("hits/results"))


def test_region_classifier_does_not_leak_page_labels(spark):
    pages = spark.createDataFrame(
        awkward.table(
            "layout_pages", [awkward.page(1, [awkward.region(category=4)] * 30)]
        )
    )
    regions = region_classifier.region_features(pages)
    predictions = region_classifier.predict_categories(
        regions, region_classifier.train_trees(regions)
    )
    assert {row[-1] for row in collect_rows(predictions)} == {0.2}


def test_reranker_does_not_leak_query_labels(spark):
    row_id = col("id")
    candidates = spark.range(400, numPartitions=1).select(
        (row_id % 10).alias("query_id"),
        row_id.alias("doc_id"),
        array(*[sin(row_id)] * 5).alias("features"),
    )

    def train_and_rerank(query_0_label):
        label = when(col("query_id") == 0, query_0_label).otherwise(
            (col("features")[0] > 0).cast("int")
        )
        reranker = relevance_models.train_reranker(
            candidates.withColumn("is_relevant", label)
        )
        return sorted(collect_rows(relevance_models.rerank(candidates, reranker, k=1)))

    hits_label_0 = train_and_rerank(0)
    hits_label_1 = train_and_rerank(1)
    assert hits_label_0[0] == hits_label_1[0] and hits_label_0[1:] != hits_label_1[1:]


def test_reranking_features_are_finite_for_extreme_scores(spark, odd):
    hits = spark.createDataFrame(
        awkward.table("run_hits", [("q-0", "low", -3e38, -5), ("q-0", "high", 3e38, 2)])
    )
    candidates = relevance_models.build_candidate_features(
        hits, *Collection(spark, odd).usable_vectors(64)
    )
    assert np.isfinite(collect_rows(candidates.select("features"))).all()


@pytest.mark.parametrize(
    "rows",
    [
        [(0.1, 0), (0.2, 0), (0.8, 1)],
        [(0.5, 0), (0.5, 1)],
        [(0.1, 1), (0.9, 1)],
        [(0.3, 0)],
    ],
)
def test_calibration_handles_degenerate_training_data(spark, rows):
    examples = (
        spark.createDataFrame(rows, "similarity float, is_relevant int")
        .coalesce(1)
        .cache()
    )
    calibrated = collect_rows(
        relevance_models.calibrate(examples, relevance_models.fit_calibration(examples))
    )
    assert sum(row[2] for row in calibrated) == pytest.approx(
        sum(row[1] for row in rows), abs=1e-4
    )


def test_export_preserves_empty_string_id(spark, tmp_path):
    inputs = (
        awkward.write_table(tmp_path, name, [("", "")])
        for name in ("page_texts", "search_queries")
    )
    reports.export_texts(spark, *inputs, str(tmp_path / "report"))
    assert collect_rows(
        reports.read_exported(spark, str(tmp_path / "report"), "ocr")
    ) == [("", None)]
